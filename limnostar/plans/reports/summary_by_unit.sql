SELECT
    parametro,
    tipo_muestra,
    unidad_medida_parametro,
    count(*) AS n_registros,
    count(*) FILTER (signo_parametro = '<') AS n_below_limit,
    avg(resultado) AS promedio,
    max(resultado) AS maximo,
    min(resultado) AS minimo,
    quantile_disc(resultado, 0.5) AS mediana
FROM $stored_measurements
WHERE resultado IS NOT NULL
GROUP BY ALL
