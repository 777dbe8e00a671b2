-- The summary with an exact median and no rounding. The job's sketch may differ in large groups.
SELECT
    parametro,
    tipo_muestra,
    count(*) AS n_registros,
    avg(resultado) AS promedio,
    max(resultado) AS maximo,
    min(resultado) AS minimo,
    quantile_disc(resultado, 0.5) AS mediana
FROM $stored_measurements
GROUP BY ALL
