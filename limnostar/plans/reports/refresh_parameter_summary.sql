WITH readings AS (
    SELECT parametro, tipo_muestra, resultado, false AS is_new FROM $stored_measurements
    UNION ALL
    SELECT parametro, tipo_muestra, resultado, true FROM $cleaned_readings
)
SELECT
    parametro,
    tipo_muestra,
    count(*) AS n_registros,
    avg(resultado) AS promedio,
    max(resultado) AS maximo,
    min(resultado) AS minimo,
    count(*) FILTER (is_new) AS n_new
FROM readings
GROUP BY ALL
