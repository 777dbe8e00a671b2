WITH readings AS (
    SELECT
        *,
        min(fila) OVER (
            PARTITION BY punto_muestreo, tipo_punto, txubigeo, txzona, coord_norte, coord_este
        ) AS first_seen
    FROM $cleaned_readings
)
SELECT
    row_number() OVER (ORDER BY fila) AS measurement_id,
    campaign_id,
    dense_rank() OVER (ORDER BY first_seen) AS point_id,
    fecha_pto, hora_pto, parametro, signo_parametro, unidad_medida_parametro, tipo_muestra,
    resultado
FROM readings
