WITH versions AS (
    SELECT *, false AS is_incoming, measurement_id AS arrival FROM $stored_measurements
    UNION ALL BY NAME
    SELECT *, true AS is_incoming, fila AS arrival FROM $readings_with_merged_points
),
sides AS (
    SELECT
        campaign_id, point_id, fecha_pto, hora_pto, parametro, unidad_medida_parametro,
        tipo_muestra,
        arg_max(reading, arrival) FILTER (NOT is_incoming) AS stored,
        arg_max(reading, arrival) FILTER (is_incoming) AS incoming
    FROM (SELECT *, struct_pack(signo_parametro, resultado) AS reading FROM versions)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (stored, incoming),
    unnest(coalesce(incoming, stored)),
    CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN incoming IS NOT NULL AND incoming IS DISTINCT FROM stored THEN 'updated'
        ELSE 'kept'
    END AS action
FROM sides
