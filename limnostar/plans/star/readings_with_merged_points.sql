-- The export's readings, each with its stored point id or else a new one after the largest.
WITH readings AS (
    SELECT
        *,
        point_id IS NULL AS is_new,
        min(fila) OVER (
            PARTITION BY punto_muestreo, tipo_punto, txubigeo, txzona, coord_norte, coord_este
        ) AS first_seen
    FROM $cleaned_readings
    JOIN $lookup_point_ids USING (fila)
)
SELECT * REPLACE (
    coalesce(
        point_id,
        (SELECT coalesce(max(point_id), 0) FROM puntos)
            + dense_rank() OVER (PARTITION BY is_new ORDER BY first_seen)
    ) AS point_id
)
FROM readings
