SELECT
    punto_muestreo,
    count(DISTINCT point_id) AS n_points,
    min(point_id) AS first_point_id,
    count(DISTINCT tipo_punto) AS n_types,
    max(coord_norte) - min(coord_norte) AS span_norte,
    max(coord_este) - min(coord_este) AS span_este,
    count(measurement_id) AS n_measurements
FROM $stored_points
LEFT JOIN mediciones USING (point_id)
WHERE punto_muestreo IS NOT NULL
GROUP BY punto_muestreo
HAVING n_points > 1
