SELECT
    point_id,
    coord_norte,
    coord_este,
    CASE
        WHEN coord_norte IS NULL OR coord_este IS NULL THEN 'missing'
        WHEN 0 IN (coord_norte, coord_este) THEN 'zero'
        WHEN coord_este BETWEEN 0 AND 1e7 AND coord_norte BETWEEN 1e5 AND 9e5 THEN 'swapped'
        ELSE 'off_map'
    END AS problem,
    count(measurement_id) AS n_measurements
FROM $stored_points
LEFT JOIN mediciones USING (point_id)
WHERE (coord_norte > 0 AND coord_norte <= 1e7 AND coord_este BETWEEN 1e5 AND 9e5) IS NOT TRUE
GROUP BY ALL
