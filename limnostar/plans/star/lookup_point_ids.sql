SELECT e.fila, min(p.point_id) AS point_id
FROM $cleaned_export AS e
LEFT JOIN $stored_points AS p
    ON e.punto_muestreo IS NOT DISTINCT FROM p.punto_muestreo
    AND e.tipo_punto IS NOT DISTINCT FROM p.tipo_punto
    AND e.txubigeo IS NOT DISTINCT FROM p.txubigeo
    AND e.txzona IS NOT DISTINCT FROM p.txzona
    AND e.coord_norte IS NOT DISTINCT FROM p.coord_norte
    AND e.coord_este IS NOT DISTINCT FROM p.coord_este
GROUP BY e.fila
