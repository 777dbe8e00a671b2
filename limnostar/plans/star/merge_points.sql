SELECT *, false AS is_new FROM $stored_points
UNION ALL
SELECT DISTINCT
    point_id, punto_muestreo, tipo_punto, txubigeo, txzona, coord_norte, coord_este, is_new
FROM $readings_with_merged_points
WHERE is_new
