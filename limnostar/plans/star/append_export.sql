SELECT *, false AS is_new FROM $stored_measurements
UNION ALL
SELECT
    (SELECT coalesce(max(measurement_id), 0) FROM mediciones) + row_number() OVER (ORDER BY fila),
    campaign_id, point_id, fecha_pto, hora_pto, parametro, signo_parametro,
    unidad_medida_parametro, tipo_muestra, resultado, true
FROM $readings_with_merged_points
