SELECT
    point_id, parametro, tipo_muestra, measurement_id, fecha_pto, signo_parametro,
    unidad_medida_parametro, resultado
FROM $stored_measurements
WHERE fecha_pto IS NOT NULL AND resultado IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY point_id, parametro, tipo_muestra ORDER BY fecha_pto DESC, measurement_id DESC
) = 1
