SELECT
    measurement_id, anho, mes_num, punto_muestreo, txzona, coord_norte, coord_este, parametro,
    tipo_muestra, resultado
FROM $recent_total_metals
ORDER BY resultado DESC, measurement_id
LIMIT 50
