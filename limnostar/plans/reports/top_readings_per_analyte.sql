SELECT
    measurement_id,
    parametro,
    unidad_medida_parametro,
    row_number() OVER (
        PARTITION BY parametro, unidad_medida_parametro ORDER BY resultado DESC, measurement_id
    ) AS ranking,
    resultado, anho, mes_num, point_id, punto_muestreo, txubigeo
FROM $recent_total_metals
QUALIFY ranking <= 50
