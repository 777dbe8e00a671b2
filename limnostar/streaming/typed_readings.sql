SELECT
    fila, cuc, anho, mes_num,
    punto_muestreo, tipo_punto, txubigeo, txzona, coord_norte, coord_este,
    fecha_pto, hora_pto, parametro, signo_parametro, unidad_medida_parametro, tipo_muestra,
    resultado
FROM $cleaned_readings
