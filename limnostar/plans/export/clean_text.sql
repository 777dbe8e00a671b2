SELECT
    fila, cuc, expediente, txorigen, coordinacion, mes, tarea_tdr, matriz,
    laboratorio_anonimizado, rs, punto_muestreo, tipo_punto, txubigeo, hora_pto, parametro,
    signo_parametro, unidad_medida_parametro
FROM $stripped_cells
