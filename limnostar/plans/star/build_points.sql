SELECT
    row_number() OVER (ORDER BY min(fila)) AS point_id,
    punto_muestreo, tipo_punto, txubigeo, txzona, coord_norte, coord_este
FROM $cleaned_readings
GROUP BY punto_muestreo, tipo_punto, txubigeo, txzona, coord_norte, coord_este
