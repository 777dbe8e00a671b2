SELECT fila, tipo_muestra, resultado
FROM lecturas
LEFT JOIN (SELECT * FROM $present_values WHERE place = 1) USING (fila)
