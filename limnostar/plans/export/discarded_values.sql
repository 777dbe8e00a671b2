WITH present AS $present_values
SELECT
    fila, lost.tipo_muestra, lost.resultado,
    kept.tipo_muestra AS kept_tipo_muestra, kept.resultado AS kept_resultado
FROM present AS lost
JOIN present AS kept USING (fila)
WHERE kept.place = 1 AND lost.place > 1
