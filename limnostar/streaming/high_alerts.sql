WITH thresholds AS (
    SELECT parametro, unidad_medida_parametro, quantile_disc(resultado, 0.75) AS q75
    FROM $total_metals
    GROUP BY ALL
)
SELECT fila, cuc, punto_muestreo, parametro, unidad_medida_parametro, resultado, q75
FROM $cleaned_readings
JOIN thresholds USING (parametro, unidad_medida_parametro)
WHERE tipo_muestra = 'metales_totales' AND resultado >= q75
