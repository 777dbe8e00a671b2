WITH readings AS (
    SELECT (campaign_id, point_id, fecha_pto, hora_pto) AS bottle, parametro, resultado
    FROM $harmonize_measurements
    WHERE tipo_muestra = 'metales_totales'
        AND unidad_medida_parametro = 'mg/L'
        AND resultado > 0
        AND signo_parametro IS DISTINCT FROM '<'
        AND campaign_id IS NOT NULL AND fecha_pto IS NOT NULL AND parametro IS NOT NULL
    QUALIFY measurement_id = max(measurement_id) OVER (PARTITION BY bottle, parametro)
)
SELECT
    a.parametro AS parametro_a,
    b.parametro AS parametro_b,
    count(*) AS n_samples,
    CASE
        WHEN max(a.resultado) > 1.000000001 * min(a.resultado)
            AND max(b.resultado) > 1.000000001 * min(b.resultado)
        THEN corr(ln(a.resultado), ln(b.resultado))
    END AS correlation
FROM readings AS a JOIN readings AS b USING (bottle)
WHERE a.parametro < b.parametro
GROUP BY ALL
HAVING n_samples >= 3
