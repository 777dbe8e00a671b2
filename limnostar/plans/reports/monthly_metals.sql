WITH months AS (
    SELECT
        parametro,
        unidad_medida_parametro,
        anho,
        mes_num,
        count(*) AS n_registros,
        avg(resultado) AS promedio,
        max(resultado) AS maximo,
        quantile_disc(resultado, 0.5) AS mediana
    FROM $total_metals
    JOIN campanas USING (campaign_id)
    WHERE anho IS NOT NULL AND mes_num IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, this.mediana - earlier.mediana AS change_on_year
FROM months AS this
LEFT JOIN months AS earlier
    ON this.parametro IS NOT DISTINCT FROM earlier.parametro
    AND this.unidad_medida_parametro IS NOT DISTINCT FROM earlier.unidad_medida_parametro
    AND this.mes_num = earlier.mes_num
    AND this.anho = earlier.anho + 1
