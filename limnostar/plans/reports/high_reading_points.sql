WITH judged AS (
    SELECT
        point_id,
        parametro,
        resultado >= quantile_disc(resultado, 0.75) OVER (
            PARTITION BY parametro, unidad_medida_parametro
        ) AS is_high
    FROM $total_metals
)
SELECT
    point_id,
    punto_muestreo,
    txubigeo,
    count(*) AS n_registros,
    count(*) FILTER (is_high) AS n_high,
    n_high / n_registros AS share_high,
    count(DISTINCT parametro) FILTER (is_high) AS n_analytes_high
FROM judged
JOIN puntos USING (point_id)
GROUP BY point_id, punto_muestreo, txubigeo
