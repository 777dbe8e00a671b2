WITH months AS (
    SELECT
        {point_id: point_id, parametro: parametro, unidad_medida_parametro: unidad_medida_parametro}
            AS series,
        date_trunc('month', fecha_pto) AS sampled,
        quantile_disc(resultado, 0.5) AS median
    FROM mediciones
    WHERE tipo_muestra = 'metales_totales' AND fecha_pto IS NOT NULL AND NOT isnan(resultado)
    GROUP BY ALL
), variances AS (
    SELECT
        series,
        sum(t)::BIGINT AS n_months,
        n_months * (n_months - 1) * (2 * n_months + 5) - sum(t * (t - 1) * (2 * t + 5)) AS v
    FROM (SELECT series, count(*) AS t FROM months GROUP BY series, median)
    GROUP BY series
), pairs AS (
    SELECT
        series,
        sum(sign(later.median - earlier.median))::BIGINT AS kendall_s,
        quantile_disc(
            12 * (later.median - earlier.median)
                / datediff('month', earlier.sampled, later.sampled),
            0.5
        ) AS slope_per_year
    FROM months AS earlier JOIN months AS later USING (series)
    WHERE earlier.sampled < later.sampled
    GROUP BY series
)
SELECT
    unnest(series),
    n_months,
    kendall_s,
    slope_per_year,
    if(kendall_s = 0, 0, (kendall_s - sign(kendall_s)) / sqrt(v / 18)) AS z_score
FROM pairs JOIN variances USING (series)
