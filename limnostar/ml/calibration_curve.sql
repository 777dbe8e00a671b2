SELECT
    modelo,
    run_tag,
    least(floor(probability[2] * 10), 9)::BIGINT AS band,
    count(*) AS n_rows,
    avg(probability[2]) AS mean_probability,
    avg(label) AS share_high
FROM predicciones
GROUP BY ALL
