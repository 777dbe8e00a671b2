WITH ranked AS (
    SELECT
        modelo,
        run_tag,
        label = 1 AS is_high,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg((label = 1)::DOUBLE) OVER falling AS share_high
    FROM predicciones
    WINDOW
        rising AS (PARTITION BY modelo, run_tag ORDER BY probability[2]),
        falling AS (PARTITION BY modelo, run_tag ORDER BY probability[2] DESC)
)
SELECT
    modelo,
    run_tag,
    count(*) FILTER (is_high) AS n_pos,
    count(*) FILTER (NOT is_high) AS n_neg,
    (sum(mid_rank) FILTER (is_high) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0)
        AS roc_auc,
    avg(share_high) FILTER (is_high) AS average_precision
FROM ranked
GROUP BY modelo, run_tag
