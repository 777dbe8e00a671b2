WITH repeated AS (SELECT *, unnest(range(1, 100)) AS cutoff_pct FROM predicciones),
judged AS (SELECT *, probability[2] > cutoff_pct / 100 AS is_high FROM repeated)
SELECT
    modelo, run_tag, cutoff_pct,
    count(*) FILTER (label = 1 AND is_high) AS tp,
    count(*) FILTER (label = 0 AND is_high) AS fp,
    count(*) FILTER (label = 1 AND NOT is_high) AS fn,
    count(*) FILTER (label = 0 AND NOT is_high) AS tn,
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall_pos,
    CASE WHEN tp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1_pos
FROM judged
GROUP BY modelo, run_tag, cutoff_pct
