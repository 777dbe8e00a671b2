SELECT
    modelo, run_tag, tipo_punto,
    count(*) AS n_rows,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall_pos,
    CASE WHEN tp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1_pos,
    avg(losses.log_loss) AS log_loss
FROM predicciones
JOIN $row_log_loss AS losses USING (prediction_id)
GROUP BY modelo, run_tag, tipo_punto
