SELECT
    prediction_id,
    CASE WHEN label = 1 THEN probability[2] ELSE probability[1] END AS p_true,
    0 - ln(greatest(p_true, 1e-15)) AS log_loss
FROM predicciones
