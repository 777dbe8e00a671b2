SELECT
    measurement_id,
    split,
    tipo_punto_idx,
    list(CASE WHEN std > 0 THEN amount / std ELSE 0 END ORDER BY slot) AS features
FROM $unscaled_features
JOIN $feature_scales USING (slot)
GROUP BY ALL
