WITH scales AS (
    SELECT slot, avg(amount) AS mean, coalesce(stddev_samp(amount), 0) AS std
    FROM $unscaled_features
    WHERE split = 'train'
    GROUP BY slot
)
SELECT slot, feature, mean, std FROM $feature_slots LEFT JOIN scales USING (slot)
