WITH counts AS (
    SELECT campaign_id, min(fila) AS first_fila, count(*) AS n_rows
    FROM $cleaned_readings
    GROUP BY campaign_id
)
SELECT campaigns.*, first_fila, n_rows
FROM $build_campaigns AS campaigns
JOIN counts ON campaigns.campaign_id IS NOT DISTINCT FROM counts.campaign_id
