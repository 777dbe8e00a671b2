SELECT 'null_campaign' AS check_name, count(*) AS n_rows
FROM mediciones WHERE campaign_id IS NULL
UNION ALL
SELECT 'unknown_campaign', count(campaign_id)
FROM mediciones ANTI JOIN campanas USING (campaign_id)
UNION ALL
SELECT 'unknown_point', count(*)
FROM mediciones ANTI JOIN puntos USING (point_id)
UNION ALL
SELECT 'unused_campaign', count(campaign_id)
FROM campanas ANTI JOIN mediciones USING (campaign_id)
UNION ALL
SELECT 'unused_point', count(*)
FROM puntos ANTI JOIN mediciones USING (point_id)
UNION ALL
SELECT 'repeated_location', (SELECT count(*) FROM puntos) - count(*)
FROM (SELECT DISTINCT * EXCLUDE point_id FROM $stored_points)
