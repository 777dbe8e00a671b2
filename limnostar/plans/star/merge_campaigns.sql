SELECT *, false AS is_new FROM campanas
UNION ALL
SELECT found.*, true AS is_new
FROM $build_campaigns AS found
ANTI JOIN campanas AS stored ON found.campaign_id IS NOT DISTINCT FROM stored.campaign_id
