WITH outcomes AS (
    SELECT
        m.measurement_id,
        CASE
            WHEN m.tipo_muestra <> 'metales_totales' THEN 'other_type'
            WHEN m.resultado IS NULL THEN 'no_value'
            WHEN p.point_id IS NULL THEN 'no_point'
            WHEN c.campaign_id IS NULL THEN 'no_campaign'
            WHEN p.coord_norte IS NULL OR p.coord_este IS NULL THEN 'no_coordinates'
            WHEN c.anho IS NULL OR c.mes_num IS NULL THEN 'no_period'
            ELSE 'used'
        END AS outcome
    FROM $stored_measurements AS m
    LEFT JOIN $stored_points AS p ON m.point_id = p.point_id
    LEFT JOIN campanas AS c ON m.campaign_id = c.campaign_id
)
SELECT outcome, count(measurement_id) AS n_rows
FROM unnest([
    'other_type', 'no_value', 'no_point', 'no_campaign', 'no_coordinates', 'no_period', 'used'
]) AS expected (outcome)
LEFT JOIN outcomes USING (outcome)
GROUP BY outcome
