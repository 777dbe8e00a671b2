WITH offsets AS (
    SELECT
        measurement_id,
        campaign_id,
        fecha_pto::DATE - least(fechaini, fechafin)::DATE AS after_start,
        fecha_pto::DATE - greatest(fechaini, fechafin)::DATE AS after_end,
        year(fecha_pto) <> anho AS other_year
    FROM mediciones
    JOIN campanas USING (campaign_id)
    WHERE fechaini IS NOT NULL AND fechafin IS NOT NULL
)
SELECT
    measurement_id,
    campaign_id,
    CASE WHEN after_start < 0 THEN after_start ELSE after_end END AS days_off,
    other_year
FROM offsets
WHERE after_start < 0 OR after_end > 0
