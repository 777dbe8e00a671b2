-- The true counts that the coverage job estimates.
SELECT
    parametro,
    year(fecha_pto) AS sample_year,
    count(*) AS n_registros,
    count(DISTINCT point_id) AS n_points,
    count(DISTINCT campaign_id) AS n_campaigns
FROM mediciones
GROUP BY ALL
