SELECT
    c.campaign_id,
    c.anho,
    count(m.measurement_id) AS n_registros,
    count(DISTINCT m.point_id) AS n_points,
    count(DISTINCT m.parametro) AS n_analytes,
    min(m.fecha_pto) AS first_sample,
    max(m.fecha_pto) AS last_sample,
    max(m.resultado) FILTER (m.tipo_muestra = 'metales_totales') AS max_total_metals
FROM campanas AS c
LEFT JOIN $stored_measurements AS m ON m.campaign_id = c.campaign_id
WHERE c.campaign_id IS NOT NULL
GROUP BY ALL
