SELECT
    m.*, p.* EXCLUDE point_id,
    c.anho, c.mes_num, c.txorigen, c.coordinacion, c.matriz, c.laboratorio_anonimizado
FROM $stored_measurements AS m
JOIN $stored_points AS p ON m.point_id = p.point_id
JOIN campanas AS c ON m.campaign_id = c.campaign_id
