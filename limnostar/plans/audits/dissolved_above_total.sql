SELECT
    campaign_id, point_id, fecha_pto, hora_pto, parametro, unidad_medida_parametro,
    max(resultado) FILTER (starts_with(tipo_muestra, 'metales_disueltos')) AS disuelto,
    max(resultado) FILTER (starts_with(tipo_muestra, 'metales_totales')) AS total
FROM $stored_measurements
WHERE campaign_id IS NOT NULL
    AND fecha_pto IS NOT NULL
    AND parametro IS NOT NULL
    AND signo_parametro IS DISTINCT FROM '<'
GROUP BY ALL
HAVING disuelto > total
