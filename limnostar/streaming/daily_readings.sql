SELECT
    fecha_pto::DATE AS dia,
    tipo_muestra,
    sum(n_copies)::BIGINT AS n_received,
    count(*) AS n_distinct
FROM $dedup_measurements
GROUP BY ALL
