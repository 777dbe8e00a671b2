-- The slots of a strict feature vector.
SELECT unnest(range(4)) AS slot, unnest(['coord_norte', 'coord_este', 'anho', 'mes_num']) AS feature
UNION ALL
SELECT 4 + tipo_punto_idx::BIGINT, 'tipo_punto=' || tipo_punto
FROM $index_point_types
WHERE n_train > 0
