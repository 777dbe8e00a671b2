SELECT
    *,
    CASE
        WHEN ('0x' || md5('42:' || measurement_id)[:8])::BIGINT < 0.8 * 2 ** 32 THEN 'train'
        ELSE 'test'
    END AS split
FROM $modelling_table
