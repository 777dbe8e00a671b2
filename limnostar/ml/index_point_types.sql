WITH counts AS (
    SELECT
        tipo_punto,
        count(*) FILTER (split = 'train') AS n_train,
        count(*) FILTER (split = 'test') AS n_test
    FROM $split_rows
    GROUP BY tipo_punto
)
SELECT
    *,
    CASE
        WHEN n_train > 0 THEN row_number() OVER (ORDER BY n_train DESC, tipo_punto) - 1
        ELSE count(*) FILTER (n_train > 0) OVER ()
    END::DOUBLE AS tipo_punto_idx
FROM counts
