-- One row for each strict slot of each complete modelling row.
WITH types AS (
    SELECT *, count(*) FILTER (n_train > 0) OVER () AS n_types FROM $index_point_types
),
slots AS (
    SELECT *, unnest(range(4 + n_types)) AS slot
    FROM $split_rows
    JOIN types USING (tipo_punto)
    WHERE anho IS NOT NULL AND mes_num IS NOT NULL
)
SELECT
    measurement_id,
    split,
    tipo_punto_idx,
    slot,
    coalesce(
        [coord_norte, coord_este, anho, mes_num][slot + 1], (slot = 4 + tipo_punto_idx)::DOUBLE
    ) AS amount
FROM slots
