-- The number in each numeric export cell, before years and zones are checked to be whole.
WITH parsed AS (
    SELECT
        fila,
        try_cast(regexp_replace(
            replace(COLUMNS('^(anho|txzona|coord_.*|otros|btex|hidro.*|metales_.*)'), ',', '.'),
            '[^0-9.-]', '', 'g'
        ) AS DOUBLE) AS '\0'
    FROM lecturas
)
SELECT
    fila,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE fila)) THEN COLUMNS(* EXCLUDE fila) END AS '\0'
FROM parsed
