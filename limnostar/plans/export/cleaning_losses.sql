WITH converted AS (
    SELECT
        fila,
        COLUMNS('^(anho|txzona|coord_.*|fecha.*|otros|btex|hidro.*|metales_.*)')
            IS NOT NULL AS '\0',
        mes_num IS NOT NULL AS mes
    FROM $cleaned_export
),
tallies AS (
    SELECT columna, ok, cell, count(*) AS n
    FROM (UNPIVOT converted ON COLUMNS(* EXCLUDE fila) INTO NAME columna VALUE ok)
    LEFT JOIN (UNPIVOT $stripped_cells ON COLUMNS(* EXCLUDE fila) INTO NAME columna VALUE cell)
        USING (fila, columna)
    GROUP BY ALL
)
SELECT
    columna,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS n_missing,
    coalesce(sum(n) FILTER (ok), 0)::BIGINT AS n_converted,
    coalesce(sum(n) FILTER (cell IS NOT NULL AND NOT ok), 0)::BIGINT AS n_lost,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL AND NOT ok) AS top_lost
FROM tallies
GROUP BY columna
