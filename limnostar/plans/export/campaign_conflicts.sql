WITH attributes AS (
    SELECT
        campaign_id, fila, expediente, txorigen, coordinacion, tarea_tdr, matriz,
        laboratorio_anonimizado, rs, fechaini::TEXT AS fechaini, fechafin::TEXT AS fechafin,
        anho::TEXT AS anho, mes_num::TEXT AS mes_num
    FROM $cleaned_readings
    WHERE campaign_id IS NOT NULL
),
cells AS (
    SELECT *, first(cell) OVER (PARTITION BY campaign_id, attribute ORDER BY fila) AS first_cell
    FROM attributes
    UNPIVOT INCLUDE NULLS (cell FOR attribute IN (COLUMNS(* EXCLUDE (campaign_id, fila))))
)
SELECT
    campaign_id,
    attribute,
    count(*) AS n_rows,
    count(*) FILTER (cell IS DISTINCT FROM first_cell) AS n_differing,
    count(DISTINCT [cell]) AS n_values
FROM cells
GROUP BY ALL
HAVING n_differing > 0
