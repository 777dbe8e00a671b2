WITH checks AS (
    SELECT
        fila,
        e.resultado IS NULL AS no_value,
        e.cuc IS NULL AS no_campaign,
        e.coord_norte IS NULL OR e.coord_este IS NULL AS no_coordinates,
        n.anho IS NULL AS no_year,
        (n.anho IS NOT NULL AND e.anho IS NULL)
            OR (n.txzona IS NOT NULL AND e.txzona IS NULL) AS not_whole,
        e.mes_num IS NULL AS no_month,
        e.fecha_pto IS NULL AS no_date
    FROM $cleaned_export AS e
    JOIN $cell_numbers AS n USING (fila)
)
SELECT fila, reason
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE fila) INTO NAME reason VALUE applies)
WHERE applies
