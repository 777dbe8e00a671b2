WITH loaded AS (
    SELECT fila, COLUMNS(* EXCLUDE fila)::DOUBLE AS '\0' FROM $clean_numbers
)
SELECT fila, columna, cell, read_as
FROM (UNPIVOT lecturas ON COLUMNS(* EXCLUDE fila) INTO NAME columna VALUE cell)
JOIN (UNPIVOT loaded ON COLUMNS(* EXCLUDE fila) INTO NAME columna VALUE read_as)
    USING (fila, columna)
WHERE NOT regexp_full_match(
    regexp_extract(regexp_replace(cell, '[\pZ\t-\r\x1c-\x1f\x85]', ' ', 'g'), '\d(.*\d)?'),
    '([1-9]\d?\d?( \d\d\d)+|\d+)( *[.,] *\d+)?'
)
