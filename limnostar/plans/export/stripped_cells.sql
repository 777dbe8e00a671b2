-- Every export cell without outer white space, and null for placeholders.
SELECT
    fila,
    nullif(nullif(regexp_replace(
        COLUMNS(* EXCLUDE fila), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+\z', '', 'g'
    ), ''), '-') AS '\0'
FROM lecturas
