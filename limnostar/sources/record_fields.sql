-- The unquoted fields of every non-blank CSV record, and whether it is its file's header.
SELECT
    archivo,
    registro_id,
    registro_id = min(registro_id) OVER (PARTITION BY archivo) AS is_header,
    [
        CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(
            ltrim(texto, chr(65279)) || ',', '("(?:[^"]|"")*"|[^,]*),', 1
        )
    ] AS fields
FROM registros_csv
WHERE regexp_matches(texto, '\S')
