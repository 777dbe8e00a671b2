WITH typed AS (
    SELECT archivo, generate_subscripts(fields, 1) AS posicion, unnest(fields) AS original
    FROM $record_fields
    WHERE is_header
),
named AS (
    SELECT
        *,
        lower(strip_accents(replace(original, 'º', 'o')))
            .regexp_replace('^[\s\pZ]+|[\s\pZ]+\z', '', 'g')
            .regexp_replace('[._ -]+', '_', 'g')
            .regexp_replace('[^\pL\pN_]', '', 'g') AS normalized
    FROM typed
)
SELECT
    *,
    normalized IN (
        SELECT column_name
        FROM information_schema.columns
        WHERE table_name = 'lecturas' AND column_name <> 'fila'
    ) AS is_known,
    posicion > min(posicion) OVER (PARTITION BY archivo, normalized) AS is_repeat
FROM named
