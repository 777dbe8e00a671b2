WITH cells AS (
    SELECT fila, name, cell
    FROM $stripped_cells
    UNPIVOT INCLUDE NULLS (cell FOR name IN (fechaini, fechafin, fecha_pto))
),
parts AS (
    SELECT
        fila,
        name,
        regexp_extract(cell, '^[^ T]*') AS day_text,
        regexp_replace(cell, '^[^ T]*', '') AS time_text
    FROM cells
),
parsed AS (
    SELECT
        fila,
        name,
        CASE
            WHEN regexp_full_match(day_text, '\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}')
                THEN try_strptime(replace(day_text, '-', '/'), '%d/%m/%Y')
            WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d')
                THEN try_strptime(day_text, '%Y-%m-%d')
            WHEN regexp_full_match(day_text, '\d{8}') AND time_text = ''
                THEN try_strptime(day_text, '%Y%m%d')
        END::DATE + CASE
            WHEN time_text = '' THEN TIME '00:00'
            WHEN regexp_full_match(time_text, '[ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                THEN try_cast(time_text[2:] AS TIME)
        END AS moment
    FROM parts
),
in_range AS (
    SELECT fila, name, CASE WHEN year(moment) BETWEEN 1678 AND 2261 THEN moment END AS moment
    FROM parsed
)
SELECT
    fila,
    max(moment) FILTER (name = 'fechaini') AS fechaini,
    max(moment) FILTER (name = 'fechafin') AS fechafin,
    max(moment) FILTER (name = 'fecha_pto') AS fecha_pto
FROM in_range
GROUP BY fila
