WITH counts AS (
    SELECT 'lecturas' AS tabla, count(*) AS n_rows, count(COLUMNS(*)) AS '\0' FROM lecturas
    UNION ALL BY NAME
    SELECT 'campanas' AS tabla, count(*) AS n_rows, count(COLUMNS(*)) AS '\0' FROM campanas
    UNION ALL BY NAME
    SELECT 'puntos' AS tabla, count(*) AS n_rows, count(COLUMNS(*)) AS '\0' FROM $stored_points
    UNION ALL BY NAME
    SELECT 'mediciones' AS tabla, count(*) AS n_rows, count(COLUMNS(*)) AS '\0'
    FROM $stored_measurements
)
SELECT
    tabla,
    columna,
    ordinal_position::BIGINT AS posicion,
    replace(lower(data_type), 'varchar', 'string') AS tipo,
    n_rows,
    n_present
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (tabla, n_rows)) INTO NAME columna VALUE n_present)
JOIN information_schema.columns ON table_name = tabla AND column_name = columna
