WITH spellings AS (
    SELECT parametro, count(*) AS n_rows, upper(strip_accents(parametro)) AS folded
    FROM mediciones
    WHERE parametro IS NOT NULL
    GROUP BY parametro
)
SELECT *, first(parametro) OVER (PARTITION BY folded ORDER BY n_rows DESC, parametro) AS usual
FROM spellings
