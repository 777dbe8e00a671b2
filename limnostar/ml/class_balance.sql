WITH judged AS (
    SELECT split, resultado, quantile_disc(resultado, 0.75) FILTER (split = 'train') OVER () AS q75
    FROM $split_rows
)
SELECT
    split,
    (resultado >= q75)::DOUBLE AS label,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY split) AS share,
    q75
FROM judged
WHERE q75 IS NOT NULL
GROUP BY split, label, q75
