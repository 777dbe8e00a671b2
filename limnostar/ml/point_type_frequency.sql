SELECT tipo_punto, count(*) AS n_rows
FROM $modelling_table
GROUP BY tipo_punto
ORDER BY n_rows DESC, tipo_punto
