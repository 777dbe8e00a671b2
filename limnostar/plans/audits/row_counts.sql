SELECT 'puntos' AS tabla, count(*) AS n_rows FROM puntos
UNION ALL
SELECT 'campanas', count(*) FROM campanas
UNION ALL
SELECT 'mediciones', count(*) FROM mediciones
