SELECT * FROM lecturas ORDER BY fila LIMIT 20
