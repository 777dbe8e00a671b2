SELECT * FROM $stored_measurements WHERE tipo_muestra = 'metales_totales' AND resultado IS NOT NULL
