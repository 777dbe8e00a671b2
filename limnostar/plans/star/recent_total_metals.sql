SELECT *
FROM $joined_measurements
WHERE tipo_muestra = 'metales_totales' AND resultado IS NOT NULL AND anho >= 2020
