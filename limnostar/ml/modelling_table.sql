SELECT
    measurement_id,
    resultado,
    coord_norte,
    coord_este,
    anho::DOUBLE AS anho,
    mes_num::DOUBLE AS mes_num,
    coalesce(nullif(trim(tipo_punto, ' '), ''), 'DESCONOCIDO') AS tipo_punto
FROM $joined_measurements
WHERE tipo_muestra = 'metales_totales'
    AND resultado IS NOT NULL
    AND coord_norte IS NOT NULL
    AND coord_este IS NOT NULL
