SELECT
    txubigeo,
    parametro,
    unidad_medida_parametro,
    count(*) AS n_registros,
    count(DISTINCT point_id) AS n_points,
    avg(resultado) AS promedio,
    max(resultado) AS maximo,
    quantile_disc(resultado, 0.5) AS mediana,
    first(point_id ORDER BY resultado DESC, point_id) AS top_point_id
FROM $recent_total_metals
GROUP BY ALL
