-- Brute force: compares every two points of a name, which only suits small tables.
WITH RECURSIVE located AS $stored_points,
links AS (
    SELECT a.point_id AS point_id, b.point_id AS neighbour
    FROM located AS a
    JOIN located AS b
        ON a.punto_muestreo = b.punto_muestreo AND a.txzona IS NOT DISTINCT FROM b.txzona
    WHERE (a.coord_norte - b.coord_norte) ** 2 + (a.coord_este - b.coord_este) ** 2 <= 2500
),
reached (origin, point_id) AS (
    SELECT point_id, point_id FROM puntos
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (point_id)
)
SELECT point_id, min(origin) AS site_id, count(*) AS n_points
FROM reached
GROUP BY point_id
