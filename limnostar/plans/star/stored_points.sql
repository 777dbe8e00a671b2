-- The stored points with NaN as null.
SELECT * REPLACE (
    CASE WHEN NOT isnan(coord_norte) THEN coord_norte END AS coord_norte,
    CASE WHEN NOT isnan(coord_este) THEN coord_este END AS coord_este
)
FROM puntos
