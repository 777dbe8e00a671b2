-- The stored measurements with NaN as null.
SELECT * REPLACE (CASE WHEN NOT isnan(resultado) THEN resultado END AS resultado) FROM mediciones
