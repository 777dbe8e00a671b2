-- The mean is the highest value less the area under the estimated distribution function.
WITH counts AS (
    SELECT
        parametro,
        unidad_medida_parametro,
        resultado,
        count(*) AS n,
        count(*) FILTER (signo_parametro = '<') AS n_below
    FROM mediciones
    WHERE tipo_muestra = 'metales_totales' AND NOT isnan(resultado)
    GROUP BY ALL
), steps AS (
    SELECT
        *,
        resultado - lag(resultado, 1, resultado) OVER rising AS width,
        1 - (n - n_below) / sum(n) OVER rising AS factor
    FROM counts
    WINDOW rising AS (PARTITION BY parametro, unidad_medida_parametro ORDER BY resultado)
), areas AS (
    SELECT *, width * product(factor) OVER falling AS area
    FROM steps
    WINDOW falling AS (PARTITION BY parametro, unidad_medida_parametro ORDER BY resultado DESC)
)
SELECT
    parametro,
    unidad_medida_parametro,
    sum(n)::BIGINT AS n_registros,
    sum(n_below)::BIGINT AS n_below_limit,
    sum(resultado * n) / sum(n) AS promedio,
    max(resultado) - sum(area) AS km_mean
FROM areas
GROUP BY ALL
