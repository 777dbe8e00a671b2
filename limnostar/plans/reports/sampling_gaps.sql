WITH visits AS (
    SELECT point_id, dia, dia - lag(dia) OVER (PARTITION BY point_id ORDER BY dia) AS gap
    FROM (SELECT DISTINCT point_id, fecha_pto::DATE AS dia FROM mediciones)
    WHERE dia IS NOT NULL
)
SELECT
    point_id,
    count(*) AS n_days,
    min(dia) AS first_day,
    max(dia) AS last_day,
    max(gap) AS longest_gap_days,
    first(dia ORDER BY gap DESC, dia DESC) FILTER (gap IS NOT NULL) AS gap_ended_on
FROM visits
GROUP BY point_id
