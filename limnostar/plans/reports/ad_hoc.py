"""Ad hoc SQL queries against the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from limnostar.sources.tables import Star, read_star

# The default query. It shows how to handle skewed point and campaign join keys in plain SQL:
# rows for the 1,000 hottest keys use a broadcast join against only those keys, and only the
# remaining rows are shuffled.
EFFORT_PER_OFFICE_SQL = """
WITH visits AS (
    SELECT campaign_id,
           point_id,
           count(*) AS n_registros,
           count(*) FILTER (WHERE signo_parametro = '<') AS n_below_limit
    FROM mediciones
    GROUP BY campaign_id, point_id
), busy_points AS (
    SELECT point_id FROM mediciones GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1000
), busy_campaigns AS (
    SELECT campaign_id FROM mediciones GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1000
), located AS (
    SELECT /*+ BROADCAST(busy) */ visits.*, txubigeo
    FROM visits
    JOIN (SELECT * FROM puntos SEMI JOIN busy_points USING (point_id)) AS busy USING (point_id)
    UNION ALL
    SELECT /*+ BROADCAST(busy_points) */ visits.*, txubigeo
    FROM visits ANTI JOIN busy_points USING (point_id) JOIN puntos USING (point_id)
), dated AS (
    SELECT /*+ BROADCAST(busy) */ located.*, coordinacion, anho
    FROM located
    JOIN (SELECT * FROM campanas SEMI JOIN busy_campaigns USING (campaign_id)) AS busy
        USING (campaign_id)
    UNION ALL
    SELECT /*+ BROADCAST(busy_campaigns) */ located.*, coordinacion, anho
    FROM located ANTI JOIN busy_campaigns USING (campaign_id) JOIN campanas USING (campaign_id)
)
SELECT coordinacion,
       anho,
       CAST(sum(n_registros) AS BIGINT) AS n_registros,
       CAST(sum(n_below_limit) AS BIGINT) AS n_below_limit,
       count(DISTINCT txubigeo) AS n_districts
FROM dated
GROUP BY coordinacion, anho
"""


def query_star(
    star: Star, text: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run Spark SQL on ``puntos``, ``campanas`` and ``mediciones`` with ``:name`` parameters."""
    star.register_views()
    return star.measurements.sparkSession.sql(text, args=dict(parameters or {}))


def sql_over_views(
    spark: SparkSession, data_dir: str, text: str = EFFORT_PER_OFFICE_SQL
) -> DataFrame:
    """Run a SQL query on the star schema; defaults to monitoring effort per office and year."""
    return query_star(read_star(spark, data_dir), text)
