"""Validation checks for data that would be dropped or misparsed when loading an export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    min_by,
    size,
    struct,
    when,
)

from limnostar.functions.numbers import (
    has_noncontiguous_digits,
    holds_number,
    parse_decimal,
    parse_whole,
)
from limnostar.functions.text import parse_text
from limnostar.operators.shaping import fill_missing_labels
from limnostar.plans.export.cleaning import (
    clean_columns,
    cleaned,
    has_result,
    filter_rows_with_result,
)
from limnostar.schemas import (
    CAMPAIGN_COLUMNS,
    CAMPAIGNS_SCHEMA,
    DATE_COLUMNS,
    DECIMAL_COLUMNS,
    VALUE_COLUMNS,
    INTEGER_COLUMNS,
)
from limnostar.sources.filesystem import TemporaryFolder, exists, move
from limnostar.sources.outputs import publishing
from limnostar.sources.scratch import scratch_location
from limnostar.sources.tables import read_table, table_location

# Compare months by number, so that spelling differences are not reported as conflicts.
CAMPAIGN_ATTRIBUTES = [
    n for n in CAMPAIGNS_SCHEMA.names if n not in ("campaign_id", "cuc", "mes")
]


def with_rejection_reasons(export: DataFrame) -> DataFrame:
    """Add a ``reasons`` array listing the checks each raw row fails; empty for valid rows."""

    def cleans_to_null(name: str) -> Column:
        return cleaned(name).isNull()

    def has_number(name: str) -> Column:
        return holds_number(col(name))

    def is_invalid_integer(name: str) -> Column:
        return has_number(name) & cleans_to_null(name)

    checks = {
        "no_value": ~has_result(),
        "no_campaign": cleans_to_null("cuc"),
        "no_coordinates": ~has_number("coord_norte") | ~has_number("coord_este"),
        "no_year": ~has_number("anho"),
        "not_whole": is_invalid_integer("anho") | is_invalid_integer("txzona"),
        "no_month": cleans_to_null("mes_num"),
        "no_date": cleans_to_null("fecha_pto"),
    }
    reasons = array(*(when(condition, reason) for reason, condition in checks.items()))
    return export.withColumn("reasons", array_except(reasons, array(lit(None))))


def quarantine_export(export: DataFrame, output: str) -> None:
    """Write each raw row, with its ``reasons``, to either ``accepted`` or ``quarantine``."""
    spark = export.sparkSession
    validated = with_rejection_reasons(export)
    target = when(size("reasons") == 0, "accepted").otherwise("quarantine")
    with publishing(spark, output) as staging, TemporaryFolder(
        spark, staging, "split"
    ) as temp_dir:
        validated.withColumn("table", target).write.parquet(
            f"{temp_dir}/rows", partitionBy="table"
        )
        for name in ("accepted", "quarantine"):
            if exists(spark, partition_path := f"{temp_dir}/rows/table={name}"):
                move(spark, partition_path, table_location(staging, name))
            else:
                validated.limit(0).write.parquet(table_location(staging, name))


def validate_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid export rows under ``output`` and return one record per row and reason."""
    output = output or scratch_location(spark)
    quarantine_export(read_table(spark, data_dir, "lecturas"), output)
    quarantined = read_table(spark, output, "quarantine")
    return quarantined.select("fila", explode("reasons").alias("reason"))


def count_cleaning_losses(export: DataFrame) -> DataFrame:
    """Count missing, parsed and unparseable values per typed column, with the top failing value."""
    typed_cols = {
        name: name for name in (*DECIMAL_COLUMNS, *INTEGER_COLUMNS, *DATE_COLUMNS)
    }
    typed_cols["mes"] = "mes_num"
    # A column's parsed values share one group, so only unparseable values increase cardinality.
    outcomes = [
        when(
            cleaned(target).isNull(),
            _outcome_struct(source, False, parse_text(col(source))),
        ).otherwise(_outcome_struct(source, True, lit(None)))
        for source, target in typed_cols.items()
    ]
    counts = (
        export.select(inline(array(*outcomes))).groupBy("columna", "ok", "lost").count()
    )

    is_unparseable = col("lost").isNotNull()
    most_frequent = F.min(when(is_unparseable, struct(-col("count"), "lost")))
    losses = counts.groupBy("columna").agg(
        F.sum(when(~col("ok") & ~is_unparseable, col("count"))).alias("n_missing"),
        F.sum(when(col("ok"), col("count"))).alias("n_converted"),
        F.sum(when(is_unparseable, col("count"))).alias("n_lost"),
        most_frequent["lost"].alias("top_lost"),
    )
    return fill_missing_labels(losses, "columna", list(typed_cols))


def _outcome_struct(column: str, is_parsed: bool, unparsed_text: Column) -> Column:
    return struct(
        lit(column).alias("columna"),
        lit(is_parsed).alias("ok"),
        unparsed_text.alias("lost"),
    )


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export values that cleaning parses and those it silently converts to null."""
    return count_cleaning_losses(read_table(spark, data_dir, "lecturas"))


def find_misread_numbers(export: DataFrame) -> DataFrame:
    """Return raw values whose non-contiguous digits get concatenated, with the parsed number."""
    raw_value = col("cell")
    is_integer = col("columna").isin(*INTEGER_COLUMNS)
    parsed = when(is_integer, parse_whole(raw_value).cast("double")).otherwise(
        parse_decimal(raw_value)
    )
    return (
        export.unpivot("fila", [*INTEGER_COLUMNS, *DECIMAL_COLUMNS], "columna", "cell")
        .filter(has_noncontiguous_digits(raw_value) & parsed.isNotNull())
        .withColumn("read_as", parsed)
    )


def misread_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values that parse to a wrong number instead of null, such as ``2E3`` parsed as 23."""
    return find_misread_numbers(read_table(spark, data_dir, "lecturas"))


def find_discarded_values(export: DataFrame) -> DataFrame:
    """Return each number discarded in favour of an earlier value column, with the selected one."""
    values = clean_columns(export, ["fila", *VALUE_COLUMNS])
    sample_type = coalesce(
        *(when(col(name).isNotNull(), name) for name in VALUE_COLUMNS)
    )
    selected_cols = {
        "kept_tipo_muestra": sample_type,
        "kept_resultado": coalesce(*VALUE_COLUMNS),
    }
    return (
        values.withColumns(selected_cols)
        .unpivot(
            ["fila", *selected_cols], list(VALUE_COLUMNS), "tipo_muestra", "resultado"
        )
        .filter(col("resultado").isNotNull())
        .filter(col("tipo_muestra") != col("kept_tipo_muestra"))
        .select("fila", "tipo_muestra", "resultado", *selected_cols)
    )


def discarded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values discarded on load because each row yields only one measurement."""
    return find_discarded_values(read_table(spark, data_dir, "lecturas"))


def find_campaign_conflicts(export: DataFrame) -> DataFrame:
    """Return the attributes of each campaign for which any row differs from its first row."""
    # Each campaign has few distinct raw variants, so aggregate first and clean each one once.
    variants = (
        filter_rows_with_result(export)
        .groupBy(*CAMPAIGN_COLUMNS)
        .agg(count("*").alias("n"), F.min("fila").alias("fila"))
    )
    id_cols = ["campaign_id", "n", "fila"]
    value_counts = (
        clean_columns(variants, [*id_cols, *CAMPAIGN_ATTRIBUTES])
        .filter(col("campaign_id").isNotNull())
        .select(*id_cols, *(col(name).cast("string") for name in CAMPAIGN_ATTRIBUTES))
        .unpivot(id_cols, CAMPAIGN_ATTRIBUTES, "attribute", "value")
        .groupBy("campaign_id", "attribute", "value")
        .agg(F.sum("n").alias("n"), F.min("fila").alias("fila"))
    )
    return (
        value_counts.groupBy("campaign_id", "attribute")
        .agg(
            F.sum("n").alias("n_rows"),
            (F.sum("n") - min_by("n", "fila")).alias("n_differing"),
            count("*").alias("n_values"),
        )
        .filter(col("n_values") > 1)
    )


def campaign_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns whose later rows conflict with the first, which is the only one stored."""
    return find_campaign_conflicts(read_table(spark, data_dir, "lecturas"))
