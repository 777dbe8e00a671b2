"""Standardize analyte names and mass concentration units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from limnostar.functions.numbers import nan_to_null
from limnostar.operators.joins import join_lookup
from limnostar.plans.audits.readings import find_canonical_spellings
from limnostar.schemas import MEASUREMENTS_SCHEMA
from limnostar.sources.outputs import write_table
from limnostar.sources.scratch import materialize, scratch_location
from limnostar.sources.tables import read_table

MILLIGRAMS_PER_LITRE = "mg/L"
_MILLIGRAMS = ("mg/L", "mg/l")
# Match both the micro sign and the Greek mu, which look alike but are different code points.
_MICROGRAMS = ("\u00b5g/L", "\u00b5g/l", "\u03bcg/L", "\u03bcg/l")


def harmonize(measurements: DataFrame) -> DataFrame:
    """Map analytes to their canonical spelling and convert mass concentrations to mg/L.

    Other units are not converted. ``parametro_original`` and ``unidad_original`` preserve the
    input name and unit. The transformation is idempotent except for those two columns.
    """
    spellings = find_canonical_spellings(measurements).select("parametro", "usual")
    name_mapping = materialize(spellings.filter(col("parametro") != col("usual")))
    joined = join_lookup(
        measurements,
        name_mapping,
        ["parametro"],
        spread_by="measurement_id",
        how="left",
    )

    unit = col("unidad_medida_parametro")
    value = nan_to_null(col("resultado"))
    is_mass_unit = unit.isin(*_MILLIGRAMS, *_MICROGRAMS)
    update_exprs = {
        "parametro": coalesce("usual", "parametro"),
        "unidad_medida_parametro": when(is_mass_unit, MILLIGRAMS_PER_LITRE).otherwise(
            unit
        ),
        "resultado": when(unit.isin(*_MICROGRAMS), value / 1000).otherwise(value),
    }
    return joined.select(
        *(
            update_exprs.get(name, col(name)).alias(name)
            for name in MEASUREMENTS_SCHEMA.names
        ),
        col("parametro").alias("parametro_original"),
        unit.alias("unidad_original"),
    )


def harmonize_measurements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write harmonized ``mediciones`` under ``output`` so reports and models use comparable values.

    If ``output`` is the data folder itself, the previous table is moved to ``_superseded``.
    """
    harmonized = harmonize(read_table(spark, data_dir, "mediciones"))
    return write_table(harmonized, output or scratch_location(spark), "mediciones")
