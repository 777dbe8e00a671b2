"""Synthetic modelling data in which each sample has many widely spread readings."""

from pyspark.sql.functions import col, lit, pmod, xxhash64

from limnostar.ml.dataset import label_rows, split_rows

N_SAMPLES = 60


def make_synthetic_samples(spark):
    sample_id = col("id") % N_SAMPLES
    df = spark.range(100 * N_SAMPLES, numPartitions=1).select(
        col("id").alias("measurement_id"),
        (sample_id + pmod(xxhash64("id"), lit(40))).cast("double").alias("resultado"),
        sample_id.cast("double").alias("coord_norte"),
        (sample_id % 7).cast("double").alias("coord_este"),
        (2018 + sample_id % 4).cast("double").alias("anho"),
        (1 + sample_id % 5).cast("double").alias("mes_num"),
        (sample_id % 3).cast("string").alias("tipo_punto"),
    )
    return label_rows(split_rows(df))
