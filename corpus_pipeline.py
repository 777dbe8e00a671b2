"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory containing the labels and the benchmark. Every stage but the last
preserves the input schema, so a stage can be rerun from the previous stage's materialized output.

Texts are never truncated, extra columns pass through regardless of name, and empty input gives
empty output. Filters keep or drop duplicate rows together; mixing and sharding count each row.
"""

from pyspark.sql import DataFrame, SparkSession

from limnostar.llm.decontamination import drop_contaminated
from limnostar.llm.jaccard import drop_near_duplicates
from limnostar.llm.mixing import assign_cyclic_weights, mix_documents
from limnostar.llm.quality import fit_quality_model
from limnostar.llm.queries import (
    BUDGET_RATIO,
    MAX_EPOCHS,
    N_SHARDS,
    SOURCE_WEIGHTS,
    training_labels,
)
from limnostar.llm.sharding import with_shards
from limnostar.sources.scratch import materialize
from limnostar.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty."""
    return fit_quality_model(docs, training_labels(spark, sf_dir)).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Rows with no id or no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Rows with no id or no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to approximate its target."""
    return mix_documents(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), BUDGET_RATIO, MAX_EPOCHS
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row, including duplicates. Equal texts share a shard."""
    return with_shards(docs, N_SHARDS)


STAGES = [
    ("quality_classifier", keep_good),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
