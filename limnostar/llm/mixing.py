"""Weighted source mixing by capped water-filling, using only built-in DataFrame functions.

Each source's target is its weight times a shared water level, capped at ``max_epochs`` times its
size. The level is raised until the targets exhaust the budget. Each document is then repeated once
per full epoch of its source, and the remaining partial epoch is sampled in seeded random order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from limnostar.llm.documents import join_document_rows, row_key
from limnostar.llm.tokens import WORD_PATTERN
from limnostar.operators.joins import join_null_safe, join_lookup
from limnostar.operators.numbering import add_row_numbers
from limnostar.operators.sizing import shuffle_partitions
from limnostar.sources.scratch import materialize

_BUCKETS_PER_PARTITION = 4


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` in code point order, nulls last."""
    sources = documents.select(
        "source", col("source").isNull().alias("is_null")
    ).distinct()
    ranked = add_row_numbers(sources, ["is_null", "source"], "rank", after=-1)
    weight = lit([float(weight) for weight in pattern])[col("rank") % len(pattern)]
    return ranked.select("source", weight.alias("weight"))


def water_fill(sources: DataFrame, budget_ratio: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column computed from each source's ``weight`` and ``source_size``.

    Each iteration clamps the sources that reach their cap and redistributes the excess to the
    others by weight. It needs only one aggregation, so sources are never collected to the driver.
    If every source is clamped, the targets fall short of the budget.
    """
    cap = col("source_size") * float(max_epochs)
    level, n_clamped = 0.0, None
    while True:
        is_clamped = col("weight") * level >= cap
        stats = sources.agg(
            count_if(is_clamped).alias("n_clamped"),
            F.sum("source_size").alias("size"),
            F.sum(when(is_clamped, cap).otherwise(0)).alias("spent"),
            F.sum(when(~is_clamped, col("weight"))).alias("open_weight"),
        ).first()
        if stats.n_clamped == n_clamped or not stats.open_weight:
            return sources.withColumn("target", least(col("weight") * level, cap))
        n_clamped = stats.n_clamped
        level = max(
            level, (budget_ratio * stats.size - stats.spent) / stats.open_weight
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_epochs: float,
    seed: int = 0,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Compute how many times each document appears in the mix.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (word count), the ``carry``
    columns, the source's ``source_size`` and ``target``, ``repeats``, and ``taken`` (size times
    repeats). Each source's sampled word count is within half a document of its target. The result
    depends on the seed but not on partitioning.

    A null text has size 0, and a null source is treated as a regular source. Duplicate rows and
    rows with a null ID are counted individually. Sources with no words or no positive weight are
    not sampled. Empty input produces an empty result.

    Args:
        weights: Rows of ``source`` and ``weight``. Weights for the same source are summed.
        budget_ratio: The word budget, as a multiple of the total word count of all documents.
        carry: Small, sortable pass-through columns. Names must not collide with output columns.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = materialize(
        documents.select("doc_id", "source", size.alias("size"), *carry)
    )

    # Split each source's random order into buckets (``lane``), so the running sum over a large
    # source does not end up in a single task.
    n_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(documents.sparkSession)
    sort_key = xxhash64(lit(seed), "doc_id")
    bucketed_docs = doc_sizes.withColumns(
        {"draw": sort_key, "lane": shiftright(sort_key, 64 - n_buckets.bit_length())}
    )
    buckets = _plan_source_buckets(bucketed_docs, weights, budget_ratio, max_epochs)

    bucket_window = Window.partitionBy("source", "lane").orderBy(
        "draw", *doc_sizes.columns
    )
    running_total = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    bucketed_docs = bucketed_docs.withColumn("middle", running_total - col("size") / 2)
    joined = join_lookup(
        bucketed_docs, buckets, ["source", "lane"], spread_by="draw", null_safe=True
    )

    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - full_epochs * col("source_size")
    repeats = full_epochs + (col("before_lane") + col("middle") < remainder).cast(
        "long"
    )
    return joined.select(
        *doc_sizes.columns,
        "source_size",
        "target",
        repeats.alias("repeats"),
        (repeats * col("size")).alias("taken"),
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row as many times as :func:`plan_mix` specifies, preserving all columns."""
    plan = plan_mix(
        documents, weights, budget_ratio, max_epochs, seed, carry=[row_key()]
    )
    sampled = plan.filter(col("repeats") > 0)
    sampled = materialize(
        sampled.select(
            "row_key", "repeats", monotonically_increasing_id().alias("place")
        )
    )
    rows = join_document_rows(sampled, documents, spread_by="place")
    return rows.select("row", explode(sequence(lit(1), "repeats"))).select("row.*")


def _plan_source_buckets(
    bucketed_docs: DataFrame, weights: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Return each bucket's starting word offset in its source, with the source's size and target."""
    buckets = materialize(
        bucketed_docs.groupBy("source", "lane").agg(F.sum("size").alias("lane_size"))
    )
    source_sizes = buckets.groupBy("source").agg(
        F.sum("lane_size").alias("source_size")
    )
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    weights = weights.groupBy("source").agg(F.sum(weight).alias("weight"))
    sources = join_null_safe(source_sizes, weights, ["source"], "left").fillna(
        {"weight": 0.0}
    )
    targets = water_fill(materialize(sources), budget_ratio, max_epochs)

    running_total = F.sum("lane_size").over(
        Window.partitionBy("source").orderBy("lane")
    )
    buckets = buckets.withColumn("before_lane", running_total - col("lane_size"))
    return materialize(
        join_null_safe(buckets, targets, ["source"]).drop("lane_size", "weight")
    )
