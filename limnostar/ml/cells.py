"""Bin and pre-aggregate feature vectors for random forest training.

A cell is one combination of bins. Trees split only at bin edges, so rows in the same cell are
indistinguishable and their count is a sufficient statistic. The number of cells is bounded by the
bins, regardless of the input's row count or cardinality.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    col,
    collect_list,
    count,
    flatten,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from limnostar.ml.dataset import NUMERIC_PREDICTORS, NoTrainingRowsError
from limnostar.operators.numbering import with_running_totals
from limnostar.sources.scratch import materialize, checkpoint_partitions, scratch_scope

# Matches the default maxBins of MLlib's trees.
MAX_BINS = 32

_N_NUMERIC = len(NUMERIC_PREDICTORS)
_CELLS_PER_BLOCK = 2_000
_MAX_BLOCKS_PER_TASK = 30


@dataclass(frozen=True)
class CandidateSplits:
    """Candidate tree splits. Each bin and each indicator has one code and one split.

    Split ``i`` sends a vector right if its ``slot[i]`` exceeds ``threshold[i]``. For a cell this
    means that its code in ``column[i]`` is at least ``i`` and below ``end[i]``. The split for a
    feature's lowest bin, such as split 0, sends everything right.
    """

    slot: np.ndarray
    threshold: np.ndarray
    column: np.ndarray
    end: np.ndarray

    @property
    def n_slots(self) -> int:
        """The length of the feature vector."""
        return int(self.slot[-1]) + 1

    def bin_of(self, predictor: str, features: Column) -> Column:
        """Return the bin index of a numeric predictor, given the feature vector as an array."""
        slot = NUMERIC_PREDICTORS.index(predictor)
        edges = self.threshold[self.slot == slot][1:].tolist()
        return sum(((features[slot] > edge).cast("int") for edge in edges), lit(0))


@dataclass(frozen=True)
class BinnedCells:
    """Training rows aggregated into cells, with their candidate splits.

    ``blocks`` has a ``block`` ID and the flat array ``cells``, which holds for each cell one code
    per predictor, the label and the row count. A cell's block and its position within the block
    depend only on the data, so per-block random sampling is reproducible on any cluster.
    """

    blocks: DataFrame
    splits: CandidateSplits


def count_cells(train: DataFrame, n_slots: int) -> BinnedCells:
    """Count rows grouped by ``label`` and binned ``features``.

    Each vector holds the numeric predictors followed by indicators, at most one of them positive.

    Raises:
        NoTrainingRowsError: If there are no rows.
    """
    with scratch_scope(train.sparkSession):
        vectors = materialize(_count_vectors(train, n_slots))
        indicator_counts = (
            vectors.groupBy("indicator", "height").agg(F.sum("n_rows")).collect()
        )
        if not indicator_counts:
            raise NoTrainingRowsError("a forest needs at least one training row")
        edges = _compute_bin_edges(
            vectors, n_rows=sum(n_rows for _, _, n_rows in indicator_counts)
        )
        indicator_values = np.full(n_slots - _N_NUMERIC, math.inf)
        for indicator, value, _ in indicator_counts:
            indicator_values[indicator] = value
        splits = _build_candidate_splits(edges, indicator_values)

        bins = [*map(_bin_index, NUMERIC_PREDICTORS, edges), col("indicator")]
        code_offsets = np.searchsorted(splits.slot, range(len(bins))).tolist()
        codes = [bin_idx + offset for bin_idx, offset in zip(bins, code_offsets)]
        key = array(*codes, col("label").cast("bigint")).alias("key")
        cells = materialize(vectors.groupBy(key).agg(F.sum("n_rows").alias("n_rows")))
        return BinnedCells(_partition_into_blocks(cells), splits)


def _count_vectors(train: DataFrame, n_slots: int) -> DataFrame:
    """Count rows by label, numeric features, active ``indicator`` and its value (``height``)."""
    df = train.select("label", vector_to_array("features").alias("slots"))
    indicators = F.slice("slots", _N_NUMERIC + 1, n_slots - _N_NUMERIC)
    indicator_value = array_max(indicators)
    return df.groupBy(
        "label",
        *(
            col("slots")[slot].alias(name)
            for slot, name in enumerate(NUMERIC_PREDICTORS)
        ),
        (array_position(indicators, indicator_value) - 1).alias("indicator"),
        indicator_value.alias("height"),
    ).agg(count("*").alias("n_rows"))


def _compute_bin_edges(vectors: DataFrame, n_rows: int) -> list[list[float]]:
    """Compute each numeric feature's edges as midpoints between roughly equal-frequency bins.

    A feature with at most ``MAX_BINS`` distinct values gets one bin per value.
    """
    slot_and_value = posexplode(array(*NUMERIC_PREDICTORS)).alias("slot", "value")
    value_counts = (
        vectors.select(slot_and_value, "n_rows")
        .groupBy("slot", "value")
        .agg(F.sum("n_rows").alias("n_rows"), lit(1).alias("n_values"))
    )
    mid_rank = col("n_rows_so_far") - col("n_rows") / 2
    value_ranges = (
        with_running_totals(
            value_counts, ["slot"], col("value"), ["n_rows", "n_values"]
        )
        .groupBy(
            "slot",
            floor(mid_rank * MAX_BINS / n_rows).alias("bin"),
            least("n_values_so_far", lit(MAX_BINS + 1)).alias("rank"),
        )
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
        .collect()
    )
    high_cardinality = {row.slot for row in value_ranges if row.rank > MAX_BINS}
    edges = [[] for _ in NUMERIC_PREDICTORS]
    for prev, curr in pairwise(sorted(value_ranges)):
        if prev.slot == curr.slot and (
            prev.bin != curr.bin or prev.slot not in high_cardinality
        ):
            edges[prev.slot].append((prev.highest + curr.lowest) / 2)
    return edges


def _bin_index(name: str, edges: list[float]) -> Column:
    return size(
        F.filter(lit(edges).cast("array<double>"), lambda edge: edge < col(name))
    )


def _build_candidate_splits(
    edges: list[list[float]], indicator_values: np.ndarray
) -> CandidateSplits:
    thresholds = [
        *([-math.inf, *e] for e in edges),
        *([value / 2] for value in indicator_values),
    ]
    slot = np.repeat(range(len(thresholds)), [len(t) for t in thresholds])
    end = np.searchsorted(slot, slot, side="right")
    return CandidateSplits(
        slot, np.concatenate(thresholds), np.minimum(slot, _N_NUMERIC), end
    )


def _partition_into_blocks(cells: DataFrame) -> DataFrame:
    n_blocks = math.ceil(cells.count() / _CELLS_PER_BLOCK)
    n_cores = cells.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        n_blocks, n_cores * math.ceil(n_blocks / (n_cores * _MAX_BLOCKS_PER_TASK))
    )
    sorted_cells = sort_array(collect_list(array_append("key", col("n_rows"))))
    return checkpoint_partitions(
        cells.withColumn("block", pmod(xxhash64("key"), lit(n_blocks)).cast("int"))
        .repartitionById(n_partitions, "block")
        .groupBy("block")
        .agg(flatten(sorted_cells).alias("cells"))
    )
