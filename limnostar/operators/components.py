"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from limnostar.operators.joins import join_lookup
from limnostar.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the edges ``a``-``b`` with a representative node as ``component``."""
    remaining_edges, merges = contract_graph(edges, max_edges=0)
    if not merges:
        return remaining_edges.toDF("node", "component")
    return propagate_labels(merges[-1], merges[:-1])


def contract_graph(
    edges: DataFrame, max_edges: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Contract the graph to at most ``max_edges`` edges; return them and each step's node mapping.

    Each step merges every node into whichever of itself and its neighbours has the lowest hash.
    That shrinks the graph by a constant factor on average, regardless of topology, so even a long
    chain takes a logarithmic number of steps.
    """
    edges = materialize(edges.select("a", "b").distinct())
    merges = []
    while edges.count() > max_edges:
        merges.append(materialize(_choose_merges(edges, step=len(merges))))
        edges = materialize(_apply_merges(edges, merges[-1]))
    return edges, merges


def propagate_labels(labels: DataFrame, merges: Sequence[DataFrame]) -> DataFrame:
    """Propagate component labels from a contracted graph back to the original nodes."""
    for mapping in reversed(merges):
        labels = materialize(relabel(mapping, "component", labels, spread_by="node"))
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame, spread_by: str) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unlabelled nodes unchanged."""
    joined = join_lookup(
        df, labels.toDF(column, "_label"), [column], spread_by=spread_by, how="left"
    )
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _choose_merges(edges: DataFrame, step: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return xxhash64(lit(step), node)

    min_endpoint = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("component")
    )


def _apply_merges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    merged = relabel(
        relabel(edges, "a", mapping, spread_by="b"), "b", mapping, spread_by="a"
    )
    return (
        merged.filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
