"""Exact 2D single-linkage clustering that avoids all-pairs comparisons in dense regions.

Points are bucketed into grid cells small enough that all points in a cell are linked. It then
suffices to check whether two nearby cells have *any* link. Their bounding boxes can rule one out,
and a sample point from each can confirm one. Unresolved pairs are subdivided into smaller boxes
and tested again; single-point boxes always resolve.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    min_by,
    rint,
    struct,
)

from limnostar.operators.components import connected_components, relabel
from limnostar.operators.joins import join_null_safe, join_lookup
from limnostar.operators.shaping import union_all
from limnostar.sources.scratch import materialize

_AXES = ("x", "y")
_CELL_PAIR_COLUMNS = ["cell_a", "cell_b"]
# Each refinement divides the side length of a box by this factor.
_REFINEMENT_FACTOR = 4


def cluster_nearby(
    df: DataFrame,
    id_col: str,
    keys: Sequence[str],
    coordinate_cols: Sequence[str],
    radius: float,
) -> DataFrame:
    """Assign each ``id_col`` value a ``cluster``, labelled with the id of one of its members.

    Two rows are linked if their ``keys`` match (null-safe) and their positions are at most
    ``radius`` apart. Both ``coordinate_cols`` must be finite. Clusters are connected components.
    """
    # Division by a power of two is exact, so rounding never puts a point in the wrong cell.
    cell_size = 2.0 ** math.floor(math.log2(radius / math.sqrt(2)))
    points = df.select(
        col(id_col).alias("id"),
        *keys,
        *(
            col(name).alias(axis)
            for name, axis in zip(coordinate_cols, _AXES, strict=True)
        ),
    ).withColumn("square", _grid_index(cell_size))

    cell_key = [*keys, "square"]
    cells = materialize(
        points.groupBy(*cell_key).agg(F.min("id").alias("cell"), _bounding_box())
    )
    joined = join_lookup(
        points, cells.drop("box"), cell_key, spread_by="id", null_safe=True
    )
    members = materialize(joined.select("id", "cell", *_AXES))

    neighbours = _find_neighbour_pairs(
        cells, keys, reach=math.floor(radius / cell_size) + 1
    )
    components = connected_components(
        _find_cell_edges(neighbours, members, cell_size, radius)
    )
    clusters = relabel(members.select("id", "cell"), "cell", components, spread_by="id")
    return clusters.toDF(id_col, "cluster")


def _grid_index(cell_size: float) -> Column:
    """Return a point's grid cell index, using doubles so that large coordinates do not overflow."""
    indexes = []
    for axis in _AXES:
        scaled = col(axis) / cell_size
        rounded = rint(scaled)
        indexes.append((rounded - (rounded > scaled).cast("double")).alias(axis))
    return struct(*indexes)


def _bounding_box() -> Column:
    """Aggregate a group of points into their bounding box and one sample point."""
    fields = []
    for axis in _AXES:
        fields += [
            F.min(axis).alias(f"min_{axis}"),
            F.max(axis).alias(f"max_{axis}"),
            min_by(axis, "id").alias(axis),
        ]
    return struct(*fields).alias("box")


def _find_neighbour_pairs(
    cells: DataFrame, keys: Sequence[str], reach: int
) -> DataFrame:
    """Return each unordered pair of cells at most ``reach`` grid steps apart."""
    offsets = [
        offset
        for offset in product(range(-reach, reach + 1), repeat=2)
        if offset > (0, 0)
    ]
    neighbours = [
        struct((col("square_a.x") + dx).alias("x"), (col("square_a.y") + dy).alias("y"))
        for dx, dy in offsets
    ]
    left = _suffix_box_columns(cells, "a").withColumn(
        "square_b", explode(array(*neighbours))
    )
    return join_null_safe(
        left, _suffix_box_columns(cells, "b"), [*keys, "square_b"]
    ).drop(*keys)


def _find_cell_edges(
    pairs: DataFrame, members: DataFrame, cell_size: float, radius: float
) -> DataFrame:
    """Return edges ``(a, b)`` between cells that have a pair of points within ``radius``."""
    edges = []
    while True:
        pairs = materialize(pairs.filter(_min_squared_distance() <= radius**2))
        edges.append(
            pairs.filter(_sample_squared_distance() <= radius**2)
            .select(*_CELL_PAIR_COLUMNS)
            .distinct()
        )
        unresolved = materialize(pairs.join(edges[-1], _CELL_PAIR_COLUMNS, "left_anti"))
        if unresolved.isEmpty():
            return union_all(edges).toDF("a", "b")
        pairs = _refine_box_pairs(unresolved, members, cell_size)
        cell_size /= _REFINEMENT_FACTOR


def _refine_box_pairs(
    pairs: DataFrame, members: DataFrame, cell_size: float
) -> DataFrame:
    """Replace both boxes in each pair with the bounding boxes of their non-empty subcells."""
    cells = pairs.select(explode(array(*_CELL_PAIR_COLUMNS)).alias("cell")).distinct()
    candidate_points = join_lookup(
        members, cells, ["cell"], spread_by="id", how="left_semi"
    )
    subcells = candidate_points.groupBy(
        "cell",
        _grid_index(cell_size).alias("square"),
        _grid_index(cell_size / _REFINEMENT_FACTOR).alias("part"),
    ).agg(_bounding_box())
    for suffix in ("a", "b"):
        pairs = (
            pairs.drop(f"box_{suffix}")
            .join(
                _suffix_box_columns(subcells, suffix),
                [f"cell_{suffix}", f"square_{suffix}"],
            )
            .withColumn(f"square_{suffix}", col("part"))
            .drop("part")
        )
    return pairs


def _suffix_box_columns(boxes: DataFrame, suffix: str) -> DataFrame:
    return boxes.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in ("cell", "square", "box")}
    )


def _min_squared_distance() -> Column:
    """Return a lower bound on the squared distance between points in a pair of boxes."""
    a, b = col("box_a"), col("box_b")
    dx, dy = (
        greatest(
            a[f"min_{axis}"] - b[f"max_{axis}"],
            b[f"min_{axis}"] - a[f"max_{axis}"],
            lit(0.0),
        )
        for axis in _AXES
    )
    return dx * dx + dy * dy


def _sample_squared_distance() -> Column:
    """Return the squared distance between the sample points of a pair of boxes."""
    dx, dy = (col("box_a")[axis] - col("box_b")[axis] for axis in _AXES)
    return dx * dx + dy * dy
