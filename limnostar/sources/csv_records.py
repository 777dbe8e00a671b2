"""Split CSV files into numbered records in parallel, supporting newlines in quoted fields.

Spark's ``multiLine`` option reads each file in a single task, and one delivery can be a large
share of all the data, so the files are read as splittable text instead. A task cannot know whether
its block starts inside a quoted field, so it scans the lines under both initial quote states.
A cheap second pass over one summary row per block then resolves each block's actual state.
Only lines belonging to headers or multi-line records are shuffled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    octet_length,
    row_number,
    sort_array,
    struct,
    when,
)

from limnostar.functions.text import is_blank
from limnostar.operators.joins import join_lookup
from limnostar.sources.quote_states import INITIAL_QUOTE_STATES, track_quote_states
from limnostar.sources.scratch import materialize
from limnostar.sources.text_files import read_lines, relative_path, source_name

_BLOCK_KEY = ["path", "block"]
_RECORD_KEY = ["archivo", "registro_id"]
# Larger records are assumed to be unrelated lines enclosed by two stray quotes.
MAX_RECORD_BYTES = 64 << 20


class CsvRecords(NamedTuple):
    """Three DataFrames with columns ``archivo``, ``registro_id`` (1-based per file) and ``texto``.

    Attributes:
        headers: The first non-blank record of each file.
        data: The non-blank records after the header.
        unclosed: Individual lines of records with an unclosed quote or over ``MAX_RECORD_BYTES``.
    """

    headers: DataFrame
    data: DataFrame
    unclosed: DataFrame


def read_records(spark: SparkSession, location: str) -> CsvRecords:
    """Read the CSV files at a location as records without trailing line terminators."""
    raw_lines = read_lines(spark, location).withColumn("blank", is_blank(col("texto")))
    scanned_lines = materialize(track_quote_states(raw_lines))
    archivo = source_name(relative_path(spark, location, col("path")))
    blocks = materialize(_resolve_block_states(scanned_lines, archivo))
    record_id = col("closed_before") + _select_by_quote_state("record")
    lines = scanned_lines.join(blocks, "block_id").select(
        "archivo",
        record_id.alias("registro_id"),
        "texto",
        "blank",
        struct("block_number", "line").alias("place"),
        (record_id == col("header_id")).alias("in_header"),
        (record_id <= col("closed_in_file")).alias("in_closed"),
        _select_by_quote_state("whole").alias("whole"),
    )

    # Most lines are complete data records. Materialize the few remaining lines in one pass.
    is_single_line_data = col("whole") & (col("blank") | ~col("in_header"))
    lines_to_assemble = materialize(lines.filter(~is_single_line_data))
    n_bytes = F.sum(octet_length("texto") + 1)
    if (lines_to_assemble.agg(n_bytes).first()[0] or 0) > MAX_RECORD_BYTES:
        size_checks = lines_to_assemble.groupBy(*_RECORD_KEY).agg(
            (n_bytes <= MAX_RECORD_BYTES).alias("fits")
        )
        checked_lines = join_lookup(
            lines_to_assemble, materialize(size_checks), _RECORD_KEY, spread_by="place"
        )
        lines_to_assemble = materialize(
            checked_lines.withColumn("in_closed", col("in_closed") & col("fits"))
        )
    assembled = _concat_record_lines(lines_to_assemble.filter("in_closed"))
    single_line_records = _as_records(lines.filter(is_single_line_data & ~col("blank")))
    return CsvRecords(
        headers=_as_records(assembled.filter("in_header")),
        data=single_line_records.unionByName(
            _as_records(assembled.filter(~col("in_header")))
        ),
        unclosed=_as_records(lines_to_assemble.filter(~col("in_closed"))),
    )


def _resolve_block_states(scanned_lines: DataFrame, archivo: Column) -> DataFrame:
    """Return one row per block with its initial quote state and record offset within the file."""
    agg_exprs = []
    for state in INITIAL_QUOTE_STATES:
        is_open = col(f"open_{state}")
        record_number = col(f"record_{state}")
        agg_exprs += [
            max_by(is_open, "line").alias(f"open_{state}"),
            count_if(~is_open).alias(f"closed_{state}"),
            F.min(when(~col("blank"), record_number)).alias(f"first_filled_{state}"),
        ]
    blocks = (
        scanned_lines.groupBy(*_BLOCK_KEY, "block_id")
        .agg(*agg_exprs)
        .withColumn("archivo", archivo)
    )

    file_window = Window.partitionBy("archivo")
    ordered_window = file_window.orderBy(length("path"), *_BLOCK_KEY)
    n_closed = _select_by_quote_state("closed")
    return (
        _with_initial_quote_state(blocks, ordered_window)
        .withColumn(
            "closed_before", F.sum(n_closed).over(_so_far(ordered_window)) - n_closed
        )
        .select(
            "block_id",
            "archivo",
            "starts_inside",
            "closed_before",
            row_number().over(ordered_window).alias("block_number"),
            F.sum(n_closed).over(file_window).alias("closed_in_file"),
            F.min(col("closed_before") + _select_by_quote_state("first_filled"))
            .over(file_window)
            .alias("header_id"),
        )
    )


def _with_initial_quote_state(blocks: DataFrame, order: WindowSpec) -> DataFrame:
    """Add ``starts_inside`` by combining the quote state transitions of all preceding blocks.

    Each block preserves the state, toggles it, or resets it to a fixed value. The state after a
    block is therefore the last reset value, inverted once for each toggle since that reset.
    """
    open_outside = col("open_outside")
    open_inside = col("open_inside")
    toggle_parity = col("flipped")
    last_reset = last(
        when(open_outside == open_inside, open_outside != toggle_parity),
        ignorenulls=True,
    )
    return (
        blocks.withColumn(
            "flipped",
            count_if(open_outside & ~open_inside).over(_so_far(order)) % 2 == 1,
        )
        .withColumn(
            "ends_inside",
            coalesce(last_reset.over(_so_far(order)), lit(False)) != toggle_parity,
        )
        .withColumn("starts_inside", lag("ends_inside", default=False).over(order))
    )


def _concat_record_lines(lines: DataFrame) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct("place", "texto")))
    return lines.groupBy(*_RECORD_KEY, "in_header").agg(
        array_join(sorted_lines["texto"], "\n").alias("texto")
    )


def _as_records(rows: DataFrame) -> DataFrame:
    text = col("texto")
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return rows.select(*_RECORD_KEY, text_without_cr.alias("texto"))


def _select_by_quote_state(prefix: str) -> Column:
    """Select the ``_inside`` or ``_outside`` column based on the block's initial quote state."""
    inside = col(f"{prefix}_inside")
    outside = col(f"{prefix}_outside")
    return when(col("starts_inside"), inside).otherwise(outside)


def _so_far(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
