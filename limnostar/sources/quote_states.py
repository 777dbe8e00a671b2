"""Track CSV quote state across the lines of a file block, within the task that reads them.

A window function could do the same, but would require shuffling every line.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from limnostar.functions.csv_fields import ends_inside_quotes

# The two possible initial states for a run of lines, mapped to whether a quoted field is open.
INITIAL_QUOTE_STATES = {"outside": False, "inside": True}


def track_quote_states(lines: DataFrame) -> DataFrame:
    """Add quote state columns to each line, for both possible initial states of its block.

    The lines must come straight from the reader. ``open_*`` is whether a quoted field is open
    after the line, ``whole_*`` whether the line is a complete record, and ``record_*`` its record
    number within the block. ``block_id`` is the block's first ``line``.
    """
    schema = StructType(list(lines.schema)).add("block_id", "long")
    for initial_state in INITIAL_QUOTE_STATES:
        for name, data_type in (
            ("open", "boolean"),
            ("whole", "boolean"),
            ("record", "long"),
        ):
            schema.add(f"{name}_{initial_state}", data_type)
    transitions = {
        state: ends_inside_quotes(col("texto"), INITIAL_QUOTE_STATES[state])
        for state in INITIAL_QUOTE_STATES
    }
    return lines.withColumns(transitions).mapInArrow(_track_batch_quote_states, schema)


def _track_batch_quote_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_block = None
    for batch in _split_batches_by_block(batches):
        (first_row,) = batch.select(["path", "block", "line"])[:1].to_pylist()
        if (first_row["path"], first_row["block"]) != current_block:
            current_block = (first_row["path"], first_row["block"])
            block_id = first_row["line"]
            running_states = {
                state: (is_open, 0) for state, is_open in INITIAL_QUOTE_STATES.items()
            }

        from_outside, from_inside = (
            batch[state].to_numpy(zero_copy_only=False)
            for state in INITIAL_QUOTE_STATES
        )
        state_cols = {"block_id": np.full(len(batch), block_id)}
        for initial_state, (was_open, n_completed) in running_states.items():
            states = _propagate_quote_states(was_open, from_outside, from_inside)
            completed_counts = n_completed + np.cumsum(~states[1:])
            state_cols[f"open_{initial_state}"] = states[1:]
            state_cols[f"whole_{initial_state}"] = ~states[:-1] & ~states[1:]
            state_cols[f"record_{initial_state}"] = completed_counts + states[1:]
            running_states[initial_state] = (states[-1], completed_counts[-1])
        passthrough_cols = {
            name: batch[name]
            for name in batch.column_names
            if name not in INITIAL_QUOTE_STATES
        }
        yield pa.record_batch(passthrough_cols | state_cols)


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends for name in ("path", "block")
        )
        block_ends = np.union1d(*run_ends).tolist()
        yield from (
            batch[start:end] for start, end in zip([0, *block_ends], block_ends)
        )


def _propagate_quote_states(
    was_open: bool, from_outside: np.ndarray, from_inside: np.ndarray
) -> np.ndarray:
    """Return the quote state before the first line and after each line.

    ``from_outside`` and ``from_inside`` hold each line's end state for either starting state.
    """
    toggle_parity = (
        np.concatenate(([0], np.cumsum(from_outside & ~from_inside))) % 2 == 1
    )
    reset_states = np.concatenate(([was_open], from_outside)) != toggle_parity
    is_reset = np.concatenate(([True], from_outside == from_inside))
    return (
        reset_states[np.maximum.accumulate(np.arange(len(reset_states)) * is_reset)]
        != toggle_parity
    )
