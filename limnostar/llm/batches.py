"""Arrow/NumPy conversion and batching utilities that keep task memory bounded."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from limnostar.llm.arrays import run_offsets

# Sized so that the arrays built from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 18


def unpack_column(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into flat values and offsets. Nulls are treated as empty."""
    binary_array = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(binary_array, pa.ChunkedArray):
        binary_array = binary_array.combine_chunks()
    if not len(binary_array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row of values into one binary value, which Spark transfers without decoding."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, n_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive row slices of about ``n_bytes`` each, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = run_offsets(np.cumsum(sizes, dtype=np.int64) // n_bytes).tolist()
    return map(slice, offsets[:-1], offsets[1:])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that ``column`` holds about ``n_bytes`` per batch."""
    for batch in batches:
        for row_slice in iter_text_slices(batch[column], n_bytes):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_bytes: int = 0
) -> Iterator[pa.Table]:
    """Rebatch a stream sorted by ``keys``, flushing at group boundaries after ``min_bytes``."""
    buffer, buffered_bytes, last_key = [], 0, None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        offsets = run_offsets(*key_columns).tolist()
        for start, end in zip(offsets[:-1], offsets[1:]):
            key = [column[start] for column in key_columns]
            if buffer and key != last_key and buffered_bytes >= min_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[start:end])
            buffered_bytes = buffered_bytes + buffer[-1].nbytes
            last_key = key
    if buffer:
        yield pa.Table.from_batches(buffer)
