"""Helpers for the Arrow batches that Spark passes to a task.

Variable-length rows are stored as binary columns. In NumPy they are represented as a flat array of
values and an array of offsets, so that row `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BatchIterator = Iterator[pa.RecordBatch]

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 * 2**20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few megabytes, unless already set, and return `df`.

    A batch of texts is copied several times, off-heap and in the Python worker, so Spark's default
    of 64 MB needs more memory than executors usually have available.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return df


def unpack_binary_column(
    column: pa.Array, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (zero-copy) and offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from values and offsets."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_parts(parts: pa.Array, indices, offsets: np.ndarray) -> pa.Array:
    """Gather the binary `parts` at `indices` and concatenate them into rows given by `offsets`."""
    data, part_offsets = unpack_binary_column(parts.take(indices))
    return pack(data, part_offsets[offsets])


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for every (start, length) pair."""
    ends = lengths.cumsum()
    return (starts - ends + lengths).repeat(lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def slice_by_weight(weights, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total weight of at most `limit`, or a single row."""
    cumulative_weights = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                cumulative_weights.searchsorted(
                    cumulative_weights[start] + limit, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all `keys`."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return is_boundary.nonzero()[0]


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Like `np.unique`, but always sort-based, which is several times faster for integers."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by numeric `keys` so that no group spans two batches.

    Yields each batch with its group offsets. The caller must ensure that group sizes are bounded.
    """
    trailing_group = None
    for batch in filter(len, batches):
        if trailing_group is not None:
            batch = pa.concat_batches([trailing_group, batch])
        offsets = run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
        trailing_group = batch[offsets[-1] :]
        if offsets[-1]:
            yield batch[: offsets[-1]], offsets
    if trailing_group is not None:
        yield trailing_group, np.array([0, len(trailing_group)])
