"""Numpy and Arrow helpers for the work that a task does on one batch of rows."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

# Working arrays are many times as large as their texts. Slices of this size keep them in the cache.
SLICE_BYTES = 2**19


def to_utf8_bytes(text: Column) -> Column:
    """A text as bytes, null as none. Unlike strings, bytes reach Python even if they are broken."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def sliced_udf(
    transform: Callable[[pa.Array], pa.Array],
    result_type: str,
    limit: int = SLICE_BYTES,
    weigh: Callable[[pa.Array], pa.Array] = pc.binary_length,
) -> Callable[[Column], Column]:
    """A column function that transforms non-null values in slices weighing about `limit`."""

    def transform_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_by_weight(weigh(batch).to_numpy(), limit):
                yield transform(batch[rows])
            # Workers outlive their tasks, and Arrow would hold on to what it has freed.
            pa.default_memory_pool().release_unused()

    return arrow_udf(transform_slices, result_type)


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Consecutive ranges of rows, each of which exceeds `limit` by at most its last row."""
    cuts = np.flatnonzero(np.diff(offsets(weights)[:-1] // limit, prepend=-1))
    return [
        slice(start, stop) for start, stop in pairwise([*cuts.tolist(), len(weights)])
    ]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Batches that are sorted by a numeric key, cut anew so that no key spans two of them."""
    unfinished = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        last_start = run_starts(rows[key].to_numpy())[-1]
        unfinished = [rows[last_start:]]
        if last_start:
            yield rows[:last_start]
    yield from unfinished


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_runs(values: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Consecutive runs of values, without a copy."""
    return [values[start:stop] for start, stop in pairwise(offsets(lengths).tolist())]


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which sorted rows begin a new combination of keys."""
    changes = np.ones(len(keys[0]), bool)
    changes[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def run_ends(*keys: np.ndarray) -> np.ndarray:
    """For each sorted row, the position after the last row with the same keys."""
    bounds = np.append(run_starts(*keys), len(keys[0]))
    return np.repeat(bounds[1:], np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all the given ranges, one range after another."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_sums(values: np.ndarray, lengths: np.ndarray, dtype=np.int64) -> np.ndarray:
    """The sums of consecutive runs of values, or of rows; an empty run gives 0."""
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype)
    filled = lengths > 0
    if filled.any():
        sums[filled] = np.add.reduceat(
            values, offsets(lengths)[:-1][filled], dtype=dtype
        )
    return sums


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of non-null texts, without a copy, and the length of each text."""
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The memory of `data`, cut into values at the given byte offsets."""
    buffers = [
        pa.py_buffer(np.ascontiguousarray(part))
        for part in (bounds.astype(np.int64), data)
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, *buffers])


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of values as lists."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def struct_array(**fields) -> pa.Array:
    """Equally long arrays as the fields of one struct."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each ordered pair of whole numbers."""
    # The multipliers and shifts are those of the SplitMix64 generator.
    state = first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    state += np.asarray(second).astype(np.uint64, copy=False)
    state ^= state >> 30
    state *= 0xBF58476D1CE4E5B9
    state ^= state >> 27
    state *= 0x94D049BB133111EB
    state ^= state >> 31
    return state
