"""Tree aggregation of fixed-size summaries, such as gradients and cross products, over a table.

These are matrix products, which SQL aggregates would compute element by element. Instead, each task
summarizes its Arrow batches with numpy and the partial results are merged in a tree. A task emits
output only after consuming all its input, because heavy two-way traffic can stall its socket.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Approximate number of summaries merged per task, and the maximum collected to the driver.
FAN_IN = 64

Summary = tuple[np.ndarray | float, ...]
Merge = Callable[[Summary, Summary], Summary]


def reduce_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Summary],
    merge: Merge,
    fan_in: int = FAN_IN,
) -> Summary | None:
    """Summarize each Arrow batch and merge the results. Return None if `df` is empty."""

    def merge_to_batch(summaries: Iterator[Summary]) -> Iterator[pa.RecordBatch]:
        if (first := next(summaries, None)) is not None:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(merge, summaries, first))]}
            )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_to_batch(map(summarize, filter(len, batches)))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_to_batch(
            pickle.loads(value.as_py())
            for batch in batches
            for value in batch["summary"]
        )

    summaries = df.mapInArrow(summarize_partition, "summary binary")
    n_summaries = df.rdd.getNumPartitions()
    while n_summaries > fan_in:
        n_summaries = math.ceil(n_summaries / fan_in)
        summaries = summaries.repartition(n_summaries).mapInArrow(
            merge_partition, "summary binary"
        )
    collected = [pickle.loads(row.summary) for row in summaries.collect()]
    return reduce(merge, collected) if collected else None


def add_sums(first: Summary, second: Summary) -> Summary:
    """Merge two additive summaries by element-wise addition."""
    return tuple(map(np.add, first, second))


def feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Stack a batch's equal-length `features` arrays as matrix rows, converting null to NaN."""
    return (
        batch["features"]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(batch.num_rows, -1)
    )
