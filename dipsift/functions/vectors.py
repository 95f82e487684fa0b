"""Feature vectors stored as SQL arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    size,
    transform,
    when,
)


def dense_vector(indices: Column, values: Column, length: int) -> Column:
    """Convert a stored vector to a zero-padded dense array of the given length.

    Sparse vectors list the ascending `indices` of their `values`; dense vectors have null indices
    and may omit trailing zeros. Each value is emitted with its preceding zeros, which takes
    linear time, whereas looking up every index would be quadratic.
    """
    zero = lit(0.0)

    def left_pad_value(vector_index: Column, i: Column) -> Column:
        prev_index = coalesce(get(indices, i - 1), lit(-1))
        return array_append(
            array_repeat(zero, vector_index - prev_index - 1), values[i]
        )

    densified = flatten(transform(indices, left_pad_value))
    prefix = when(indices.isNull(), values).otherwise(densified)
    return F.slice(concat(prefix, array_repeat(zero, length)), 1, length)


def count_nonzero(values: Column) -> Column:
    """Count the nonzero values in an array, treating -0.0 as zero."""
    return size(array_remove(values, 0.0))
