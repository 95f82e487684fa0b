"""Dataset splits for model fitting, validation and testing.

Splitting adds a `side` column. By default 10% of rows are 'test', and the remaining *training* rows
are divided into 70% 'fit' and 30% 'validation'. Using one column instead of one table per split
guarantees that every row belongs to exactly one split.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, rand, substring, when

from dipsift.catalog import KEY_COLUMN

FIT = "fit"
VALIDATION = "validation"
TEST = "test"
TRAIN = "train"


@dataclass(frozen=True)
class SplitConfig:
    """Fractions and seeds for the train/test split and the nested fit/validation split."""

    train_share: float = 0.9
    train_seed: int = 12345
    fit_share: float = 0.7
    fit_seed: int = 123456

    def side(self, sample_uniform: Callable[[int], Column]) -> Column:
        """Build the split assignment column, given a function from a seed to a value in [0, 1)."""
        return (
            when(sample_uniform(self.train_seed) >= self.train_share, TEST)
            .when(sample_uniform(self.fit_seed) < self.fit_share, FIT)
            .otherwise(VALIDATION)
        )


DEFAULT_SPLIT = SplitConfig()


def random_split(frame: DataFrame, split: SplitConfig = DEFAULT_SPLIT) -> DataFrame:
    """Assign each row to a split independently at random.

    Assignments depend on row order within partitions. Apply this directly after reading from files,
    before any shuffle, so that task retries and reruns produce the same splits.
    """
    return frame.withColumn("side", split.side(rand))


def hash_split(
    frame: DataFrame, split: SplitConfig = DEFAULT_SPLIT, key: str = KEY_COLUMN
) -> DataFrame:
    """Assign each row to a split deterministically from the MD5 hash of 'seed:key'.

    Rows with the same key always get the same split, regardless of the cluster or the other rows.
    """
    return frame.withColumn("side", split.side(partial(hash_draw, col(key))))


def hash_draw(key: Column, seed: int) -> Column:
    """Map a key to [0, 1) using the first eight hex digits of the MD5 hash of 'seed:key'."""
    digest = md5(concat_ws(":", lit(str(seed)), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32


def filter_by_split(frame: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in one split; 'train' selects both 'fit' and 'validation'."""
    return frame.filter(
        col("side") != TEST if split_name == TRAIN else col("side") == split_name
    )


def collapse_to_train_test(frame: DataFrame) -> DataFrame:
    """Relabel the 'fit' and 'validation' splits as 'train'."""
    return frame.withColumn("side", when(col("side") == TEST, TEST).otherwise(TRAIN))
