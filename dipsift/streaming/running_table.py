"""Upserts into plain Parquet, without rewriting the whole table for every batch."""

import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dipsift.sources.folders import (
    is_write_complete,
    make_folder,
    numbered_subfolder_path,
    list_subfolder_numbers,
)
from dipsift.sources.tables import write_parquet
from dipsift.streaming.feeds import for_each_batch

Reducer = Callable[[DataFrame], DataFrame]

# How long to retain a folder superseded by compaction, so that in-flight readers can finish.
GRACE_PERIOD_SECONDS = 600


@dataclass
class IncrementalTable:
    """A Parquet table holding the result of applying `fold` to all batches merged so far (0, 1, ...).

    `fold` reduces rows to one per key, e.g. by summing or by keeping the latest. It must preserve
    the schema and give the same result when reapplied to its own partial results.

    Each batch is written to its own folder, which is committed once the write completes, so merges
    are idempotent. Folders are compacted following the carries of a binary counter: after n batches
    a row has been rewritten at most log2(n) times, and a read merges at most log2(n) + 1 folders.
    A run deletes only the superseded folders that it wrote itself, after the grace period.
    """

    spark: SparkSession
    path: str
    schema: StructType
    fold: Reducer
    grace_seconds: float = GRACE_PERIOD_SECONDS
    _removers: dict[int, Callable] = field(default_factory=dict, init=False)
    _expiries: dict[int, float] = field(default_factory=dict, init=False)

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the next batch, skipping it if it has already been merged."""
        n_batches = self.n_batches()
        if batch_id < n_batches:
            return
        if batch_id > n_batches:
            raise ValueError(
                f"batch {batch_id} cannot be merged before batch {n_batches}"
            )
        compacted_ids = sorted(
            set(_live_batches(batch_id)) - set(_live_batches(batch_id + 1))
        )
        if compacted_ids:
            df = df.unionByName(self._read_folders(compacted_ids))
        self._removers[batch_id] = make_folder(self.spark, self._folder(batch_id))
        write_parquet(self.fold(df), self._folder(batch_id))
        self._expire(compacted_ids)

    def read(self) -> DataFrame:
        """Return the table as of the last completed merge."""
        live_ids = _live_batches(self.n_batches())
        df = self._read_folders(live_ids)
        return self.fold(df) if len(live_ids) > 1 else df

    def unfolded(self) -> DataFrame:
        """Return the stored rows without a shuffle. A key may appear once per live folder."""
        return self._read_folders(_live_batches(self.n_batches()))

    def n_batches(self) -> int:
        """Return the number of merged batches."""
        newest_first = reversed(self._stored())
        committed_ids = (
            i for i in newest_first if is_write_complete(self.spark, self._folder(i))
        )
        return next(committed_ids, -1) + 1

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers don't need. The table owner must delete those of past runs."""
        n_batches = self.n_batches()
        live_ids = _live_batches(n_batches)
        return [
            self._folder(i)
            for i in self._stored()
            if i < n_batches and i not in live_ids
        ]

    def _expire(self, compacted_ids: list[int]) -> None:
        now = time.monotonic()
        self._expiries |= {
            i: now + self.grace_seconds for i in compacted_ids if i in self._removers
        }
        for batch_id in [i for i, expiry in self._expiries.items() if expiry <= now]:
            del self._expiries[batch_id]
            self._removers.pop(batch_id)()

    def _stored(self) -> list[int]:
        return list_subfolder_numbers(self.spark, f"{self.path}/batches")

    def _folder(self, batch_id: int) -> str:
        return numbered_subfolder_path(f"{self.path}/batches", batch_id)

    def _read_folders(self, batch_ids: list[int]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder, batch_ids)
        )


def merge_stream(
    stream_df: DataFrame, output_path: str, reducer: Reducer
) -> IncrementalTable:
    """Upsert the stream's available data into the table at `output_path`."""
    table = IncrementalTable(
        stream_df.sparkSession, output_path, stream_df.schema, reducer
    )
    for_each_batch(stream_df, output_path, table.merge)
    return table


def _live_batches(n_batches: int) -> list[int]:
    """Return the ids of the folders that together cover the first `n_batches`, one per set bit."""
    bit_positions = range(n_batches.bit_length())
    return [
        (n_batches >> bit << bit) - 1 for bit in bit_positions if n_batches >> bit & 1
    ]
