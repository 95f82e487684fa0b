"""Read landing folders as streams and run streaming queries with the `availableNow` trigger."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trunc
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

# Split a backlog into micro-batches of this many files to limit reprocessing after a failure.
MAX_FILES_PER_TRIGGER = 1000

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Read a landing folder of Parquet files, or a single file, as a stream."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    # The file source accepts only folders and globs. Braces make a glob that can match a single file.
    pattern = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(pattern)


def month_of_arrival() -> Column:
    """Return `received_at` truncated to the first day of its month, as `month_start`."""
    return trunc(col("received_at").cast("date"), "month").alias("month_start")


def run_available_now(writer: DataStreamWriter, output_path: str) -> None:
    """Process all available data, resuming from the checkpoint under `output_path`."""
    checkpointed_writer = writer.option(
        "checkpointLocation", f"{output_path}/_checkpoint"
    )
    checkpointed_writer.trigger(availableNow=True).start().awaitTermination()


def for_each_batch(
    stream: DataFrame, output_path: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process each available micro-batch. An interrupted batch is replayed with the same id."""
    run_available_now(stream.writeStream.foreachBatch(process_batch), output_path)
