"""Streaming jobs over vetting verdicts."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from dipsift.catalog import CLASS_COLUMN, CONFIRMED, FALSE_POSITIVE, KEY_COLUMN
from dipsift.classifier import Classifier
from dipsift.functions.labels import label
from dipsift.operators.labels import current_verdicts, get_valid_vettings
from dipsift.operators.scoring import score
from dipsift.session import cached
from dipsift.sources.folders import is_write_complete, numbered_subfolder_path
from dipsift.sources.tables import bucketed_once, store_once
from dipsift.streaming.feeds import for_each_batch, month_of_arrival
from dipsift.streaming.running_table import Reducer, IncrementalTable, merge_stream

CONFUSION_SCHEMA = "month_start date, label double, prediction double, n_pairs bigint"


def count_verdicts(vettings: DataFrame, output_path: str) -> DataFrame:
    """Maintain verdict counts by decision date and class. Nulls in either form their own group."""
    counts_df = vettings.selectExpr(
        "date(decided_at) AS decided_on", CLASS_COLUMN, "1L AS n_vettings"
    )
    return merge_stream(counts_df, output_path, _make_sum_reducer("n_vettings")).read()


def track_labels(vettings: DataFrame, output_path: str) -> DataFrame:
    """Maintain the latest verdict per object. A late-arriving verdict never overwrites a newer one."""
    return merge_stream(
        get_valid_vettings(vettings), output_path, current_verdicts
    ).read()


def track_confusion(
    vettings: DataFrame,
    catalog: DataFrame,
    model: Classifier,
    output_path: str,
    catalog_version: str | None = None,
) -> DataFrame:
    """Maintain a confusion matrix of definitive verdicts against predictions, per arrival month.

    A verdict counts once for every catalog row of its object. Both sides are pre-aggregated per
    object before the join, so a hot key yields a few rows instead of every individual pair. The
    predictions are bucketed by the join key, so only the batch side is shuffled.

    If the model or catalog changes, the run stores new predictions and rebuilds the matrix from the
    verdict counts. Detecting a catalog change takes one scan per run, unless the caller provides
    `catalog_version`.
    """
    spark = vettings.sparkSession
    definitive_df = vettings.filter(
        col(CLASS_COLUMN).isin(CONFIRMED, FALSE_POSITIVE) & col(KEY_COLUMN).isNotNull()
    )
    verdicts_df = definitive_df.select(
        KEY_COLUMN, month_of_arrival(), label(), expr("1L AS n_verdicts")
    )
    history = IncrementalTable(
        spark, output_path, verdicts_df.schema, _make_sum_reducer("n_verdicts")
    )

    scores_df = score(catalog, model).select(KEY_COLUMN, "prediction")
    cache_key = f"{model.identity} {catalog_version or _checksum(scores_df)}"
    cache_path = (
        f"{output_path}/basis-{hashlib.sha256(cache_key.encode()).hexdigest()[:32]}"
    )
    prediction_counts_df = scores_df.groupBy(KEY_COLUMN, "prediction").agg(
        count("*").alias("n_rows")
    )

    with bucketed_once(
        prediction_counts_df, KEY_COLUMN, f"{cache_path}/predictions"
    ) as predictions_df:

        def count_pairs(verdict_counts_df: DataFrame) -> DataFrame:
            joined_df = predictions_df.join(verdict_counts_df, KEY_COLUMN)
            n_pairs = expr("n_rows * n_verdicts AS n_pairs")
            return joined_df.select("month_start", "label", "prediction", n_pairs)

        def materialize_matrix(
            n_batches: int, last_batch_df: DataFrame | None = None
        ) -> DataFrame:
            previous_path, current_path = (
                numbered_subfolder_path(f"{cache_path}/matrices", n)
                for n in (n_batches - 1, n_batches)
            )
            if last_batch_df is not None and is_write_complete(spark, previous_path):
                pair_counts_df = count_pairs(last_batch_df).union(
                    spark.read.schema(CONFUSION_SCHEMA).parquet(previous_path)
                )
            else:
                pair_counts_df = count_pairs(history.unfolded())
            return store_once(
                _make_sum_reducer("n_pairs")(pair_counts_df), current_path
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(history.fold(batch_df)) as verdict_counts_df:
                history.merge(verdict_counts_df, batch_id)
                materialize_matrix(batch_id + 1, verdict_counts_df)

        for_each_batch(verdicts_df, output_path, process_batch)
        return materialize_matrix(history.n_batches())


def _checksum(df: DataFrame) -> str:
    """Compute a checksum of the rows that is independent of row order and file layout."""
    return str(df.agg(F.sum(xxhash64("*").cast("decimal(38, 0)"))).first()[0])


def _make_sum_reducer(count_col: str) -> Reducer:
    """Return a reducer that sums `count_col`, grouping by all other columns."""
    return lambda df: df.groupBy(*df.drop(count_col).columns).agg(
        F.sum(count_col).alias(count_col)
    )
