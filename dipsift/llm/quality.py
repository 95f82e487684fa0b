"""Quality classifier using gradient-boosted trees over document-level text statistics.

Features are computed on the executors, and the model is trained on a bounded sample of labeled
documents. Scoring needs no shuffle, and the model is only tens of kilobytes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from dipsift.llm.arrays import list_array, sliced_udf, to_utf8_bytes
from dipsift.llm.boosted_trees import Boosting, Forest, fit_forest
from dipsift.llm.tables import bounded_sample, staging
from dipsift.llm.text_statistics import STATISTICS, compute_text_statistics

MIN_SCORE = 0.7
MAX_EXAMPLES = 30_000


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting_config: Boosting = Boosting(),
) -> Forest:
    """Train a classifier for `labels.quality` (1 good, 0 bad) on up to `max_examples` documents.

    Other label values, null labels, null IDs and labels without a matching document are ignored.
    Duplicate IDs are resolved by taking the minimum label and the minimum feature vector. With no
    training examples, the model accepts every text.
    """
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    min_labels = labels_by_doc.agg(F.min("quality").alias("label"))
    matched_labels = min_labels.join(docs.select("doc_id"), "doc_id", "semi")
    with staging(docs.sparkSession, "quality-labels") as stage:
        sample = broadcast(
            bounded_sample(stage(matched_labels), max_examples, "doc_id")
        )
        train_df = docs.select("doc_id", "text").join(sample, "doc_id")
        train_df = train_df.withColumn(
            "statistics", extract_quality_features(col("text"))
        )
        examples = train_df.groupBy("doc_id", "label").agg(
            F.min("statistics").alias("statistics")
        )
        table = examples.toArrow().sort_by("doc_id")
    features = (
        table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_forest(
        features, table["label"].to_numpy().astype(float), boosting_config
    )


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add each row's `quality_score` as a `score` column. Duplicate rows are preserved."""
    return docs.withColumn("score", quality_score(col("text"), model))


def filter_by_quality(
    docs: DataFrame, model: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose `quality_score` is at least `min_score`, unchanged."""
    return docs.filter(quality_score(col("text"), model) >= min_score)


def quality_score(text: Column, model: Forest) -> Column:
    """Return the predicted probability that the text is high quality.

    The score uses the full text and no other input. Null is treated as an empty string.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(compute_text_statistics(texts)))

    return sliced_udf(score_batch, "double")(to_utf8_bytes(text))


def extract_quality_features(text: Column) -> Column:
    """Compute the `STATISTICS` features of a text as an array column."""

    def featurize(texts: pa.Array) -> pa.Array:
        return list_array(
            compute_text_statistics(texts).ravel(), np.full(len(texts), len(STATISTICS))
        )

    return sliced_udf(featurize, "array<float>")(to_utf8_bytes(text))
