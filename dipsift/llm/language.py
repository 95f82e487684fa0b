"""Nearest-centroid language identification over TF-IDF vectors of character n-grams.

Each language has several centroids to capture variation such as short and long texts or multiple
scripts. Centroids are fitted by spherical k-means on a bounded sample, with cluster sums computed
on the executors. A text is assigned the language of the centroid with the highest cosine
similarity, unless it is an outlier relative to that language's training examples. Prediction
requires no shuffle.
"""

import sys
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit, pmod, xxhash64

from dipsift.llm.arrays import (
    SLICE_BYTES,
    list_array,
    run_starts,
    run_sums,
    split_runs,
    sliced_udf,
    slice_by_weight,
    struct_array,
    to_utf8_bytes,
)
from dipsift.llm.tables import staging, uniform, with_struct_fields
from dipsift.operators.partials import add_sums, reduce_batches

UNDETERMINED = "und"
MAX_EXAMPLES = 10_000
MAX_NGRAM_LENGTH = 3

# N-grams are hashed into this many dimensions, so a centroid takes 128 KB.
_HASH_BITS = 15
_DIMENSIONS = 2**_HASH_BITS

_SIMILARITY_BINS = 200


@dataclass(frozen=True)
class LanguageModel:
    """A trained nearest-centroid language classifier.

    `centroids` has one unit-length column per cluster, grouped by language. `min_similarity` is the
    per-language cosine similarity below which a text is rejected as an outlier.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    min_similarity: np.ndarray


class _Vectors(NamedTuple):
    """Sparse row vectors, stored as per-row entry counts and flat dimension and value arrays."""

    lengths: np.ndarray
    dimensions: np.ndarray
    values: np.ndarray

    def weighted(self, idf: np.ndarray) -> "_Vectors":
        """Convert counts to L2-normalized TF-IDF vectors with logarithmic term frequencies."""
        values = (1 + np.log(self.values, dtype=np.float32)) * idf[self.dimensions]
        norms = np.sqrt(run_sums(values**2, self.lengths, np.float32))
        return self._replace(values=values / np.repeat(norms, self.lengths))

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each normalized row to each centroid."""
        rows = zip(
            split_runs(self.values, self.lengths),
            split_runs(self.dimensions, self.lengths),
        )
        return np.array(
            [values @ centroids.take(dims, axis=0) for values, dims in rows]
        ).clip(0, 1)


def train_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_clusters: int = 4,
    n_iterations: int = 4,
    outlier_fraction: float = 0.01,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, sampling up to about `max_examples` rows.

    The sample is stratified with an equal quota per language, so rare languages are represented.
    Texts are deduplicated, and rows with a null `lang` or no letters are ignored. Each language's
    similarity threshold is the approximate `outlier_fraction` quantile over its training examples.
    """
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.select("doc_id", col("lang").cast("string"), "text")
    counts = dict(sorted(labelled.groupBy("lang").count().collect()))
    empty_model = LanguageModel(
        (), np.ones(_DIMENSIONS), np.zeros((_DIMENSIONS, 0)), np.zeros(0)
    )
    if not counts:
        return empty_model
    lang_idx = array_position(lit(list(counts)), col("lang")).cast("int") - 1
    fractions = lit([max_examples / len(counts) / n_rows for n_rows in counts.values()])
    sampled = labelled.filter(
        uniform(col("doc_id"), col("text")) < get(fractions, lang_idx)
    )
    deduplicated = sampled.select("lang", "text").distinct()

    letter_bitmap = _letter_table()

    def count_ngrams(texts: pa.Array) -> pa.Array:
        lengths, dimensions, frequencies = _count_ngrams(texts, letter_bitmap)
        entries = struct_array(
            dimension=dimensions, frequency=frequencies.astype(np.int32)
        )
        return list_array(entries, lengths)

    ngrams_udf = sliced_udf(count_ngrams, "array<struct<dimension int, frequency int>>")
    with staging(docs.sparkSession, "language-examples") as stage:
        examples = stage(
            deduplicated.select(
                lang_idx.alias("language"),
                pmod(xxhash64("text"), lit(n_clusters)).alias("first_cluster"),
                ngrams_udf(to_utf8_bytes(col("text"))).alias("ngrams"),
            )
        )
        if examples.isEmpty():
            return empty_model
        idf = _compute_idf(examples)
        centroids = None
        for _ in range(n_iterations + 1):
            kmeans_step = partial(
                _cluster_sums, idf, centroids, len(counts), n_clusters
            )
            sums, histogram = reduce_batches(examples, kmeans_step, add_sums)
            centroids = sums / np.maximum(np.linalg.norm(sums, axis=0), 1e-12)
    is_outlier = histogram.cumsum(axis=1) <= outlier_fraction * histogram.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(tuple(counts), idf, centroids, is_outlier.mean(axis=1))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add three prediction columns to every row, including duplicates, using only its full text.

    `nearest_language` is the language of the centroid with the highest cosine `similarity`, with
    ties broken by name. `language` is the same, or 'und' if the similarity is below the threshold.
    Null, empty and letterless texts get 'und' in both columns and a similarity of 0, as do all
    texts if the model has no languages.
    """
    letter_bitmap = _letter_table()
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> pa.Array:
        vectors = _count_ngrams(texts, letter_bitmap).weighted(model.idf)
        nearest = np.full(len(texts), -1)
        similarity = np.zeros(len(texts))
        if model.languages:
            cosines = vectors.cosines(model.centroids)
            language_scores = cosines.reshape(len(texts), len(model.languages), -1).max(
                axis=2
            )
            nearest = np.where(vectors.lengths > 0, language_scores.argmax(axis=1), -1)
            similarity = language_scores.max(axis=1).astype(float)
        meets_threshold = similarity >= np.append(model.min_similarity, 0)[nearest]
        return struct_array(
            language=pa.array(labels[np.where(meets_threshold, nearest, -1)]),
            nearest_language=pa.array(labels[nearest]),
            similarity=similarity,
        )

    schema = "language string, nearest_language string, similarity double"
    return with_struct_fields(
        docs, sliced_udf(predict_batch, schema)(to_utf8_bytes(col("text")))
    )


def _letter_table() -> np.ndarray:
    """Build a bitmap with one bit per Unicode code point, set for letters."""
    return np.packbits(
        np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))
    )


def _count_ngrams(texts: pa.Array, letter_bitmap: np.ndarray) -> _Vectors:
    """Count hashed n-grams per text, lowercasing and collapsing non-letters to one separator."""
    strings = [
        f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
    ]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    key_type = np.min_scalar_type(len(strings) << (_HASH_BITS + 1))
    rows = np.repeat(
        np.arange(len(strings), dtype=key_type) << _HASH_BITS, list(map(len, strings))
    )
    is_letter = np.unpackbits(letter_bitmap).view(bool)[code_points]
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[run_starts(rows)] = True
    symbols = (code_points * is_letter)[keep_mask]
    rows = rows[keep_mask]

    # Separators are encoded as 0 and are not unigrams. The multiplier is 2^32 / golden ratio.
    keys = []
    hashes = np.ones(len(symbols), np.uint32)
    for offset in range(min(MAX_NGRAM_LENGTH, len(symbols))):
        n = len(symbols) - offset
        hashes = (hashes[:n] ^ (hashes[:n] >> 13) ^ symbols[offset:]) * np.uint32(
            0x9E3779B1
        )
        is_ngram = rows[:n] == rows[offset:] if offset else symbols > 0
        keys.append((rows[:n] | (hashes >> (32 - _HASH_BITS)))[is_ngram])
    keys = np.sort(np.concatenate(keys))
    starts = run_starts(keys)
    unique_keys = keys[starts].astype(np.int64)
    return _Vectors(
        lengths=np.bincount(unique_keys >> _HASH_BITS, minlength=len(strings)),
        dimensions=(unique_keys % _DIMENSIONS).astype(np.int32),
        values=np.diff(starts, append=len(keys)),
    )


def _unpack_ngram_counts(ngrams: pa.Array) -> _Vectors:
    fields = ngrams.flatten().flatten()
    return _Vectors(
        pc.list_value_length(ngrams).to_numpy(), *(arr.to_numpy() for arr in fields)
    )


def _compute_idf(examples: DataFrame) -> np.ndarray:
    def count_doc_frequencies(batch: pa.RecordBatch) -> tuple:
        dimensions = _unpack_ngram_counts(batch["ngrams"]).dimensions
        return len(batch), np.bincount(dimensions, minlength=_DIMENSIONS)

    n_docs, doc_frequencies = reduce_batches(examples, count_doc_frequencies, add_sums)
    return (1 + np.log((1 + n_docs) / (1 + doc_frequencies))).astype(np.float32)


def _cluster_sums(
    idf: np.ndarray,
    centroids: np.ndarray | None,
    n_languages: int,
    n_clusters: int,
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-cluster vector sums and a per-language histogram of cosine similarities.

    Each example is assigned to the nearest cluster of its language, or to a random one on the first
    iteration.
    """
    sums = np.zeros((_DIMENSIONS, n_languages * n_clusters), np.float32)
    histogram = np.zeros((n_languages, _SIMILARITY_BINS), np.int64)
    for rows in slice_by_weight(
        pc.list_value_length(batch["ngrams"]).to_numpy(), SLICE_BYTES
    ):
        chunk = batch[rows]
        vectors = _unpack_ngram_counts(chunk["ngrams"]).weighted(idf)
        languages = chunk["language"].to_numpy()
        clusters = chunk["first_cluster"].to_numpy()
        if centroids is not None:
            cosines = vectors.cosines(centroids).reshape(
                len(chunk), n_languages, n_clusters
            )
            cluster_scores = cosines[np.arange(len(chunk)), languages]
            clusters = cluster_scores.argmax(axis=1)
            bins = np.minimum(
                cluster_scores.max(axis=1) * _SIMILARITY_BINS, _SIMILARITY_BINS - 1
            )
            np.add.at(histogram, (languages, bins.astype(int)), 1)
        columns = np.repeat(languages * n_clusters + clusters, vectors.lengths)
        flat_indices = np.ravel_multi_index((vectors.dimensions, columns), sums.shape)
        np.add.at(sums.ravel(), flat_indices, vectors.values)
    return sums, histogram
