"""Vectorized, language-agnostic text statistics for quality classification."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dipsift.llm.arrays import get_byte_buffer, offsets, run_starts, split_runs
from dipsift.llm.words import Words, split_words

# ASCII character classes used for ratio features. All remaining bytes count as "other".
_CHAR_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "space": " \t\v\f\r",
    "line_feed": "\n",
    "full_stop": ".",
    "comma": ",;:",
    "exclamation": "!?",
    "quote": "\"'()-",
    "separator": "|/\\_=~",
    "symbol": "#$%&*+<>@[]^`{}",
}

STATISTICS = (
    *(f"{char_class}_share" for char_class in [*_CHAR_CLASSES, "other"]),
    "log_words",
    "word_length_mean",
    "word_length_deviation",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "vocabulary_growth",
    "top_word_share",
    "stutter_share",
    "distinct_trigram_share",
    "line_length_mean",
    "finished_line_share",
    "distinct_line_share",
    "distinct_line_byte_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text. Values are always finite, and 0 for empty text."""
    words = split_words(texts)
    columns = [
        *_char_class_ratios(texts),
        *_word_statistics(words),
        *_line_statistics(texts),
    ]
    return np.column_stack(columns).astype(np.float32)


def _char_class_ratios(texts: pa.Array) -> np.ndarray:
    data, lengths = get_byte_buffer(texts)
    byte_counts = np.array(
        [
            np.bincount(text_bytes, minlength=256)
            for text_bytes in split_runs(data, lengths)
        ]
    )
    class_counts = [
        byte_counts[:, list(chars.encode())].sum(axis=1)
        for chars in _CHAR_CLASSES.values()
    ]
    return np.array([*class_counts, lengths - sum(class_counts)]) / np.maximum(
        lengths, 1
    )


def _word_statistics(words: Words) -> list[np.ndarray]:
    agg = _TextAggregator(words.per_text)
    lengths = pc.binary_length(words.vocabulary).to_numpy()[words.numbers].astype(float)
    mean_length = agg.mean(lengths)
    text_indices, _, frequencies = agg.distinct(words.numbers)
    n_distinct = agg.total(text_indices)
    top_frequency = np.zeros(len(words.per_text), np.int64)
    np.maximum.at(top_frequency, text_indices, frequencies)

    prev_word_ids = agg.previous(words.numbers)
    bigrams = _dictionary_encode_pairs(words.numbers, prev_word_ids)
    trigrams = _dictionary_encode_pairs(bigrams, agg.previous(prev_word_ids))
    return [
        np.log1p(words.per_text),
        mean_length,
        np.sqrt(np.maximum(agg.mean(lengths**2) - mean_length**2, 0)),
        agg.mean(lengths <= 3),
        agg.mean(lengths >= 15),
        n_distinct / agg.divisor,
        np.log1p(n_distinct) / np.log1p(agg.divisor),
        top_frequency / agg.divisor,
        agg.mean(words.numbers == prev_word_ids),
        agg.total(agg.distinct(trigrams)[0]) / agg.divisor,
    ]


def _line_statistics(texts: pa.Array) -> list[np.ndarray]:
    line_lists = pc.split_pattern(texts, b"\n")
    is_nonempty = pc.binary_length(line_lists.flatten()).to_numpy() > 0
    parent_indices = pc.list_parent_indices(line_lists).to_numpy()[is_nonempty]
    agg = _TextAggregator(np.bincount(parent_indices, minlength=len(texts)))
    lines = line_lists.flatten().filter(is_nonempty).dictionary_encode()
    line_ids = lines.indices.to_numpy()
    data, lengths = get_byte_buffer(lines.dictionary)
    has_end_punctuation = np.isin(data[offsets(lengths)[1:] - 1], list(b'.?"'))
    text_indices, distinct_ids, _ = agg.distinct(line_ids)
    mean_length = agg.mean(lengths[line_ids])
    return [
        mean_length,
        agg.mean(has_end_punctuation[line_ids]),
        agg.total(text_indices) / agg.divisor,
        agg.total(text_indices, lengths[distinct_ids])
        / np.maximum(mean_length * agg.divisor, 1),
    ]


def _dictionary_encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        pa.array((left.astype(np.int64) << 32) + right)
        .dictionary_encode()
        .indices.to_numpy()
    )


class _TextAggregator:
    """Computes per-text aggregates over the flattened words or lines of a batch."""

    def __init__(self, counts_per_text: np.ndarray) -> None:
        self.owners = np.repeat(np.arange(len(counts_per_text)), counts_per_text)
        self.divisor = np.maximum(counts_per_text, 1)

    def total(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(self.divisor))

    def mean(self, values: np.ndarray) -> np.ndarray:
        return self.total(self.owners, values) / self.divisor

    def previous(self, ids: np.ndarray) -> np.ndarray:
        """Lag the IDs by one within each text, filling the first position with -1."""
        shifted = np.roll(ids, 1)
        shifted[run_starts(self.owners)] = -1
        return shifted

    def distinct(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, ID and frequency of each distinct (text, ID) pair."""
        keys = np.sort((self.owners << 32) + ids)
        starts = run_starts(keys)
        return (
            keys[starts] >> 32,
            keys[starts] & 0xFFFFFFFF,
            np.diff(starts, append=len(keys)),
        )
