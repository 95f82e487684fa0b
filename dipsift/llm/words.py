"""Split batches of text into dictionary-encoded words for shingling and word statistics."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dipsift.llm.arrays import (
    binary_array,
    get_byte_buffer,
    mix,
    offsets,
    concat_ranges,
    run_sums,
)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch, split on ASCII whitespace with A-Z lowercased."""

    numbers: np.ndarray
    per_text: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Return the words of all texts in order, as indices into the batch vocabulary."""
    # Rebuild the offsets because Arrow's ascii_lower misreads arrays whose first offset is not 0.
    data, lengths = get_byte_buffer(texts)
    strings = binary_array(data, offsets(lengths)).view(pa.large_string())
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(strings))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().view(pa.large_binary()).filter(is_word).dictionary_encode()
    word_counts = run_sums(is_word, pc.list_value_length(tokens).to_numpy())
    return Words(words.indices.to_numpy(), word_counts, words.dictionary)


def hashed_shingles(words: Words, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes, comparable across batches."""
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
    )
    return _shingle_sets(hashes[words.numbers], words.per_text, shingle_size, mix)


def numbered_shingles(words: Words, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as compact IDs, collision-free within the batch."""

    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * (len(words.vocabulary) + 1) + right
        return pa.array(pairs).dictionary_encode().indices.to_numpy()

    return _shingle_sets(words.numbers + 1, words.per_text, shingle_size, encode_pairs)


def _shingle_sets(
    word_ids: np.ndarray, word_counts: np.ndarray, shingle_size: int, combine: Callable
) -> list[np.ndarray]:
    # Zero-pad each text so one with fewer than `shingle_size` words yields a single short shingle.
    starts = offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1], word_ids.dtype)
    padded[concat_ranges(starts[:-1], word_counts)] = word_ids
    shingles = padded
    for shift in range(1, shingle_size):
        shingles = combine(shingles[:-1], padded[shift:])
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [
        _distinct(shingles[start : start + n])
        for start, n in zip(starts, shingle_counts)
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
