"""SentencePiece encoding and decoding, with the `tokenizers` library as the backend.

Neither operation needs a shuffle. Most words in a task are repeats, so if the model's pieces never
span words, only the uncached words of each batch are encoded (on multiple threads) and Arrow
gathers the results. Those words are also encoded with `sentencepiece`, and the task fails if the
token IDs differ. Decoding similarly gathers each piece's bytes from a lookup table.
"""

import os
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, make_valid_utf8, size
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dipsift.llm import piece_model
from dipsift.llm.arrays import (
    binary_array,
    get_byte_buffer,
    list_array,
    offsets,
    split_runs,
    sliced_udf,
    slice_by_weight,
    struct_array,
)
from dipsift.llm.piece_model import SPACE_MARKER

DEFAULT_MODEL = "piece_bpe_32k.model"

_SLICE_BYTES = 4 * 2**20

# A task clears its cache of words and token IDs when it exceeds this size.
_MEMORY_BYTES = 32 * 2**20

# Limits the number of Python objects created by one tokenizer call.
_CALL_BYTES = 2**16

# The backend's per-string overhead is twice the cost of a word, so words are batched into phrases.
_PHRASE_WORDS = 32


@dataclass(frozen=True)
class PieceTokenizer:
    """Tokenizer state sent to tasks, so executors don't need the model file. See `piece_model`."""

    serialized: bytes
    rebuilt: str
    by_words: bool
    marks_each_word_once: bool
    starts_word: np.ndarray
    surfaces: pa.Array
    added_spaces: str
    threads: int

    @cached_property
    def backend(self) -> Tokenizer:
        """The `tokenizers` backend. The first one used in a worker fixes its thread count."""
        os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
        return Tokenizer.from_str(self.rebuilt)

    @cached_property
    def original(self) -> SentencePieceProcessor:
        """The reference `sentencepiece` processor for this model."""
        return SentencePieceProcessor(model_proto=self.serialized)


def load_tokenizer(path: str | None = None, threads: int = 2) -> PieceTokenizer:
    """Load a unigram or BPE model file, defaulting to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
    serialized = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    model = piece_model.parse_model(serialized)
    return PieceTokenizer(
        serialized,
        rebuilt=piece_model.rebuild_tokenizer(model).to_str(),
        by_words=piece_model.encodes_words_independently(model),
        marks_each_word_once=piece_model.marks_each_word_once(model),
        starts_word=np.array(
            [piece.piece.startswith(SPACE_MARKER) for piece in model.pieces]
        ),
        surfaces=pa.array(piece_model.surfaces(model), pa.large_binary()),
        added_spaces=piece_model.added_spaces(model),
        threads=threads,
    )


def tokenize(
    docs: DataFrame, tokenizer: PieceTokenizer, verify: bool = True
) -> DataFrame:
    """Add `token_ids` (see `encode`) and `n_tokens` columns. Duplicate rows are preserved."""
    encoded_df = docs.withColumn("token_ids", encode(col("text"), tokenizer, verify))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


def encode(text: Column, tokenizer: PieceTokenizer, verify: bool = True) -> Column:
    """Encode text as token IDs, without truncation or BOS/EOS tokens.

    Null and empty texts yield an empty array. Invalid UTF-8 becomes U+FFFD. Special token literals
    are treated as ordinary text. `verify` checks every distinct word against `sentencepiece`.
    """
    return sliced_udf(_Encoder(tokenizer, verify), "array<int>", _SLICE_BYTES)(
        _to_valid_utf8(text)
    )


def decode(token_ids: Column, tokenizer: PieceTokenizer) -> Column:
    """Decode token IDs to normalized text. As in SentencePiece, space markers become spaces.

    A null array is treated as empty. Null, control and out-of-range IDs are skipped, and byte
    tokens that form invalid UTF-8 decode to U+FFFD.
    """
    ids = coalesce(token_ids.cast("array<int>"), array().cast("array<int>"))
    return sliced_udf(
        partial(_decode, tokenizer), "string", weigh=pc.list_value_length
    )(ids)


def round_trip(text: Column, tokenizer: PieceTokenizer) -> Column:
    """Encode text and check whether decoding restores it.

    Returns a struct of verified `token_ids` and a `round_trip` flag. Both steps run in one Python
    worker to avoid transferring the IDs to the JVM and back.
    """
    encoder = _Encoder(tokenizer, verify=True)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return struct_array(
            token_ids=ids, round_trip=pc.equal(_decode(tokenizer, ids), texts)
        )

    schema = "token_ids array<int>, round_trip boolean"
    return sliced_udf(encode_and_decode, schema, _SLICE_BYTES)(_to_valid_utf8(text))


def _to_valid_utf8(text: Column) -> Column:
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


class _Encoder:
    """Encodes one task's batches, caching the token `ids` of previously seen `words`."""

    def __init__(self, tokenizer: PieceTokenizer, verify: bool) -> None:
        self.tokenizer, self.verify = tokenizer, verify
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self.words.nbytes + self.ids.nbytes > _MEMORY_BYTES:
            self._forget()
        words, text_offsets = _split_into_words(texts, self.tokenizer.by_words)
        n_cached = len(self.words)
        dict_encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        new_words = (
            dict_encoded.dictionary[n_cached:].view(pa.large_string()).cast(pa.string())
        )
        chunks = slice_by_weight(pc.binary_length(new_words).to_numpy(), _CALL_BYTES)
        self.words = dict_encoded.dictionary
        self.ids = pa.concat_arrays(
            [self.ids, *(self._encode_words(new_words[chunk]) for chunk in chunks)]
        )
        ids_by_word = self.ids.take(dict_encoded.indices[n_cached:])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of each word.

        Words that produce exactly one space marker are batched into phrases, and the resulting IDs
        are split at the markers.
        """
        is_batchable = np.array(
            pc.match_substring_regex(words, f"^[^ {SPACE_MARKER}]+$")
        )
        is_batchable &= self.tokenizer.marks_each_word_once
        continues_phrase = (
            is_batchable
            & np.roll(is_batchable, 1)
            & (np.arange(len(words)) % _PHRASE_WORDS > 0)
        )
        phrase_starts = np.flatnonzero(~continues_phrase)
        phrases = pc.binary_join(
            list_array(words, np.diff(phrase_starts, append=len(words))), " "
        )

        encoded = self._encode_phrases(phrases.to_pylist())
        ids = encoded.values.to_numpy()
        token_offsets = encoded.offsets.to_numpy()
        in_phrase = np.repeat(is_batchable[phrase_starts], np.diff(token_offsets))
        marker_indices = np.flatnonzero(in_phrase & self.tokenizer.starts_word[ids])
        word_starts = np.sort(
            np.concatenate(
                [marker_indices, token_offsets[:-1][~is_batchable[phrase_starts]]]
            )
        )
        return list_array(ids, np.diff(word_starts, append=len(ids)))

    def _encode_phrases(self, phrases: list[str]) -> pa.Array:
        ids = [
            encoding.ids
            for encoding in self.tokenizer.backend.encode_batch_fast(phrases)
        ]
        if self.verify and ids != self.tokenizer.original.encode(
            phrases, num_threads=1
        ):
            raise ValueError(
                "the rebuilt tokenizer disagrees with SentencePiece on this input"
            )
        return pa.array(ids, pa.list_(pa.int32()))


def _split_into_words(
    texts: pa.Array, split_on_spaces: bool
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's offset into it, plus the end offset.

    Splitting drops the first space of each interior run; the next word's space marker restores it.
    """
    data, lengths = get_byte_buffer(texts)
    byte_offsets = offsets(lengths)
    is_delimiter = (data == ord(" ")) & split_on_spaces
    is_delimiter[1:] &= ~is_delimiter[:-1] & (data[:-1] != SPACE_MARKER.encode()[-1])
    is_delimiter[byte_offsets[byte_offsets < len(data)]] = False
    is_delimiter[byte_offsets[byte_offsets > 0] - 1] = False
    delimiters = np.flatnonzero(is_delimiter)
    delimiters_before = np.searchsorted(delimiters, byte_offsets)
    word_offsets = np.insert(
        delimiters - np.arange(len(delimiters)),
        delimiters_before,
        byte_offsets - delimiters_before,
    )
    return binary_array(
        data[~is_delimiter], word_offsets
    ), delimiters_before + np.arange(len(byte_offsets))


def _decode(tokenizer: PieceTokenizer, lists: pa.Array) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    lengths = pc.list_value_length(lists).to_numpy()
    is_invalid = (ids < 0) | (ids >= len(tokenizer.surfaces))
    data, sizes = get_byte_buffer(
        tokenizer.surfaces.take(pa.array(ids, mask=is_invalid)).fill_null(b"")
    )
    try:
        texts = binary_array(data, offsets(sizes)[offsets(lengths)]).cast(pa.string())
    except pa.ArrowInvalid:
        # Some byte tokens form invalid UTF-8. Fall back to the backend, which replaces them.
        rows = zip(split_runs(ids, lengths), split_runs(sizes > 0, lengths))
        return pa.array(
            tokenizer.backend.decode_batch(
                [token_ids[mask].tolist() for token_ids, mask in rows]
            )
        )
    return pc.replace_substring_regex(texts, tokenizer.added_spaces, "")
