"""Deduplication of repeated line sequences using content-defined chunking.

A rolling hash covers each line and the previous one, and a chunk ends at each local minimum of that
hash. A boundary depends on only four lines, so a shared passage is split the same way wherever it
appears, and an edit affects only nearby chunks. Chunks have at least two lines and three on
average.

The chunks at the edges of a shared passage also include surrounding lines, and a passage of a few
long lines may contain no complete chunk. Individual lines are therefore matched along with chunks,
so that a long passage is removed in full.

Lines and chunks are counted by fingerprint. Those with a duplicate fingerprint are then compared
byte for byte, so a hash collision never causes a removal. Texts are shuffled by id, which avoids
skew: once to fetch the candidate bytes and once to remove the duplicates.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dipsift.llm.arrays import sliced_udf, to_utf8_bytes
from dipsift.llm.tables import (
    hint_shuffle_hash,
    get_unused_column_names,
    write_shared_table,
    staging,
)

WINDOW_LINES = 2
PASSAGE_WORDS = 50

_LINE_PATTERN = re.compile(rb"[^\r\n][^\n]*")
_BASE, _MODULUS = 1_000_003, 2**61 - 1
_BOUND_FIELDS = ("start", "stop", "n_lines")
_SPAN_FIELDS = (*_BOUND_FIELDS, "line_no", "n_words", "fingerprint")
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def remove_repeated_chunks(
    docs: DataFrame,
    radius: int = 1,
    fingerprint_bits: int = 63,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Remove duplicate chunks and passages from each document and add `n_lines_removed`.

    Among identical chunks in the corpus, the first occurrence in the smallest doc_id is kept; null
    ids sort last. A passage is a run of previously seen lines totalling more than `passage_words`
    words, so the first occurrence of a line is always kept.

    Everything else is preserved byte for byte, including null and empty texts and short lines that
    repeat in isolation. A fully duplicated text becomes empty. Texts are never truncated. Rows with
    the same doc_id and text count as one document and get the same result. No rows are added or
    dropped, and other columns pass through.

    Chunks have more than `radius` lines, and `2 * radius + 1` on average. Lowering
    `fingerprint_bits` causes more comparisons but does not change the result.
    """
    (spans_col,) = get_unused_column_names(docs, "spans")
    duplicates = find_repeated_chunks(docs, radius, fingerprint_bits, passage_words)
    docs_with_spans = _join_spans(docs, duplicates, spans_col, "left")
    has_duplicates = col(spans_col).isNotNull()
    # Mark as nondeterministic, or a downstream filter on text reruns the UDF in a second worker.
    remove_spans_udf = arrow_udf(_remove_spans, "binary").asNondeterministic()
    cleaned_text = remove_spans_udf(
        when(has_duplicates, to_utf8_bytes(col("text"))), spans_col
    )
    n_lines = aggregate(
        f"{spans_col}.n_lines", lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    return docs_with_spans.withColumns(
        {
            "text": coalesce(cleaned_text.cast("string"), col("text")),
            "n_lines_removed": coalesce(n_lines, lit(0)),
        }
    ).drop(spans_col)


def find_repeated_chunks(
    docs: DataFrame,
    radius: int = 1,
    fingerprint_bits: int = 63,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Return the duplicate `spans` (byte offsets and line counts) of each affected document."""
    if radius < 1 or not 1 <= fingerprint_bits <= 63:
        raise ValueError("radius must be positive and fingerprint_bits from 1 to 63")
    texts = docs.select("doc_id", "text")
    with staging(docs.sparkSession, "line-chunks") as stage:
        span_fields = inline(_extract_spans(col("text"), radius, fingerprint_bits))
        spans = stage(
            texts.select("doc_id", xxhash64("text").alias("text_hash"), span_fields)
        )
        duplicate_keys = stage(
            spans.groupBy("fingerprint").count().filter("count > 1").drop("count")
        )
        candidate_spans = spans.join(duplicate_keys, "fingerprint", "semi").drop(
            "fingerprint"
        )
        candidates = stage(_group_spans_by_document(candidate_spans))
        originals = stage(
            _find_first_occurrences(_join_spans(texts, candidates, "spans", "inner"))
        )
        duplicates = (
            candidates.select(*_DOCUMENT_KEY, inline("spans"))
            .withColumn("place", _occurrence_key())
            .join(originals, "place", "anti")
        )
        return write_shared_table(
            _group_spans_by_document(_find_removable_spans(duplicates, passage_words)),
            "repeated-chunks",
        )


def find_chunk_bounds(text: bytes, radius: int) -> list[tuple[int, int, int]]:
    """Return the start offset, stop offset and non-empty line count of each chunk."""
    return [
        (start, stop, n) for start, stop, n, *_ in _iter_spans(text, radius) if n > 1
    ]


def _iter_spans(
    text: bytes, radius: int, fingerprint_bits: int = 63
) -> Iterator[tuple]:
    """Yield `_SPAN_FIELDS` for each line, then each chunk. Only lines have a nonzero word count."""
    lines = [
        (line.start(), line[0].rstrip(b"\r")) for line in _LINE_PATTERN.finditer(text)
    ]
    hashes = [xxhash.xxh3_64_intdigest(line) for _, line in lines]
    shift = 64 - fingerprint_bits
    for line_no, (start, line) in enumerate(lines):
        yield start, start + len(line), 1, line_no, len(line.split()), hashes[
            line_no
        ] >> shift
    for first, end in pairwise(_find_boundary_lines(hashes, radius)):
        start = lines[first][0]
        stop = lines[end - 1][0] + len(lines[end - 1][1])
        fingerprint = xxhash.xxh3_64_intdigest(text[start:stop]) >> shift
        yield start, stop, end - first, first, 0, fingerprint


def _find_boundary_lines(line_hashes: list[int], radius: int) -> list[int]:
    """Return the starting line index of each chunk, followed by the end of the last chunk."""
    if len(line_hashes) <= radius:
        return []
    hashes = list(_rolling_hashes(line_hashes))
    boundaries = [
        i + 1
        for i in range(radius, len(hashes) - radius - 1)
        if hashes[i] < min(hashes[i - radius : i] + hashes[i + 1 : i + 1 + radius])
    ]
    return [0, *boundaries, len(hashes)]


def _rolling_hashes(line_hashes: list[int]) -> Iterator[int]:
    outgoing_weight = pow(_BASE, WINDOW_LINES, _MODULUS)
    rolling_hash = 0
    for incoming, outgoing in zip(line_hashes, [0] * WINDOW_LINES + line_hashes):
        rolling_hash = (
            rolling_hash * _BASE + incoming - outgoing * outgoing_weight
        ) % _MODULUS
        yield rolling_hash


def _extract_spans(text: Column, radius: int, fingerprint_bits: int) -> Column:
    def extract_batch_spans(texts: pa.Array) -> pa.Array:
        spans = [
            [*_iter_spans(content, radius, fingerprint_bits)]
            for content in texts.to_pylist()
        ]
        return pa.array(
            spans, pa.list_(pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS]))
        )

    fields = ", ".join(f"{name} bigint" for name in _SPAN_FIELDS)
    return sliced_udf(extract_batch_spans, f"array<struct<{fields}>>")(
        to_utf8_bytes(text)
    )


def _find_first_occurrences(candidates: DataFrame) -> DataFrame:
    """Return the first occurrence key (`place`) of each distinct byte string.

    With partial aggregation, each task shuffles a given string only once.
    """
    contents = arrow_udf(_extract_span_bytes, "array<binary>")(
        to_utf8_bytes(col("text")), "spans"
    )
    bounds = (col(f"spans.{field}").alias(field) for field in ("start", "stop"))
    spans_with_content = arrays_zip(*bounds, col("content"))
    return (
        candidates.withColumn("content", contents)
        .select("doc_id", xxhash64("text").alias("text_hash"), "spans", "content")
        .select(*_DOCUMENT_KEY, inline(spans_with_content))
        .groupBy("content")
        .agg(F.min(_occurrence_key()).alias("place"))
        .select("place")
    )


def _find_removable_spans(duplicates: DataFrame, passage_words: int) -> DataFrame:
    """Return `_BOUND_FIELDS` for each long run of duplicate lines and each chunk in shorter runs.

    Every line of a duplicate chunk is also a duplicate, so each such chunk lies within one run.
    """
    is_line = col("n_lines") == 1
    n_lines = count_if(is_line)
    run_id = col("line_no") - n_lines.over(
        Window.partitionBy(*_DOCUMENT_KEY).orderBy("line_no")
    )
    bounds = F.min("start").alias("start"), F.max("stop").alias("stop")
    passage = array(struct(*bounds, n_lines.alias("n_lines")))
    chunks = collect_list(when(~is_line, struct(*_BOUND_FIELDS)))
    spans = when(F.sum("n_words") > passage_words, passage).otherwise(chunks)
    runs = (
        duplicates.withColumn("run", run_id)
        .groupBy(*_DOCUMENT_KEY, "run")
        .agg(spans.alias("spans"))
    )
    return runs.select(*_DOCUMENT_KEY, inline("spans"))


def _occurrence_key() -> Column:
    return struct(isnull("doc_id").alias("has_no_id"), *_DOCUMENT_KEY, "start", "stop")


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    span = struct(*spans.drop(*_DOCUMENT_KEY).columns)
    return spans.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_set(span)).alias("spans")
    )


def _join_spans(
    docs: DataFrame, spans_by_doc: DataFrame, spans_col: str, how: str
) -> DataFrame:
    id_col, hash_col = get_unused_column_names(docs, *_DOCUMENT_KEY)
    spans = hint_shuffle_hash(spans_by_doc.toDF(id_col, hash_col, spans_col))
    condition = col("doc_id").eqNullSafe(col(id_col)) & (
        xxhash64("text") == col(hash_col)
    )
    return docs.join(spans, condition, how).drop(id_col, hash_col)


def _extract_span_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    contents = [
        [text[span["start"] : span["stop"]] for span in doc_spans]
        for text, doc_spans in zip(texts.to_pylist(), spans.to_pylist())
    ]
    return pa.array(contents, pa.list_(pa.binary()))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def strip_spans(text: bytes, doc_spans: list[dict]) -> bytes:
        """Remove each span and its trailing line breaks, or leading ones at the end of the text."""
        starts = [span["start"] for span in doc_spans]
        gaps = zip((span["stop"] for span in doc_spans), [*starts[1:], len(text)])
        parts = [
            text[: starts[0]],
            *(text[start:stop].lstrip(b"\r\n") for start, stop in gaps),
        ]
        return b"".join(parts) if parts[-1] else b"".join(parts).rstrip(b"\r\n")

    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            strip_spans(text, doc_spans) if doc_spans else None
            for text, doc_spans in pairs
        ],
        pa.binary(),
    )
