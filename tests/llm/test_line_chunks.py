"""Tests for deduplicating repeated chunks of lines."""

from itertools import batched, groupby

import pytest

from dipsift.llm.line_chunks import find_chunk_bounds, remove_repeated_chunks
from tests.llm.made_up import (
    assert_extras_pass_through,
    make_documents,
    make_lines,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows_equal


def split_into_chunks(text: str, radius: int = 1) -> list[str]:
    data = text.encode()
    return [
        data[start:stop].decode() for start, stop, _ in find_chunk_bounds(data, radius)
    ]


def brute_force_deduplicate(texts: list[str], passage_words: int = 50):
    seen = set()

    def is_duplicate(content: str) -> bool:
        return content in seen or bool(seen.add(content))

    for doc_id, text in enumerate(texts):
        chunks = [(chunk, is_duplicate(chunk)) for chunk in split_into_chunks(text)]
        flagged_lines = [
            (line, is_duplicate_chunk)
            for chunk, is_duplicate_chunk in chunks
            for line in chunk.split("\n")
        ]
        retained_lines = []
        for is_duplicate_run, (*run,) in groupby(
            flagged_lines, lambda pair: is_duplicate(pair[0])
        ):
            if (
                not is_duplicate_run
                or sum(len(line.split()) for line, _ in run) <= passage_words
            ):
                retained_lines += [
                    line for line, is_duplicate_chunk in run if not is_duplicate_chunk
                ]
        yield doc_id, "\n".join(retained_lines), len(flagged_lines) - len(
            retained_lines
        )


@pytest.fixture
def texts(rng):
    passage = make_lines(rng, 30)
    shared_line = make_lines(rng, 1)
    docs = [
        make_lines(rng, n % 7) + passage + make_lines(rng, n % 3) for n in range(40)
    ]
    docs += [make_lines(rng, 3) + shared_line + make_lines(rng, 3) for _ in range(20)]
    docs += [docs[-1], make_lines(rng, 25) * 3]
    return ["\n".join(lines) for lines in docs]


@pytest.mark.parametrize("radius", [1, 3])
def test_chunks_cover_the_text_and_are_shift_resistant(rng, radius):
    text = "\n".join(make_lines(rng, 2000))
    chunks = split_into_chunks(text, radius)
    assert "\n".join(chunks) == text
    assert min(chunk.count("\n") for chunk in chunks) == radius
    assert 2000 / len(chunks) == pytest.approx(2 * radius + 1, rel=0.1)
    for n_inserted in range(1, 6):
        assert set(chunks[2:]) <= set(
            split_into_chunks("\n".join([*make_lines(rng, n_inserted), text]), radius)
        )


def test_removes_only_later_occurrences(spark, texts):
    deduped_df = remove_repeated_chunks(make_documents(spark, enumerate(texts)))
    rows = sorted(deduped_df.select("doc_id", "text", "n_lines_removed").collect())
    assert rows == list(brute_force_deduplicate(texts))
    assert [row.text for row in rows[:1] + rows[40:60]] == texts[:1] + texts[40:60]
    assert {row.n_lines_removed for row in rows[1:40]} == {30}
    assert rows[60].text == ""
    assert rows[61].n_lines_removed == 50


def test_removes_duplicate_chunks_regardless_of_word_count(spark, texts):
    deduped_df = remove_repeated_chunks(
        make_documents(spark, enumerate(texts)), passage_words=10**6
    )
    rows = sorted(deduped_df.select("doc_id", "text", "n_lines_removed").collect())
    assert rows == list(brute_force_deduplicate(texts, passage_words=10**6))
    assert min(row.n_lines_removed for row in rows[1:40]) >= 18
    assert rows[61].n_lines_removed >= 35


def test_removes_entire_duplicate_passage_over_fifty_words_regardless_of_wrapping(
    spark, rng
):
    texts, expected = [], []
    for n_words, words_per_line in [
        (51, 51),
        (51, 26),
        (51, 17),
        (51, 8),
        (200, 70),
        (50, 50),
    ]:
        passage = [
            " ".join(line) for line in batched(words(rng, n_words), words_per_line)
        ]
        for copy_index in range(6):
            prefix = make_lines(rng, copy_index % 3)
            suffix = make_lines(rng, (copy_index + 1) % 2)
            texts.append("\n".join(prefix + passage + suffix))
            expected.append(
                "\n".join(prefix + suffix) if copy_index and n_words > 50 else texts[-1]
            )
    deduped_df = remove_repeated_chunks(make_documents(spark, enumerate(texts)))
    assert_rows_equal(deduped_df.select("doc_id", "text"), list(enumerate(expected)))


@pytest.mark.usefixtures("without_broadcasts")
def test_fingerprint_collisions_do_not_remove_extra_lines(spark, texts):
    deduped_df = remove_repeated_chunks(
        make_documents(spark, enumerate(texts)), fingerprint_bits=2
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_lines_removed"),
        list(brute_force_deduplicate(texts)),
    )


def test_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(100_000)))
    unchanged_rows = [*enumerate([None, "", "\n\n\n", "one line"] * 2), (10, long_text)]
    unchanged_rows += [(11, "é\r\n\r\nb\r\n")] * 2
    duplicate_cases = [(12, long_text, "", 100_000), (None, "\né\r\n\r\nb", "", 2)]
    docs_df = make_documents(
        spark, [*unchanged_rows, *(row[:2] for row in duplicate_cases)]
    )
    deduped_df = remove_repeated_chunks(with_clashing_columns(docs_df))
    assert_extras_pass_through(deduped_df)
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_lines_removed"),
        [
            *((*row, 0) for row in unchanged_rows),
            *((row[0], *row[2:]) for row in duplicate_cases),
        ],
    )


def test_empty_input(spark):
    assert remove_repeated_chunks(make_documents(spark, [])).collect() == []
