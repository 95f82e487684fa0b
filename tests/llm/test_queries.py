"""Tests for the corpus queries on the sample tables."""

import html
import re
import zlib

import numpy as np
import pytest

from dipsift.llm import queries, queries_sql
from dipsift.llm.tokenization import load_tokenizer
from tests.llm import brute_force
from tests.support import assert_rows_equal, assert_same_table, run_sql


@pytest.fixture(scope="module")
def docs(data_dir):
    sql = "FROM documents LEFT JOIN labels USING (doc_id) ORDER BY doc_id"
    return run_sql(data_dir, sql).to_pandas()


def collect_sorted_by_id(df):
    return df.toPandas().sort_values(df.columns[0], ignore_index=True)


def is_held_out(docs):
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.doc_id]
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
    ],
    ids=["exact", "near"],
)
def test_duplicate_queries_match_reference_sql(spark, data_dir, query, sql):
    assert_same_table(query(spark, data_dir), run_sql(data_dir, sql))


def test_token_ids_match_sentencepiece(spark, data_dir, docs):
    actual = collect_sorted_by_id(queries.token_round_trip(spark, data_dir))
    assert list(map(list, actual.token_ids)) == load_tokenizer().original.encode(
        list(docs.text)
    )
    assert actual.round_trip.all()


def test_quality_classifier_accuracy_on_held_out_documents(spark, data_dir, docs):
    actual = collect_sorted_by_id(queries.quality_scores(spark, data_dir))
    assert (actual.held_out == is_held_out(docs)).all()
    assert (actual.predicted == (actual.score >= 0.7)).all()
    assert (actual.predicted == docs.quality)[
        actual.held_out & docs.quality.notna()
    ].mean() > 0.95


def test_language_identification_accuracy_on_held_out_documents(spark, data_dir, docs):
    actual = collect_sorted_by_id(queries.languages(spark, data_dir))
    assert (actual.held_out == is_held_out(docs)).all()
    assert (actual.lang_pred == docs.lang)[actual.held_out].mean() > 0.98
    assert actual.rejected.mean() < 0.05


@pytest.mark.parametrize("query", [queries.quality_scores, queries.languages])
def test_held_out_labels_do_not_leak_into_training(
    spark, data_dir, docs, tmp_path, query
):
    relabelled = docs.copy()
    relabelled.loc[is_held_out(docs), ["lang", "source", "quality"]] = (
        "other",
        "other",
        0,
    )
    relabelled.drop(columns=["quality", "toxic"]).to_parquet(
        tmp_path / "documents.parquet"
    )
    relabelled[["doc_id", "quality"]].dropna().astype(int).to_parquet(
        tmp_path / "labels.parquet"
    )
    before, after = (
        collect_sorted_by_id(query(spark, input_dir)).score
        for input_dir in (data_dir, str(tmp_path))
    )
    assert list(after) == pytest.approx(list(before), abs=1e-4)


def test_line_deduplication_preserves_order_of_remaining_lines(spark, data_dir, docs):
    actual = collect_sorted_by_id(queries.deduplicated_lines(spark, data_dir))
    for before, after, n_removed in zip(
        docs.text, actual.text, actual.n_lines_removed, strict=True
    ):
        input_lines, output_lines = (
            list(filter(None, text.split("\n"))) for text in (before, after)
        )
        remaining = iter(input_lines)
        assert all(line in remaining for line in output_lines)
        assert len(input_lines) - len(output_lines) == n_removed
    assert set("\n".join(actual.text).split("\n")) >= set(
        "\n".join(docs.text).split("\n")
    )
    assert actual.n_lines_removed.any()
    long_lines = [
        line for line in "\n".join(actual.text).split("\n") if len(line.split()) > 50
    ]
    assert len(long_lines) == len(set(long_lines))


def test_embedding_duplicates_match_brute_force(spark, data_dir):
    vectors = run_sql(data_dir, "FROM embeddings ORDER BY vec_id")[
        "embedding"
    ].to_pylist()
    expected = brute_force.embedding_duplicates(np.array(vectors))
    assert_rows_equal(queries.embedding_duplicates(spark, data_dir), expected)


def test_extracted_page_text_matches_article_element(spark, data_dir):
    def extract_article(page):
        markup = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())
        return page["page_id"], page["url"], text, len(text)

    expected = map(extract_article, run_sql(data_dir, "FROM pages").to_pylist())
    assert_rows_equal(queries.page_texts(spark, data_dir), list(expected))


def test_mixture_size_approximates_corpus_size(spark, data_dir, docs):
    mixed = queries.source_mixture(spark, data_dir).toPandas()
    assert len(mixed) == pytest.approx(len(docs), rel=0.12)
    assert set(zip(mixed.doc_id, mixed.text)) <= set(zip(docs.doc_id, docs.text))


def test_shards_are_balanced_and_contain_all_documents(spark, data_dir, docs):
    actual = collect_sorted_by_id(queries.shards(spark, data_dir))
    assert list(actual.text_crc32) == [zlib.crc32(text.encode()) for text in docs.text]
    shard_sizes = actual.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(16))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= actual["size"].max()
