"""Tests for exact deduplication and the extendible hash index."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from dipsift.llm import exact_duplicates
from dipsift.llm.exact_duplicates import HashIndex, build_index, find_exact_duplicates
from tests.llm.made_up import make_documents, make_prose, with_clashing_columns
from tests.support import assert_rows_equal, get_physical_plan


def brute_force_duplicates(rows):
    normalized = [
        (doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for doc_id, text in rows
    ]
    for doc_id, text in normalized:
        group_ids = [
            other_id for other_id, other_text in normalized if other_text == text
        ]
        keep_id = min(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, digest


def test_edge_case_rows(spark):
    long_text = "word  " * 500_000
    texts = [None, "", " ", "\t\n", "a b", "a \x0b\x0c\r b", " a b", "A b", "a\xa0b"]
    texts += [long_text, f"{long_text}\n"]
    rows = [
        *enumerate(texts),
        (11, f"{long_text}."),
        (4, "a b"),
        (None, "a b"),
        (None, "alone"),
    ]
    result_df = find_exact_duplicates(
        with_clashing_columns(make_documents(spark, rows))
    )
    assert_rows_equal(result_df, list(brute_force_duplicates(rows)))


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, [])).count() == 0


def test_hash_collisions_are_chained_and_resolved_by_byte_comparison(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id % 70}") for doc_id in range(200)]
    index = build_index(make_documents(spark, rows), str(tmp_path), key_bits=2)
    assert index.pages.agg(F.max("link")).first()[0] > 5
    assert_rows_equal(index.groups(), list(brute_force_duplicates(rows)))


@pytest.mark.parametrize("max_depth", [20, 1])
def test_skewed_duplicates_do_not_overflow_pages(
    spark, rng, tmp_path, monkeypatch, max_depth
):
    monkeypatch.setattr(exact_duplicates, "MAX_DEPTH", max_depth)
    rows = [
        (doc_id, make_prose(rng) if doc_id % 3 else "a copy " * 70)
        for doc_id in range(900)
    ]
    build_index(make_documents(spark, rows), str(tmp_path), bucket_bytes=20_000)
    index = HashIndex.open(spark, str(tmp_path))
    assert_rows_equal(index.groups(), list(brute_force_duplicates(rows)))
    assert (
        index.pages.groupBy("bucket", "page").count().agg(F.max("count")).first()[0]
        < 110
    )


def test_only_buckets_over_capacity_are_split(spark, rng, tmp_path):
    rows = [(doc_id, make_prose(rng)) for doc_id in range(600)]
    capacity = sum(len(text.encode()) + 64 for _, text in rows) // 16
    index = build_index(
        make_documents(spark, rows), str(tmp_path), bucket_bytes=capacity
    )
    slots = sorted(index.directory.collect())
    global_depth = len(slots).bit_length() - 1
    assert [row.slot for row in slots] == list(range(2**global_depth))
    assert {row.local_depth for row in slots} == {4, 5}
    for row in slots:
        assert row.bucket == row.slot - row.slot % 2 ** (global_depth - row.local_depth)
    bucket_sizes = (
        index.pages.groupBy("bucket").agg(F.sum(octet_length("text") + 64)).collect()
    )
    assert max(size for _, size in bucket_sizes) <= capacity


def test_runs_entirely_in_the_jvm_and_sorts_texts_once(spark, monkeypatch, tmp_path):
    plans = []
    original_store_new = exact_duplicates.store_new

    def explain_and_store(df, path):
        plans.append(get_physical_plan(df))
        return original_store_new(df, path)

    monkeypatch.setattr(exact_duplicates, "store_new", explain_and_store)
    docs_df = spark.range(50).selectExpr("id AS doc_id", "string(id) AS text")
    index = build_index(docs_df, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Pandas|RDD", "".join([*plans, get_physical_plan(index.groups())])
    )
    assert (
        len(re.findall(r"\) Exchange", plans[-1]))
        == len(re.findall(r"\) Sort", plans[-1]))
        == 1
    )
