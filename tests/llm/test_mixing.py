"""Tests for source mixing with Poisson resampling."""

import math
from bisect import bisect_right
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import expr
from pytest import approx

from dipsift.literal import create_literal_df
from dipsift.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from tests.llm.made_up import (
    assert_extras_pass_through,
    make_documents,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def make_corpus(spark, n_partitions=3):
    """Build a corpus with three sources of 64,000, 16,000 and 4,000 bytes."""
    source_expr = (
        "CASE WHEN id < 6400 THEN 'web' WHEN id < 8000 THEN 'books' END AS source"
    )
    df = spark.range(0, 8400, 1, n_partitions)
    return df.selectExpr("id AS doc_id", "'nine long' AS text", source_expr)


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability, mean):
        pmf = (
            math.exp(n * math.log(mean) - mean - math.lgamma(n + 1))
            for n in range(3000)
        )
        return bisect_right(list(accumulate(pmf)), probability) if mean else 0

    cases = list(product([1e-6, 0.3, 0.5, 0.9, 1 - 1e-9], [0.0, 1e-3, 1.0, 7.5, 2e3]))
    df = create_literal_df(spark, cases, "probability double, mean double")
    actual = df.withColumn("count", poisson_quantile(df.probability, df.mean))
    assert_rows_equal(actual, [(*case, reference_quantile(*case)) for case in cases])


def test_computes_source_rates_from_temperature_or_weights(spark):
    assert_rows_equal(
        compute_source_rates(make_corpus(spark)),
        [
            ("web", 64_000, 4 / 7, 0.75),
            ("books", 16_000, 2 / 7, 1.5),
            (None, 4000, 1 / 7, 3.0),
        ],
    )
    assert_rows_equal(
        compute_source_rates(
            make_corpus(spark), {"books": 3, None: 1, "absent": 9}, epochs=2
        ),
        [
            ("web", 64_000, 0.0, 0.0),
            ("books", 16_000, 0.75, 7.875),
            (None, 4000, 0.25, 10.5),
        ],
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_mixture_matches_weights_and_order_is_independent_of_partitioning(spark):
    rates = compute_source_rates(make_corpus(spark))
    mixed = mix_sources(make_corpus(spark), rates).toPandas()
    for sample in (mixed, mixed[:2000]):
        proportions = sample.source.value_counts(normalize=True, dropna=False)
        assert list(proportions) == approx([4 / 7, 2 / 7, 1 / 7], abs=0.03)
    assert len(mixed) == approx(8400, rel=0.04)
    assert mixed.shuffle_key.is_monotonic_increasing
    copy_stats = (
        mixed[mixed.source == "web"].groupby("doc_id").copy_no.agg(["size", "max"])
    )
    assert (copy_stats["max"] == copy_stats["size"] - 1).all()
    assert 1 - len(copy_stats) / 6400 == approx(math.exp(-0.75), abs=0.02)
    assert mix_sources(make_corpus(spark, 5), rates).toPandas().equals(mixed)
    assert not mix_sources(make_corpus(spark), rates, seed=1).toPandas().equals(mixed)


def test_heavily_upsampled_source_has_unique_contiguous_copy_numbers(spark):
    docs = make_corpus(spark).withColumn(
        "source", expr("if(doc_id = 0, 'tiny', 'rest')")
    )
    mixed = mix_sources(
        docs, compute_source_rates(docs, {"tiny": 1, "rest": 2})
    ).toPandas()
    copy_numbers = sorted(mixed.copy_no[mixed.source == "tiny"])
    assert copy_numbers == list(range(len(copy_numbers)))
    assert (len(copy_numbers), len(mixed)) == approx((2800, 8400), rel=0.07)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "x" * 2_000_000, None, "long"),
        (3, "same"),
        (3, "same"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    mixed = mix_sources(docs, compute_source_rates(docs, temperature=1, epochs=6))
    assert_extras_pass_through(mixed, replaced=["copy_no"])
    assert_rows_equal(
        mixed.where("copy_no = 0").select("doc_id", "text"), [row[:2] for row in rows]
    )


def test_empty_input_or_empty_weights_return_no_rows(spark):
    for docs, weights in ((make_documents(spark, []), None), (make_corpus(spark), {})):
        assert mix_sources(docs, compute_source_rates(docs, weights)).count() == 0


@pytest.mark.parametrize(
    "options", [{"temperature": 0}, {"epochs": -1}, {"weights": {"a": math.nan}}]
)
def test_rejects_invalid_mixing_options(spark, options):
    with pytest.raises(ValueError, match="must be"):
        compute_source_rates(make_corpus(spark), **options)
