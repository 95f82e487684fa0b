"""Tests for sharding with histogram sort."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from dipsift.llm.sharding import shard_documents, write_shards
from dipsift.llm.tables import text_size
from tests.llm.made_up import (
    assert_extras_pass_through,
    make_documents,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_physical_plan


def make_corpus(spark, n_partitions=3):
    """Build a skewed corpus: one text in a third of the rows, plus pairs of varying length."""
    paired_expr = "concat(id DIV 3, repeat('é', int(id DIV 3 % 40)))"
    text_expr = (
        f"if(id = 0, repeat('x', 400), if(id % 3 = 0, repeat('c', 50), {paired_expr}))"
    )
    return spark.range(0, 9000, 1, n_partitions).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


@pytest.mark.parametrize("n_shards, tolerance", [(16, 0), (3, 0.01), (1, 0)])
def test_shard_boundaries_are_within_tolerance_without_partition_skew(
    spark, n_shards, tolerance
):
    sharded = shard_documents(make_corpus(spark), n_shards, tolerance)
    assert len(re.findall(r"\) Exchange", get_physical_plan(sharded))) == 1
    columns = {"bytes": text_size(col("text")), "task": spark_partition_id()}
    assignments = sharded.withColumns(columns).toPandas()
    assert sorted(assignments.doc_id) == list(range(9000))
    assert_contiguous_slots(assignments)
    target_bytes = assignments.bytes.sum() / n_shards
    boundary_errors = assignments.groupby(
        "shard"
    ).bytes.sum().cumsum() - target_bytes * np.arange(1, n_shards + 1)
    assert boundary_errors.abs().max() <= max(
        tolerance * target_bytes, assignments.bytes.max() / 2
    )
    assert assignments.groupby("task").bytes.sum().max() < assignments.bytes.sum() / 5
    assert (assignments.groupby("text").shard.nunique().drop("c" * 50) == 1).all()


def test_assignments_are_independent_of_partitioning_and_files_are_sorted_by_slot(
    spark, tmp_path
):
    sharded = shard_documents(make_corpus(spark), 4)
    written = write_shards(
        shard_documents(make_corpus(spark, 7), 4), str(tmp_path / "shards")
    )
    assert sorted(written.collect()) == sorted(sharded.collect())
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_handles_edge_case_rows(spark):
    rows = [(None, None), (1, ""), (2, "x" * 3_000_000), *[(3, "same")] * 3]
    sharded = shard_documents(with_clashing_columns(make_documents(spark, rows)), 16)
    assert_extras_pass_through(sharded, replaced=["shard", "slot"])
    assert_rows_equal(sharded.select("doc_id", "text"), rows)
    assignments = sharded.select("doc_id", "shard", "slot").toPandas()
    assert assignments.shard.between(0, 15).all()
    assert assignments.shard[assignments.doc_id == 3].nunique() == 1
    assert_contiguous_slots(assignments)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_fewer_rows_than_shards(spark, tmp_path, rows):
    written = write_shards(
        shard_documents(make_documents(spark, rows), 16), str(tmp_path / "shards")
    )
    assert_rows_equal(written.select("doc_id", "slot"), [(1, 0)] * len(rows))
