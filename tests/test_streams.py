"""Tests that streaming output is independent of batch boundaries, arrival order and restarts."""

import os
import random
from dataclasses import replace
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dipsift.catalog import DELIVERY_SCHEMA, MEASURES, VETTING_SCHEMA
from dipsift.classifier import Classifier
from dipsift.literal import create_literal_df
from dipsift.operators.cleaning import exclude_class
from dipsift.operators.features import assemble_features
from dipsift.operators.logistic import (
    fit_classifiers,
    build_model_from_params,
    get_model_params,
    get_model_scaler,
)
from dipsift.queries import inputs, streams_sql
from dipsift.sources.models import MODEL_SCHEMA, load_model, model_to_row
from dipsift.sources.tables import bucketed_once, load_table
from dipsift.streaming import deliveries, model_updates, vettings
from dipsift.streaming.feeds import read_feed
from dipsift.streaming.model_updates import update_classifier
from dipsift.streaming.running_table import IncrementalTable
from tests.brute_force import build_examples
from tests.support import (
    assert_rows_equal,
    assert_same_table,
    get_physical_plan,
    run_sql,
)

DELIVERIES = ("koi_deliveries", DELIVERY_SCHEMA)
VETTINGS = ("koi_vettings", VETTING_SCHEMA)
CATALOG = inputs.catalog
MODEL = inputs.newest_classifier

# Maps each job to its feed, its static input loaders and the SQL for its expected output.
JOBS = {
    deliveries.clean_deliveries: (DELIVERIES, [], streams_sql.STREAM_CLEAN),
    deliveries.score_deliveries: (DELIVERIES, [MODEL], streams_sql.STREAM_SCORE),
    deliveries.track_scaler: (DELIVERIES, [], streams_sql.STREAM_SCALER),
    deliveries.merge_deliveries: (DELIVERIES, [CATALOG], streams_sql.UPSERT_DELIVERIES),
    vettings.count_verdicts: (VETTINGS, [], streams_sql.STREAM_CLASS_COUNTS),
    vettings.track_labels: (VETTINGS, [], streams_sql.STREAM_LATEST_LABELS),
    vettings.track_confusion: (
        VETTINGS,
        [CATALOG, MODEL],
        streams_sql.STREAM_CONFUSION,
    ),
}


def run_with_crash(spark, data_dir, feed, folder, job):
    """Stream a table's rows in random order as five batches, simulating a crash after the third."""
    name, schema = feed
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    shuffled_indices = random.Random(2).sample(range(len(table)), len(table))
    landing = folder / "landing"
    output = folder / "output"
    landing.mkdir()

    def run_batches(parts):
        for part in parts:
            pq.write_table(
                table.take(shuffled_indices[part::5]), landing / f"{part}.parquet"
            )
            # Backdate each file's modification time to a year before the previous file's.
            os.utime(landing / f"{part}.parquet", (0, (50 - part) * 365 * 24 * 3600))
        return job(
            read_feed(spark, str(landing), schema, files_per_batch=1), str(output)
        )

    run_batches([]).count()
    run_batches([0, 1, 2])
    # Simulate a crash between writing the last batch and committing it to the checkpoint.
    for name in ("2", ".2.crc"):
        (output / "_checkpoint" / "commits" / name).unlink()
    return run_batches([3, 4])


def make_model_table(spark, *models):
    """Build a model table as if the classifiers had been saved in the given order."""
    rows = [model_to_row(model, model.model_id) for model in models]
    return create_literal_df(spark, rows, MODEL_SCHEMA)


def append_to_feed(spark, data_dir, feed, folder, row_slice=slice(None)):
    """Write a slice of a table to a new file in the landing folder and return the stream."""
    name, schema = feed
    landing = folder / "landing"
    landing.mkdir(exist_ok=True)
    new_file = landing / f"{len(list(landing.iterdir()))}.parquet"
    pq.write_table(pq.read_table(f"{data_dir}/{name}.parquet")[row_slice], new_file)
    return read_feed(spark, str(landing), schema)


def make_sum_table(spark, folder, **options):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))

    return IncrementalTable(
        spark, str(folder), "id bigint, total bigint", sum_by_id, **options
    )


@pytest.mark.parametrize("job", JOBS)
def test_output_is_independent_of_batching_order_and_crashes(
    spark, odd_dir, tmp_path, job
):
    feed, loaders, sql = JOBS[job]
    static_inputs = [load(spark, odd_dir) for load in loaders]
    result_df = run_with_crash(
        spark,
        odd_dir,
        feed,
        tmp_path,
        lambda stream, path: job(stream, *static_inputs, path),
    )
    assert_same_table(result_df, run_sql(odd_dir, sql))


def test_incremental_updates_approximate_full_refit(spark, odd_dir, tmp_path):
    labeled_df = exclude_class(load_table(spark, odd_dir, "koi_deliveries")).distinct()
    features = MEASURES[:15]
    (refit,) = fit_classifiers(assemble_features(labeled_df, features), features)
    initial_model = build_model_from_params(
        np.zeros(len(features) + 1),
        get_model_scaler(refit.model),
        refit.model.reg_param,
    )

    def update_model(stream, path):
        return update_classifier(
            stream, make_model_table(spark, initial_model), path, prior_rows=20
        )

    versions = sorted(
        run_with_crash(spark, odd_dir, DELIVERIES, tmp_path, update_model).collect()
    )
    assert [row.model_id for row in versions] == list(range(1, len(versions) + 1))
    assert sum(row.n_rows for row in versions) == refit.n_rows
    latest_model = load_model(spark, str(tmp_path / "output" / "versions" / "*"))
    assert latest_model.model_id == len(versions)
    objective = build_examples(labeled_df.toArrow(), features).objective(
        get_model_params(latest_model), latest_model.reg_param
    )
    assert objective <= refit.objective + 0.002


def test_confusion_matrix_reflects_model_and_catalog_changes(spark, odd_dir, tmp_path):
    catalog = CATALOG(spark, odd_dir)
    model = MODEL(spark, odd_dir)
    output = str(tmp_path / "out")
    always_positive = Classifier(1.0, (), 0.0, model_id=model.model_id + 1)
    feed = append_to_feed(spark, odd_dir, VETTINGS, tmp_path, slice(300))
    assert vettings.track_confusion(feed, catalog, always_positive, output).count()
    vettings.track_confusion(feed, catalog.filter("rowid % 2 = 0"), model, output)
    feed = append_to_feed(spark, odd_dir, VETTINGS, tmp_path, slice(300, None))
    resumed_df = vettings.track_confusion(feed, catalog, model, output)
    assert_same_table(resumed_df, run_sql(odd_dir, streams_sql.STREAM_CONFUSION))
    assert not spark.catalog.listTables()


def test_redelivered_rows_get_score_from_newer_model(spark, odd_dir, tmp_path):
    newer = MODEL(spark, odd_dir)
    output = str(tmp_path / "out")
    older = Classifier(
        1.0, (), 0.0, model_id=newer.model_id + 1, saved_at=datetime(2000, 1, 1)
    )
    for model in (older, newer, older):
        feed = append_to_feed(spark, odd_dir, DELIVERIES, tmp_path)
        scores_df = deliveries.score_deliveries(feed, model, output)
    assert_same_table(scores_df, run_sql(odd_dir, streams_sql.STREAM_SCORE))


def test_versions_get_unused_ids_and_resume_from_newer_model(spark, odd_dir, tmp_path):
    first = replace(MODEL(spark, odd_dir), model_id=20)
    output = str(tmp_path / "out")
    newer = replace(first, model_id=3, terms=first.terms[:4])
    feed = append_to_feed(spark, odd_dir, DELIVERIES, tmp_path, slice(200))
    n_first_run = update_classifier(
        feed, make_model_table(spark, first), output
    ).count()
    feed = append_to_feed(spark, odd_dir, DELIVERIES, tmp_path)
    versions = sorted(
        update_classifier(feed, make_model_table(spark, first, newer), output).collect()
    )
    ids = [row.model_id for row in versions]
    assert ids == list(range(21, 21 + len(versions)))
    assert [row.parent_id for row in versions] == [
        20,
        *ids[: n_first_run - 1],
        3,
        *ids[n_first_run:-1],
    ]
    assert {len(row.terms) for row in versions[n_first_run:]} == {4}


def test_update_weights_prior_model_by_training_row_count(spark, odd_dir, tmp_path):
    features = MEASURES[:5]
    (fit,) = fit_classifiers(
        assemble_features(inputs.load_decided_rows(spark, odd_dir), features), features
    )
    assert fit.model.n_fitted == fit.n_rows
    prior_model = replace(fit.model, n_fitted=10**7)
    feed = append_to_feed(spark, odd_dir, DELIVERIES, tmp_path)
    update_classifier(feed, make_model_table(spark, prior_model), str(tmp_path / "out"))
    updated_model = load_model(spark, str(tmp_path / "out" / "versions" / "*"))
    assert updated_model.n_fitted > prior_model.n_fitted
    assert get_model_params(updated_model) == pytest.approx(
        get_model_params(prior_model), abs=0.01
    )


def test_confusion_updates_avoid_catalog_shuffle_and_history_scan(
    spark, configure, odd_dir, tmp_path, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    updates, store_once = [], vettings.store_once

    def spy_store_once(matrix_df, path):
        updates.append((get_physical_plan(matrix_df), matrix_df.inputFiles()))
        return store_once(matrix_df, path)

    monkeypatch.setattr(vettings, "store_once", spy_store_once)
    load_table(spark, odd_dir, "koi_vettings").repartition(16).write.parquet(
        f"{tmp_path}/in"
    )
    feed = read_feed(spark, f"{tmp_path}/in", VETTING_SCHEMA, files_per_batch=1)
    catalog = CATALOG(spark, odd_dir)
    model = MODEL(spark, odd_dir)
    matrix_df = vettings.track_confusion(
        feed, catalog, model, f"{tmp_path}/out", "first edition"
    )
    assert_same_table(matrix_df, run_sql(odd_dir, streams_sql.STREAM_CONFUSION))
    for plan, files in updates[1:16]:
        assert "Bucketed: true" in plan
        assert not any("/batches/" in path for path in files)


def test_model_update_deduplication_scans_only_one_month(
    spark, odd_dir, tmp_path, monkeypatch
):
    months_read = []
    lookup_join = model_updates.lookup_join

    def spy_lookup_join(seen_df, *args):
        months_read.append({path.split("/")[-3] for path in seen_df.inputFiles()})
        return lookup_join(seen_df, *args)

    monkeypatch.setattr(model_updates, "lookup_join", spy_lookup_join)
    models_df = inputs.load_saved_models_table(spark, odd_dir)
    output = str(tmp_path / "out")
    for _ in range(2):
        versions_df = update_classifier(
            append_to_feed(spark, odd_dir, DELIVERIES, tmp_path), models_df, output
        )
        assert versions_df.count() == 3
    assert list(map(len, months_read)) == [1, 1, 1]


def test_bucketed_join_shuffles_only_unbucketed_side(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    for n_rows in (100, 0):
        with bucketed_once(spark.range(n_rows), "id", str(tmp_path)) as bucketed_df:
            joined_df = bucketed_df.join(spark.range(90, 200), "id")
            assert get_physical_plan(joined_df).count("hashpartitioning") == 1
            assert joined_df.count() == 10


def test_run_expires_only_its_own_superseded_folders(spark, tmp_path):
    batch_df = spark.range(1).selectExpr("id", "1L AS total")
    make_sum_table(spark, tmp_path).merge(batch_df, 0)
    table = make_sum_table(spark, tmp_path, grace_seconds=0)
    for batch_id in [*range(16), 5]:
        table.merge(batch_df, batch_id)
    assert_rows_equal(table.read(), [(0, 16)])
    assert sorted(os.listdir(tmp_path / "batches")) == ["00000000", "00000015"]
    assert table.superseded_folders() == [f"{tmp_path}/batches/00000000"]


def test_incremental_table_ignores_incomplete_and_replayed_merges(
    spark, configure, tmp_path
):
    configure("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    batch_df = spark.range(3).selectExpr("id", "1L AS total")
    table = make_sum_table(spark, tmp_path)
    assert table.read().count() == 0
    for batch_id in (0, 1, 1, 2, 0):
        table.merge(batch_df, batch_id)
    incomplete_dir = tmp_path / "batches" / "00000003"
    incomplete_dir.mkdir()
    (incomplete_dir / "part-0.parquet").write_text("half a file")
    assert_rows_equal(table.read(), [(0, 3), (1, 3), (2, 3)])
    with pytest.raises(ValueError, match="before batch 3"):
        table.merge(batch_df, 4)

    table.merge(batch_df, 3)
    assert_rows_equal(table.read(), [(0, 4), (1, 4), (2, 4)])
    assert len(table.superseded_folders()) == 3
    assert all(str(incomplete_dir) in path for path in table.read().inputFiles())
