"""Command-line interface with one subcommand per job, plus `query` for predefined reports."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import SparkSession

from dipsift.catalog import DELIVERY_SCHEMA, VETTING_SCHEMA
from dipsift.operators.logistic import SOLVERS
from dipsift.plans import models, tables
from dipsift.plans.cleaning import run_cleaning
from dipsift.plans.cross_validation import CrossValidation, cross_validate
from dipsift.plans.refresh import Refresh, refresh_model
from dipsift.plans.training import DEFAULT_MODEL_PATH, run_training
from dipsift.queries import (
    cleaning,
    features,
    files,
    jobs,
    profiling,
    scoring,
    streams,
    training,
)
from dipsift.session import tune_for_wide_tables
from dipsift.sources.folders import require_disjoint_paths
from dipsift.sources.models import export_model, load_model, read_models
from dipsift.sources.tables import FORMATS, write_parquet
from dipsift.streaming import deliveries, vettings
from dipsift.streaming.feeds import read_feed
from dipsift.streaming.model_updates import update_classifier

MAX_DISPLAY_ROWS = 100


@dataclass(frozen=True)
class Input:
    """An input path argument and the function that loads it."""

    name: str
    help: str
    open: Callable[[SparkSession, str], object] = (
        lambda spark, path: spark.read.parquet(path)
    )


CATALOG = Input("catalog", "the catalog, as Parquet")
DELIVERIES = Input("deliveries", "new and repeated fits, as Parquet")
VETTINGS = Input("vettings", "the log of verdicts, as Parquet")
MODEL = Input("model", "saved classifiers, of which the newest is used", load_model)
MODELS = Input(
    "model", "saved classifiers, of which the newest is succeeded", read_models
)
CLEANED = Input("cleaned", "the output of cleaning, as Parquet")
SPARK_ML_MODEL = Input(
    "fitted",
    "a model saved by Spark ML",
    lambda spark, path: LogisticRegressionModel.load(path),
)
DELIVERY_FEED = Input(
    "feed", "where deliveries land", partial(read_feed, schema=DELIVERY_SCHEMA)
)
VETTING_FEED = Input(
    "feed", "where verdicts land", partial(read_feed, schema=VETTING_SCHEMA)
)

# Jobs that take their loaded inputs followed by an output path.
TABLE_JOBS = {
    "validate": (tables.quarantine_incomplete, [CATALOG]),
    "split-labels": (tables.store_labels_apart, [CATALOG]),
    "relabel": (tables.store_relabelled, [CATALOG, VETTINGS]),
    "retrain": (models.retrain, [CATALOG, VETTINGS]),
    "refresh": (refresh_model, [CATALOG, DELIVERIES, VETTINGS, MODELS]),
    "cross-validate": (cross_validate, [CATALOG]),
    "score": (models.store_scores, [CATALOG, MODEL]),
    "adopt-model": (models.adopt_model, [SPARK_ML_MODEL, CLEANED]),
    "export-model": (export_model, [MODEL]),
    "stream-clean": (deliveries.clean_deliveries, [DELIVERY_FEED]),
    "stream-score": (deliveries.score_deliveries, [DELIVERY_FEED, MODEL]),
    "stream-scaler": (deliveries.track_scaler, [DELIVERY_FEED]),
    "stream-merge": (deliveries.merge_deliveries, [DELIVERY_FEED, CATALOG]),
    "stream-learn": (update_classifier, [DELIVERY_FEED, MODELS]),
    "stream-counts": (vettings.count_verdicts, [VETTING_FEED]),
    "stream-labels": (vettings.track_labels, [VETTING_FEED]),
    "stream-confusion": (vettings.track_confusion, [VETTING_FEED, CATALOG, MODEL]),
}

QUERIES = {
    name: query
    for module in (
        jobs,
        files,
        profiling,
        cleaning,
        features,
        training,
        scoring,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the Spark session configured by `spark-submit`, or in a local session."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("dipsift").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("dipsift").config(
        "spark.ui.enabled", options.pop("ui")
    )
    spark = tune_for_wide_tables(builder.getOrCreate())
    report = options.pop("run")(spark, **options)
    if report is not None:
        print(report)


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand's argument names match its handler's parameters."""
    parser = ArgumentParser(
        prog="dipsift", description="Clean and classify transit catalogs."
    )
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page while running"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, handler: Callable | None = None
    ) -> ArgumentParser:
        doc = inspect.getdoc(job) or name
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(run=handler or job)
        return command

    _add_cleaning_arguments(add_command("clean", run_cleaning))
    _add_training_arguments(add_command("train", run_training))

    load = add_command("load", tables.load_downloads, _load)
    classify = add_command("classify", models.classify_downloads, _classify)
    classify.add_argument("model_path", help=MODEL.help)
    for command in (load, classify):
        command.add_argument("input_path", help="raw CSV downloads")
        command.add_argument("output_path")

    for name, (job, inputs) in TABLE_JOBS.items():
        command = add_command(name, job, partial(_run_table_job, job, inputs))
        for source in inputs:
            command.add_argument(source.name, help=source.help)
        command.add_argument("output_path")
        if name.startswith("stream-"):
            command.add_argument(
                "--export", help="also write the whole table here, as Parquet"
            )

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    query.add_argument(
        "data_dir", help="a folder that holds the tables as NAME.parquet"
    )
    query.add_argument(
        "--output", dest="output_path", help="write the result here, as Parquet"
    )
    return parser


def _add_cleaning_arguments(command: ArgumentParser) -> None:
    command.add_argument("input_path")
    command.add_argument("output_path")
    command.add_argument("--input-format", choices=FORMATS, default="csv")
    command.add_argument("--output-format", choices=FORMATS, default="csv")
    command.add_argument(
        "--multiline", action="store_true", help="CSV fields hold line feeds"
    )
    command.add_argument(
        "--single-file", action="store_true", help="write one CSV file"
    )
    command.add_argument(
        "--no-inspect", dest="inspect", action="store_false", help="only clean"
    )
    command.add_argument(
        "--no-rejoin",
        dest="rejoin",
        action="store_false",
        help="keep each row's own class only",
    )


def _add_training_arguments(command: ArgumentParser) -> None:
    command.add_argument("input_format", choices=FORMATS)
    command.add_argument("input_path")
    command.add_argument(
        "grid_file", nargs="?", help="one line of penalties between semicolons"
    )
    command.add_argument("--model", dest="model_path", default=DEFAULT_MODEL_PATH)
    command.add_argument(
        "--scores", dest="scores_path", help="write every row's prediction here"
    )
    command.add_argument(
        "--multiline", action="store_true", help="CSV fields hold line feeds"
    )
    command.add_argument(
        "--strict-holdout", action="store_true", help="let no test object leak"
    )
    command.add_argument("--solver", choices=SOLVERS, default="newton")
    command.add_argument(
        "--ignore", nargs="+", default=(), metavar="COLUMN", help="not features"
    )


def _load(spark: SparkSession, input_path: str, output_path: str) -> str:
    result = tables.load_downloads(spark, input_path, output_path)
    return f"{result.accepted.count()} records loaded, {result.quarantined.count()} quarantined"


def _classify(spark: SparkSession, **paths: str) -> str:
    result = models.classify_downloads(spark, **paths)
    return f"{result.accepted.count()} records classified, {result.quarantined.count()} quarantined"


def _run_table_job(
    job: Callable,
    inputs: Sequence[Input],
    spark: SparkSession,
    output_path: str,
    export: str | None = None,
    **input_paths: str,
) -> str:
    output_paths = list(filter(None, (output_path, export)))
    for path in input_paths.values():
        require_disjoint_paths(spark, path, *output_paths)
    result = job(
        *(source.open(spark, input_paths[source.name]) for source in inputs),
        output_path,
    )
    if export:
        write_parquet(result, export)
    if isinstance(result, (CrossValidation, Refresh)):
        return str(result)
    return f"{output_path} is up to date"


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None
) -> None:
    """Run a predefined query and show the result or write it as Parquet."""
    if output_path is None:
        QUERIES[name](spark, data_dir).show(MAX_DISPLAY_ROWS, truncate=False)
    else:
        require_disjoint_paths(spark, data_dir, output_path)
        write_parquet(QUERIES[name](spark, data_dir), output_path)
