"""Incrementally update a classifier from labelled deliveries without refitting on historical rows.

Historical rows are summarized by a quadratic approximation of their log-loss: its value, gradient
and Hessian at the latest version. An update minimizes the sum of that approximation, the exact loss
of the new rows and the L1 penalty. The result stays close to a full refit but takes only a few
passes over the new rows. Features are always standardized with the base classifier's scaler.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc

from dipsift.catalog import CLASS_COLUMN
from dipsift.classifier import Classifier
from dipsift.literal import create_literal_df
from dipsift.operators.cleaning import exclude_class
from dipsift.operators.features import assemble_features
from dipsift.operators.joins import lookup_join
from dipsift.operators.logistic import (
    TOLERANCE,
    run_optimizers,
    build_model_from_loss,
    get_model_params,
    get_model_scaler,
)
from dipsift.operators.newton import NewtonOptimizer, LocalLoss
from dipsift.operators.scoring import prepare_scoring_inputs
from dipsift.session import cached
from dipsift.sources.folders import (
    is_write_complete,
    numbered_subfolder_path,
    list_subfolder_numbers,
)
from dipsift.sources.models import (
    MODEL_SCHEMA,
    model_from_row,
    model_to_row,
    get_latest_model,
    get_next_model_id,
)
from dipsift.sources.tables import materialize_parquet, write_parquet
from dipsift.streaming.feeds import for_each_batch, month_of_arrival

# Assumed training set size for an imported classifier, which doesn't record its own.
PRIOR_ROWS = 1000

# Imported classifiers have no Hessian either. Assume a fairly confident model's per-feature curvature.
_PRIOR_CURVATURE = 0.1

MODEL_VERSION_SCHEMA = (
    f"{MODEL_SCHEMA}, parent_id bigint, month_start date, n_rows bigint, "
    "log_loss_before double, log_loss_after double, "
    "memory struct<origin string, value double, gradient array<double>>"
)


def update_classifier(
    deliveries: DataFrame,
    models: DataFrame,
    output_path: str,
    prior_rows: int = PRIOR_ROWS,
) -> DataFrame:
    """Train the latest classifier on each labelled delivery exactly once and return all versions.

    Each batch produces one version, or one per arrival month for a backlog. Versions are rows of a
    model table, so `load_model` on `output_path/versions/*` returns the latest. Their ids are higher
    than any in `models`, and `parent_id` identifies the classifier that each was updated from. If
    `models` contains a new classifier, the run continues from it instead of its own last version.

    `log_loss_before` is the parent's mean loss on the new rows, a held-out metric. `prior_rows` is
    the weight given to a base classifier that doesn't record its training set size.
    """
    base_model = get_latest_model(models)
    updater = _ModelUpdater(
        deliveries.sparkSession,
        base_model,
        get_next_model_id(models),
        output_path,
        prior_rows,
    )
    labelled_df = exclude_class(deliveries).withColumn(
        "month_start", month_of_arrival()
    )
    passthrough_cols = ["delivery_id", "month_start"]
    prepared_df = prepare_scoring_inputs(
        labelled_df, [base_model], [*passthrough_cols, CLASS_COLUMN]
    )
    training_df = assemble_features(
        prepared_df, base_model.features, passthrough_cols, fill=False
    )
    for_each_batch(training_df, output_path, updater.learn_batch)
    return updater.versions().drop("memory")


@dataclass(frozen=True)
class _ModelUpdater:
    spark: SparkSession
    start: Classifier
    first_free_id: int
    path: str
    prior_rows: int

    def learn_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Train on a batch and write its versions atomically, so a failure commits all or none."""
        if is_write_complete(self.spark, self._folder(batch_id)):
            return
        last_version = self._last_version(before=batch_id)
        parent_id, prior_loss = self._parent(last_version)
        model_id = max(
            self.first_free_id, last_version.model_id + 1 if last_version else 0
        )
        versions = []
        # Caching preserves even empty shuffle partitions, and each would cost a task on every pass.
        n_partitions = max(batch_df.rdd.getNumPartitions(), 1)
        with cached(
            batch_df.dropDuplicates(["delivery_id"]).coalesce(n_partitions)
        ) as deduped_df:
            for (month,) in sorted(
                deduped_df.select("month_start").distinct().collect()
            ):
                with cached(
                    self._first_arrivals(deduped_df, month, batch_id)
                ) as training_df:
                    optimizer = NewtonOptimizer(
                        self.start.reg_param, prior_loss.point, TOLERANCE
                    )
                    run_optimizers(
                        training_df,
                        get_model_scaler(self.start),
                        [optimizer],
                        earlier_rows=prior_loss,
                    )
                if optimizer.best is not None:
                    versions.append(
                        self._version(optimizer, prior_loss, model_id, parent_id, month)
                    )
                    parent_id, prior_loss, model_id = (
                        model_id,
                        optimizer.best,
                        model_id + 1,
                    )
        versions_df = create_literal_df(self.spark, versions, MODEL_VERSION_SCHEMA)
        write_parquet(versions_df.coalesce(1), self._folder(batch_id))

    def versions(self) -> DataFrame:
        return self._read(*list_subfolder_numbers(self.spark, f"{self.path}/versions"))

    def _version(
        self,
        optimizer: NewtonOptimizer,
        prior_loss: LocalLoss,
        model_id: int,
        parent_id: int,
        month: date,
    ) -> tuple:
        """Build a `MODEL_VERSION_SCHEMA` row from a finished optimizer that started at `prior_loss`."""
        best_loss = optimizer.best
        n_rows = round(best_loss.n_rows - prior_loss.n_rows)
        mean_losses = (
            (loss.value - prior_loss.at(loss.point).value) / n_rows
            for loss in (optimizer.first, best_loss)
        )
        model = build_model_from_loss(
            best_loss, get_model_scaler(self.start), self.start.reg_param
        )
        loss_state = {
            "origin": self.start.identity,
            "value": best_loss.value,
            "gradient": best_loss.gradient,
        }
        return (
            *model_to_row(model, model_id),
            parent_id,
            month,
            n_rows,
            *mean_losses,
            loss_state,
        )

    def _first_arrivals(
        self, batch_df: DataFrame, month: date, batch_id: int
    ) -> DataFrame:
        """Return the batch's deliveries for one month, deduplicated against earlier batches.

        Duplicates share the same arrival time, so only that month's ids need to be checked.
        """
        arrivals_path = f"{self.path}/arrivals/{month}"
        month_df = batch_df.filter(col("month_start") == month)
        ids_df = materialize_parquet(
            month_df.select("delivery_id"),
            numbered_subfolder_path(arrivals_path, batch_id),
        )
        prior_batch_ids = [
            i for i in list_subfolder_numbers(self.spark, arrivals_path) if i < batch_id
        ]
        if not prior_batch_ids:
            return month_df
        seen_df = self.spark.read.schema(ids_df.schema).parquet(
            *(numbered_subfolder_path(arrivals_path, i) for i in prior_batch_ids)
        )
        return month_df.join(
            lookup_join(seen_df, ids_df, "delivery_id", "semi"), "delivery_id", "anti"
        )

    def _last_version(self, before: int) -> Row | None:
        latest_per_batch = (
            self._read(i).orderBy(desc("model_id")).first() for i in range(before)[::-1]
        )
        return next(filter(None, latest_per_batch), None)

    def _parent(self, last: Row | None) -> tuple[int, LocalLoss]:
        """Return the id and loss approximation of the last version, or of the base model if it is new."""
        if last and self.start.identity in (
            last.memory.origin,
            model_from_row(last).identity,
        ):
            parent = model_from_row(last)
            loss_value = last.memory.value
            gradient = last.memory.gradient
            n_rows = parent.n_fitted
        else:
            # At an L1 optimum the gradient of the loss cancels that of the penalty.
            parent = self.start
            loss_value = 0.0
            n_rows = self.start.n_fitted or self.prior_rows
            gradient = -n_rows * parent.reg_param * np.sign([0, *parent.weights])
        params = get_model_params(parent)
        curvature = parent.curvature or _PRIOR_CURVATURE * np.eye(len(params))
        hessian = n_rows * np.reshape(curvature, (len(params), len(params)))
        return parent.model_id, LocalLoss(
            params, n_rows, loss_value, np.array(gradient), hessian
        )

    def _folder(self, batch_id: int) -> str:
        return numbered_subfolder_path(f"{self.path}/versions", batch_id)

    def _read(self, *batch_ids: int) -> DataFrame:
        return self.spark.read.schema(MODEL_VERSION_SCHEMA).parquet(
            *map(self._folder, batch_ids)
        )
