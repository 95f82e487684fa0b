"""Training job: tune, evaluate and save a classifier from a cleaned table."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from dipsift.catalog import CLASS_COLUMN, KEY_COLUMN
from dipsift.classifier import INTERCEPT, Classifier
from dipsift.literal import create_single_row_df
from dipsift.operators.evaluation import CONFUSION_CELLS, confusion_counts
from dipsift.operators.features import assemble_features, feature_columns
from dipsift.operators.logistic import validate_penalties
from dipsift.operators.scaling import fit_scaler
from dipsift.operators.scoring import score_examples
from dipsift.operators.splits import (
    TEST,
    TRAIN,
    hash_split,
    random_split,
    filter_by_split,
    collapse_to_train_test,
)
from dipsift.operators.tuning import refit_best, search_penalties
from dipsift.session import cached
from dipsift.sources.folders import require_disjoint_paths
from dipsift.sources.grids import read_grid
from dipsift.sources.models import get_current_version_path, load_model, save_model
from dipsift.sources.tables import read_table, require_format, materialize_parquet

# Relative to the working directory of Spark's default file system.
DEFAULT_MODEL_PATH = "classifier"


@dataclass(frozen=True)
class TrainingReport:
    """The grid search results, the reloaded classifier and the test set confusion matrix.

    Any Spark application can load `model_folder` as a logistic regression model.
    """

    n_rows: int
    n_positive: int
    grid: tuple[float, ...]
    grid_notice: str
    validation_areas: list[float | None]
    model: Classifier
    model_folder: str = field(compare=False)
    tn: int
    fp: int
    fn: int
    tp: int

    @property
    def accuracy(self) -> float | None:
        """The fraction of test rows predicted correctly, or None if the test set is empty."""
        n_test = self.tn + self.fp + self.fn + self.tp
        return (self.tn + self.tp) / n_test if n_test else None

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the report as a single-row DataFrame."""
        values = {
            "n_rows bigint": self.n_rows,
            "n_positive bigint": self.n_positive,
            "feature_names array<string>": self.model.features,
            "grid array<double>": self.grid,
            "reg_param double": self.model.reg_param,
            "intercept double": self.model.intercept,
            "coefficients array<double>": self.model.weights,
            **{f"{cell} bigint": getattr(self, cell) for cell in CONFUSION_CELLS},
            "accuracy double": self.accuracy,
        }
        return create_single_row_df(spark, values)

    def __str__(self) -> str:
        model = self.model
        exponent_suffix = (
            "" if model.penalty_exponent is None else f" = 10^{model.penalty_exponent}"
        )
        coefficients = [
            (INTERCEPT, model.intercept),
            *zip(model.features, model.weights),
        ]
        accuracy = "no test rows" if self.accuracy is None else f"{self.accuracy:.2%}"
        return "\n".join(
            [
                f"{self.n_rows} rows, {self.n_positive} of them false positives",
                f"Validation ROC area by penalty ({self.grid_notice}):",
                *(
                    f"  {penalty:<10.3g} {auc}"
                    for penalty, auc in zip(self.grid, self.validation_areas)
                ),
                f"Chosen penalty: {model.reg_param:.3g}{exponent_suffix}",
                "Coefficients of the standardized features:",
                *(f"  {name:<20} {weight: .6f}" for name, weight in coefficients),
                f"Test rows: tn={self.tn} fp={self.fp} fn={self.fn} tp={self.tp}",
                f"Accuracy: {accuracy}",
                f"Saved as {self.model_folder}",
            ]
        )


def run_training(
    spark: SparkSession,
    input_format: str,
    input_path: str,
    grid_file: str | None = None,
    *,
    model_path: str = DEFAULT_MODEL_PATH,
    scores_path: str | None = None,
    multiline: bool = False,
    strict_holdout: bool = False,
    solver: str = "newton",
    ignore: Sequence[str] = (),
) -> TrainingReport:
    """Tune, refit, save, reload and evaluate a classifier, replacing any previously saved one.

    All columns except the key, class, lineage and `ignore` columns are features. String, null and
    NaN features are rejected, as are negative penalties. A model is fitted on 70% of the training
    rows for each penalty in the grid, and the one with the best ROC AUC on the other 30% is
    refitted on the full training set. If `scores_path` is set, each row's split, probability and
    prediction are written there.

    By default, rows are split randomly and the scaler is fitted on all of them. With
    `strict_holdout`, rows are split by key hash and the scaler is fitted on the training rows only,
    so no test data leaks into the model.
    """
    require_format(input_format)
    for source_path in filter(None, (input_path, grid_file)):
        require_disjoint_paths(
            spark, source_path, *filter(None, (model_path, scores_path))
        )
    grid, grid_notice = read_grid(spark, grid_file)
    validate_penalties(grid)

    input_df = read_table(
        spark, input_format, input_path, multiline=multiline, trusted=True
    )
    feature_names = feature_columns(input_df, ignore)
    if CLASS_COLUMN not in input_df.columns or not feature_names:
        raise ValueError(
            f"training needs the column {CLASS_COLUMN} and at least one feature"
        )
    key_columns = [KEY_COLUMN] if KEY_COLUMN in input_df.columns else []
    split_fn = hash_split if strict_holdout else random_split

    # Caching also pins the partitioning, so every pass sees the same random split.
    with cached(
        split_fn(assemble_features(input_df, feature_names, key_columns, fill=False))
    ) as examples:
        # Fit on all rows first, even with strict_holdout, to check every row for missing values.
        scaler = fit_scaler(examples, feature_names)
        if strict_holdout:
            scaler = fit_scaler(filter_by_split(examples, TRAIN), feature_names)
        search_result = search_penalties(examples, scaler, grid, solver)
        refit = refit_best(examples, scaler, search_result, solver)
        if not refit.n_rows:
            raise ValueError(
                f"{input_path} has no training rows; no classifier was saved"
            )

        save_model(spark, refit.model, model_path)
        model = load_model(spark, model_path)

        scores = score_examples(
            collapse_to_train_test(examples), [model], [*key_columns, "label", "side"]
        )
        if scores_path:
            scores = materialize_parquet(scores.drop("model_no"), scores_path)
        counts = _count_outcomes(scores)
    return TrainingReport(
        grid=grid,
        grid_notice=grid_notice,
        validation_areas=search_result.areas,
        model=model,
        model_folder=get_current_version_path(spark, model_path),
        **counts,
    )


def _count_outcomes(scores: DataFrame) -> dict[str, int]:
    """Return the overall row and positive counts, plus the test set confusion matrix."""
    masked_scores = scores.withColumn(
        "prediction", when(col("side") == TEST, col("prediction"))
    )
    count_exprs = [
        expr("count(*) AS n_rows"),
        expr("count_if(label = 1) AS n_positive"),
    ]
    return masked_scores.agg(*count_exprs, *confusion_counts()).first().asDict()
