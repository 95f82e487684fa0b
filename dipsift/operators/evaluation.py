"""Evaluate how well classifiers, flags and individual measures identify false positives.

Every function takes rows with a class and the classifiers' feature columns. Rows are aggregated
first, so window functions run over just one row per threshold, model or term.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    element_at,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    rint,
    row_number,
    signum,
    when,
)

from dipsift.classifier import INTERCEPT, Classifier
from dipsift.functions.labels import label, probability
from dipsift.functions.sql import array_of, double_literal, quoted, zero_filled
from dipsift.literal import create_literal_df
from dipsift.operators.columns import melt, complete_column_summary
from dipsift.operators.roc import approx_areas, exact_areas
from dipsift.operators.scoring import (
    effect_of,
    prepare_scoring_inputs,
    margin_of,
    score_with_models,
)

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_LABEL_COUNTS = ["n_positive", "n_negative"]
_RATES = ["try_divide(tp, tp + fn) AS tpr", "try_divide(fp, fp + tn) AS fpr"]
_ACCURACY = "try_divide(tn + tp, tn + fp + fn + tp) AS accuracy"


def confusion_counts() -> list[Column]:
    """Return aggregates over `label` and `prediction` that count the four `CONFUSION_CELLS`."""
    return [
        expr(f"count_if(label = {actual} AND prediction = {predicted}) AS {name}")
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_matrices(df: DataFrame, models: Sequence[Classifier]) -> DataFrame:
    """Count rows by model, label and prediction, and add each model's accuracy."""
    counts_df = (
        _score_labelled(df, models)
        .groupBy("model_id", "label", "prediction")
        .agg(count("*").alias("n_rows"))
    )
    model_window = Window.partitionBy("model_id")
    n_correct = expr("sum(if(label = prediction, n_rows, 0))").over(model_window)
    return counts_df.withColumn(
        "accuracy", n_correct / F.sum("n_rows").over(model_window)
    )


def prediction_summaries(df: DataFrame, models: Sequence[Classifier]) -> DataFrame:
    """Return each model's row count, positive prediction count and mean probability."""
    return (
        score_with_models(df, models, keep=())
        .groupBy("model_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("prediction") == 1).alias("n_predicted_positive"),
            avg("probability").alias("mean_probability"),
        )
    )


def accuracy_by_group(df: DataFrame, group_col: str, model: Classifier) -> DataFrame:
    """Compute the model's accuracy for each group."""
    return (
        _score_labelled(df, [model], group_col)
        .groupBy(group_col)
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(label = prediction) AS n_correct"),
        )
        .withColumn("accuracy", expr("n_correct / n_rows"))
    )


def threshold_sweep(df: DataFrame, model: Classifier) -> DataFrame:
    """Compute confusion counts and rates at probability thresholds of 1%, 2%, ... 99%.

    Each row is counted once, in the bucket of the highest threshold it strictly exceeds.
    Cumulative sums over those 100 buckets give every confusion matrix.
    """
    nearest = rint(col("probability") * 100)
    highest_exceeded = when(col("probability") > nearest / 100, nearest).otherwise(
        nearest - 1
    )
    counts_df = (
        _score_labelled(df, [model])
        .groupBy(greatest(highest_exceeded, lit(0)).cast("int").alias("threshold_pct"))
        .agg(
            expr("count_if(label = 1) AS positives"),
            expr("count_if(label = 0) AS negatives"),
        )
    )
    thresholds_df = create_literal_df(
        df.sparkSession, zip(range(100)), "threshold_pct int"
    )
    threshold_window = Window.orderBy("threshold_pct")
    below_window = threshold_window.rowsBetween(Window.unboundedPreceding, -1)
    above_window = threshold_window.rowsBetween(0, Window.unboundedFollowing)
    return (
        thresholds_df.join(counts_df, "threshold_pct", "left")
        .fillna(0)
        .select(
            "threshold_pct",
            F.sum("negatives").over(below_window).alias("tn"),
            F.sum("negatives").over(above_window).alias("fp"),
            F.sum("positives").over(below_window).alias("fn"),
            F.sum("positives").over(above_window).alias("tp"),
        )
        .filter("threshold_pct > 0")
        .selectExpr("*", *_RATES, _ACCURACY)
    )


def calibration(df: DataFrame, model: Classifier, n_bins: int = 10) -> DataFrame:
    """Return predicted and observed positive rates per non-empty, equal-width probability bin."""
    bin_index = least(floor(col("probability") * n_bins), lit(n_bins - 1)).cast("int")
    return (
        _score_labelled(df, [model])
        .groupBy(bin_index.alias("band_no"))
        .agg(
            count("*").alias("n_rows"),
            avg("probability").alias("mean_probability"),
            avg("label").alias("positive_share"),
        )
    )


def flag_leakage(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Compute confusion matrices using each 0/1 flag, and their OR ('any'), as the prediction."""
    conditions = [f"{quoted(flag)} <=> 1" for flag in flags]
    predictions = [
        f"int({condition})" for condition in [*conditions, " OR ".join(conditions)]
    ]
    counts_df = (
        melt(df.withColumn("label", label()), predictions, "int", keep=["label"])
        .withColumnRenamed("value", "prediction")
        .groupBy("column_no")
        .agg(*confusion_counts())
    )
    summary_df = complete_column_summary(
        counts_df, [*flags, "any"], "flag_name", counts=list(CONFUSION_CELLS)
    )
    return summary_df.selectExpr("flag_name", *CONFUSION_CELLS, _ACCURACY)


def compute_feature_aucs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC of each zero-filled feature used as a score."""
    melted_df = melt(
        df.withColumn("label", label()), map(zero_filled, features), keep=["label"]
    )
    auc_df = exact_areas(
        melted_df.selectExpr("column_no AS curve", "value AS score", "label")
    )
    summary_df = auc_df.withColumnRenamed("curve", "column_no")
    return complete_column_summary(summary_df, features, "feature", _LABEL_COUNTS).drop(
        "column_no"
    )


def compute_model_aucs(
    df: DataFrame, models: Sequence[Classifier], max_error: float = 0.0
) -> DataFrame:
    """Compute each model's exact ROC AUC, or a cheaper estimate within a positive `max_error`."""
    scored_df = _score_labelled(df, models)
    roc_input_df = scored_df.selectExpr("model_id AS curve", "margin AS score", "label")
    auc_df = (
        approx_areas(roc_input_df, max_error)
        if max_error
        else exact_areas(roc_input_df)
    )
    ids_df = create_literal_df(
        df.sparkSession, ([model.model_id] for model in models), "curve bigint"
    )
    summary_df = ids_df.join(auc_df, "curve", "left").withColumnRenamed(
        "curve", "model_id"
    )
    return summary_df.fillna(0, _LABEL_COUNTS)


def rank_models(df: DataFrame, models: Sequence[Classifier]) -> DataFrame:
    """Compute exact ROC AUCs and mark the best model as `chosen`, breaking ties by lowest id."""
    exponents = map_from_arrays(
        lit([model.model_id for model in models]),
        lit([model.penalty_exponent for model in models]).cast("array<double>"),
    )
    rank_window = Window.orderBy(desc_nulls_last("auc"), "model_id")
    return compute_model_aucs(df, models).select(
        "model_id",
        element_at(exponents, col("model_id")).alias("penalty_exponent"),
        "auc",
        (row_number().over(rank_window) == 1).alias("chosen"),
    )


def rank_feature_effects(df: DataFrame, model: Classifier) -> DataFrame:
    """Rank the model's terms by their mean absolute contribution to the margin."""
    effects_df = (
        melt(prepare_scoring_inputs(df, [model], keep=()), map(effect_of, model.terms))
        .groupBy("column_no")
        .agg(avg(F.abs("value")).alias("mean_abs_effect"))
    )
    rank_window = Window.orderBy(desc("mean_abs_effect"), "feature")
    return complete_column_summary(effects_df, model.features, "feature").select(
        "feature",
        lit(model.model_id).cast("bigint").alias("model_id"),
        lit(model.intercept).alias("intercept"),
        lit(model.reg_param).alias("reg_param"),
        array_of(map(double_literal, model.weights))[col("column_no")].alias("weight"),
        "mean_abs_effect",
        row_number().over(rank_window).alias("place"),
    )


def optimality_gaps(df: DataFrame, model: Classifier) -> DataFrame:
    """Compute the mean log-loss gradient and KKT `violation` for each term and the intercept.

    At the L1 optimum the penalty cancels the gradient of each nonzero weight and bounds that of
    each zero weight, so every violation is 0. Large violations mean the model needs retraining.
    """
    inputs_df = prepare_scoring_inputs(
        df.withColumn("label", label()), [model], keep=["label"]
    )
    residual = probability(expr(margin_of(model))) - col("label")
    scaled_exprs = [
        "1D",
        *(effect_of(term._replace(weight=1.0)) for term in model.terms),
    ]
    gradients_df = (
        melt(
            inputs_df.withColumn("residual", residual), scaled_exprs, keep=["residual"]
        )
        .groupBy("column_no")
        .agg(expr("avg(residual * value) AS gradient"))
    )
    gradient = col("gradient")
    weight = array_of(map(double_literal, [0.0, *model.weights]))[col("column_no")]
    penalty = when(col("column_no") == 0, 0.0).otherwise(model.reg_param)
    excess = F.abs(gradient) - least(F.abs(gradient), penalty)
    violation = when(weight == 0, excess).otherwise(
        F.abs(gradient + penalty * signum(weight))
    )
    summary_df = complete_column_summary(
        gradients_df, [INTERCEPT, *model.features], "feature"
    )
    return summary_df.select("feature", "gradient", violation.alias("violation"))


def _score_labelled(
    df: DataFrame, models: Sequence[Classifier], *keep: str
) -> DataFrame:
    return score_with_models(
        df.withColumn("label", label()), models, keep=["label", *keep]
    )
