"""Applying classifiers to rows.

A classifier becomes an arithmetic expression over the columns that it weighs. Scoring therefore
needs no join, no shuffle and no Python, reads only those columns and works on streams too.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, sort_array

from dipsift.catalog import KEY_COLUMN, RADIUS_RATIO_COLUMN, get_bound_columns
from dipsift.classifier import Classifier, Term
from dipsift.functions.labels import prediction, probability
from dipsift.functions.sql import (
    array_of,
    double_literal,
    quoted,
    sum_of,
    text_literal,
    zero_filled,
)
from dipsift.operators.columns import melt

# Bounds the generated code of one pass over the rows. More models take more passes.
MODELS_PER_PASS = 100


def prepare_scoring_inputs(
    frame: DataFrame, models: Sequence[Classifier], keep: Sequence[str]
) -> DataFrame:
    """The `keep` columns and the models' features, with null and NaN as 0.

    Rows that were not cleaned lack the bounds of the radius ratio, so those are derived here.
    """
    bounds = get_bound_columns(RADIUS_RATIO_COLUMN).items()
    derived = {bound: parts for bound, parts in bounds if bound not in frame.columns}

    def filled(name: str) -> str:
        return sum_of([zero_filled(part) for part in derived.get(name, [name])])

    names = sorted({name for model in models for name in model.features})
    return frame.selectExpr(
        *keep, *(f"{filled(name)} AS {quoted(name)}" for name in names)
    )


def effect_of(term: Term) -> str:
    """A term's part of the margin, as SQL over `filled_inputs`."""
    centre = double_literal(term.centre)
    slope = double_literal(term.slope)
    return f"({quoted(term.feature)} - {centre}) * {slope}" if term.slope else "0D"


def margin_of(model: Classifier) -> str:
    """The log-odds of label 1, as SQL over `filled_inputs`.

    Terms are summed by feature name, so the order in which they were saved changes no rounding.
    """
    effects = [effect_of(term) for term in sorted(model.terms) if term.slope]
    return sum_of([double_literal(model.intercept), *effects])


def score(
    frame: DataFrame, model: Classifier, keep: Sequence[str] = (KEY_COLUMN,)
) -> DataFrame:
    """Every row's `keep` columns, the `model_id`, and its `margin`, `probability`, `prediction`."""
    margins = prepare_scoring_inputs(frame, [model], keep).selectExpr(
        *keep, f"{model.model_id}L AS model_id", f"{margin_of(model)} AS margin"
    )
    return _with_predictions(margins)


def score_with_models(
    frame: DataFrame, models: Sequence[Classifier], keep: Sequence[str] = (KEY_COLUMN,)
) -> DataFrame:
    """The `score` rows of any number of models, which share their passes over the rows."""
    if len(models) > MODELS_PER_PASS:
        groups = batched(models, MODELS_PER_PASS)
        return reduce(
            DataFrame.union, (score_with_models(frame, group, keep) for group in groups)
        )
    if len(models) == 1:
        return score(frame, models[0], keep)
    margins = melt(
        prepare_scoring_inputs(frame, models, keep), map(margin_of, models), keep=keep
    )
    model_id = array_of((f"{model.model_id}L" for model in models), "bigint")[
        col("column_no")
    ]
    return _with_predictions(
        margins.select(*keep, model_id.alias("model_id"), col("value").alias("margin"))
    )


def score_examples(
    examples: DataFrame, models: Sequence[Classifier], keep: Sequence[str] = ("label",)
) -> DataFrame:
    """Like `score_each`, for models that were fitted to such examples with one scaler.

    `model_no` is a model's place in the list. The features are centred once for all models.
    """
    centred = (
        f"features[{place}] - {double_literal(term.centre)} AS centred_{place}"
        for place, term in enumerate(models[0].terms)
    )

    def margin(model: Classifier) -> str:
        slopes = (
            (place, term.slope) for place, term in enumerate(model.terms) if term.slope
        )
        effects = [
            f"centred_{place} * {double_literal(slope)}" for place, slope in slopes
        ]
        return sum_of([double_literal(model.intercept), *effects])

    margins = melt(examples.selectExpr(*keep, *centred), map(margin, models), keep=keep)
    return _with_predictions(margins.toDF(*keep, "model_no", "margin"))


def explain(frame: DataFrame, model: Classifier, top: int = 3) -> DataFrame:
    """Every row's key and margin, with the `top_features` that move it most and their effects.

    Equal sizes go by name. A feature without effect is left out, so the lists may be short.
    """
    effects = array_of(
        (
            f"struct(-abs({effect_of(term)}), {text_literal(term.feature)}, {effect_of(term)})"
            for term in model.terms
            if term.slope
        ),
        "struct<rank double, feature string, effect double>",
    )
    strongest = F.filter(
        F.slice(sort_array(effects), 1, top), lambda term: term["effect"] != 0
    )
    ranked = prepare_scoring_inputs(frame, [model], [KEY_COLUMN]).select(
        KEY_COLUMN, expr(margin_of(model)).alias("margin"), strongest.alias("top")
    )
    return ranked.selectExpr(
        KEY_COLUMN, "margin", "top.feature top_features", "top.effect top_effects"
    )


def rank_planet_candidates(
    frame: DataFrame, model: Classifier, top: int = 100
) -> DataFrame:
    """The `top` objects with the lowest margin, each counted once at its lowest."""
    lowest = (
        score(frame, model).groupBy(KEY_COLUMN).agg(F.min("margin").alias("margin"))
    )
    return (
        lowest.orderBy("margin", KEY_COLUMN)
        .limit(top)
        .select(
            row_number().over(Window.orderBy("margin", KEY_COLUMN)).alias("place"),
            KEY_COLUMN,
            "margin",
            probability(-col("margin")).alias("planet_probability"),
        )
    )


def _with_predictions(margins: DataFrame) -> DataFrame:
    """Add the `probability` and the `prediction` that follow from `margin`."""
    margin = col("margin")
    return margins.withColumns(
        {"probability": probability(margin), "prediction": prediction(margin)}
    )
