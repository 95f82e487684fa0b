"""Convert classes to binary labels, and margins to probabilities and predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, exp

from dipsift.catalog import CLASS_COLUMN, FALSE_POSITIVE


def has_class(class_name: str) -> Column:
    """Check if the class equals `class_name`. Null-safe, so negating it keeps null-class rows."""
    return col(CLASS_COLUMN).cast("string").eqNullSafe(class_name)


def label() -> Column:
    """Return 1 for FALSE POSITIVE and 0 for any other value, including null and other spellings."""
    return has_class(FALSE_POSITIVE).cast("double").alias("label")


def probability(margin: Column) -> Column:
    """Return the probability of label 1. Extreme margins saturate to 0 or 1."""
    return 1.0 / (1.0 + exp(-margin))


def prediction(margin: Column) -> Column:
    """Return the predicted label. A margin of exactly 0 predicts 0."""
    return (margin > 0).cast("double")
