"""Parse user-supplied L1 penalty grid files: one line of semicolon-separated numbers."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode, when

from dipsift.functions.parsing import DECIMAL_PATTERN, matches
from dipsift.functions.sql import array_of, double_literal

logger = logging.getLogger(__name__)

# Log-spaced from 10^-6 to 10^0 in half-decade steps.
DEFAULT_PENALTIES = tuple(10.0 ** (step / 2 - 6) for step in range(13))

# User-facing message for each outcome of `validate_grids`.
OUTCOME_MESSAGES = {
    "accepted": "the penalty file was accepted",
    "no_file": "no penalty file was given; using the defaults",
    "line_count": "the penalty file is not exactly one line; using the defaults",
    "no_values": "the penalty file holds only semicolons; using the defaults",
    "bad_number": "a field of the penalty file is not a decimal number; using the defaults",
}

_PADDED_NUMBER_PATTERN = rf"[ \t\r]*{DECIMAL_PATTERN}[ \t\r]*"
_LINE_EXPR = r"trim(TRAILING '\n' FROM file_text)"
_FIELDS_EXPR = f"split(trim(TRAILING ';' FROM {_LINE_EXPR}), ';')"
_OUTCOME_EXPR = rf"""CASE
    WHEN file_text IS NULL THEN 'no_file'
    WHEN contains({_LINE_EXPR}, '\n') OR startswith(file_text, '\n') THEN 'line_count'
    WHEN {matches(_LINE_EXPR, ";+")} THEN 'no_values'
    WHEN forall({_FIELDS_EXPR}, field -> {matches("field", _PADDED_NUMBER_PATTERN)}) THEN 'accepted'
    ELSE 'bad_number' END"""


class PenaltyGrid(NamedTuple):
    """Penalties for a grid search, with a user-facing message describing their source."""

    penalties: tuple[float, ...]
    notice: str


def validate_grids(grid_files: DataFrame) -> DataFrame:
    """Replace `file_text` with its `outcome` (a key of `OUTCOME_MESSAGES`) and `penalties`.

    Trailing newlines and semicolons are ignored. Any other format error, such as a second line, an
    empty field or a decimal comma, falls back to the default grid.
    """
    parsed = expr(f"transform({_FIELDS_EXPR}, field -> try_cast(field AS double))")
    default = array_of(map(double_literal, DEFAULT_PENALTIES))
    return (
        grid_files.withColumn("outcome", expr(_OUTCOME_EXPR))
        .withColumn(
            "penalties", when(col("outcome") == "accepted", parsed).otherwise(default)
        )
        .drop("file_text")
    )


def expand_grids(grid_files: DataFrame) -> DataFrame:
    """Explode each `file_text` into one row per penalty from `validate_grids`, in file order.

    Values are penalties, not exponents, so `is_allowed` is false for negative values.
    """
    other_columns = [name for name in grid_files.columns if name != "file_text"]
    is_default = (col("outcome") != "accepted").alias("is_default")
    return (
        validate_grids(grid_files)
        .select(
            *other_columns,
            posexplode("penalties").alias("grid_no", "reg_param"),
            is_default,
        )
        .withColumn("is_allowed", col("reg_param") >= 0)
    )


def read_grid(spark: SparkSession, path: str | None) -> PenaltyGrid:
    """Read a penalty file. Use the defaults if none is given or, with a warning, if it is invalid."""
    if not path:
        return PenaltyGrid(DEFAULT_PENALTIES, OUTCOME_MESSAGES["no_file"])
    text_df = spark.read.text(path, wholetext=True)
    if len(text_df.inputFiles()) > 1:
        raise ValueError(f"{path} holds several files; name one penalty file")
    # An empty file yields no rows, so default to an empty string.
    result = validate_grids(
        text_df.selectExpr("coalesce(max(value), '') AS file_text")
    ).first()
    if result.outcome != "accepted":
        logger.warning("%s: %s", path, OUTCOME_MESSAGES[result.outcome])
    return PenaltyGrid(tuple(result.penalties), OUTCOME_MESSAGES[result.outcome])
