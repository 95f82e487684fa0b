"""Check column expressions against pure Python reference implementations."""

import math
import re
from itertools import product

from pyspark.sql.functions import col

from dipsift.functions.labels import prediction, probability
from dipsift.functions.parsing import (
    compatible_type_mask,
    narrowest_type,
    parse_as,
    parse_finite_double,
)
from dipsift.functions.sql import double_literal, quoted, text_literal
from dipsift.literal import create_literal_df
from tests.made_up import LINE_BREAKS, TEXTS
from tests.support import assert_rows_equal

LONGER_TEXTS = [
    "NaN",
    "nan",
    "-NaN",
    "Infinity",
    "-inf",
    "0x1p3",
    "0X.8P1",
    "1e999",
    "1.5e-3",
]
LONGER_TEXTS += [str(sign * 2**bits - 1) for sign in (1, -1) for bits in (31, 63)]


def reference_parse(text: str) -> tuple:
    """Return text as int, bigint, double and trimmed finite double, plus its narrowest type."""
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    int_value = int(text) if re.fullmatch("[+-]?[0-9]+", text) else math.inf
    values = {
        "int": int_value if -(2**31) <= int_value < 2**31 else None,
        "bigint": int_value if -(2**63) <= int_value < 2**63 else None,
        "double": float(text) if re.fullmatch(f"{decimal_pattern}|NaN", text) else None,
    }
    trimmed_value = (
        float(text) if re.fullmatch(decimal_pattern, text.strip(" ")) else math.inf
    )
    inferred_type = next(
        (name for name, value in values.items() if value is not None), "string"
    )
    return (
        *values.values(),
        trimmed_value if math.isfinite(trimmed_value) else None,
        inferred_type,
    )


def test_numeric_parsing_matches_reference_parser(spark):
    alphabet = "01+-.eEdx, \n\x7f٣"
    short_texts = (
        "".join(chars)
        for length in range(1, 5)
        for chars in product(alphabet, repeat=length)
    )
    texts = [*short_texts, *LONGER_TEXTS]
    parsed_df = create_literal_df(spark, zip(texts), "text string").selectExpr(
        "text",
        *(parse_as("text", type_name) for type_name in ("int", "bigint", "double")),
        parse_finite_double("text"),
        narrowest_type(compatible_type_mask("text")),
    )
    assert_rows_equal(parsed_df, [(text, *reference_parse(text)) for text in texts])


def test_literals_and_identifiers_round_trip_through_sql(spark):
    texts = [*filter(None, TEXTS), *LINE_BREAKS, "it's", "`", "${env:HOME}"]
    numbers = [0.1 + 0.2, -0.0, 5e-324, -1.7976931348623157e308, math.nan, -math.inf]
    literals = [*map(text_literal, texts), *map(double_literal, numbers)]
    row = spark.range(1).selectExpr(*literals).first()
    assert list(map(repr, row)) == list(map(repr, texts + numbers))
    assert spark.range(1).toDF("a.`b` c").selectExpr(quoted("a.`b` c")).columns == [
        "a.`b` c"
    ]


def test_extreme_and_zero_margins(spark):
    margins_df = create_literal_df(
        spark, zip([-1e300, -0.0, 0.0, 1e300]), "margin double"
    )
    scored_df = margins_df.select(probability(col("margin")), prediction(col("margin")))
    assert_rows_equal(scored_df, [(0.0, 0.0), (0.5, 0.0), (0.5, 0.0), (1.0, 1.0)])
