"""Helpers for building Spark SQL expression strings.

Expressions over dozens of columns are built as strings and parsed once, because the Column API
costs one JVM call per expression node.
"""

import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name."""
    return col(quoted(name))


def double_literal(value: float) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def text_literal(text: str) -> str:
    """Escape a string as a SQL literal, also preventing Spark's `${...}` variable substitution."""
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", text) + "'"


def as_double(name: str) -> str:
    """Cast a numeric column to double, preserving null and NaN."""
    return f"double({quoted(name)})"


def zero_filled(name: str) -> str:
    """Cast a numeric column to double, replacing null and NaN with 0."""
    return f"coalesce(nanvl({as_double(name)}, 0D), 0D)"


def array_of(exprs: Iterable[str], element_type: str = "double") -> Column:
    """Build an array column from SQL expressions, keeping the element type even when empty."""
    return expr(f"CAST(array({', '.join(exprs)}) AS array<{element_type}>)")


def sum_of(exprs: Sequence[str]) -> str:
    """Sum one or more expressions as a balanced tree, keeping plans shallow for wide tables."""
    if len(exprs) == 1:
        return exprs[0]
    middle = len(exprs) // 2
    return f"({sum_of(exprs[:middle])} + {sum_of(exprs[middle:])})"
