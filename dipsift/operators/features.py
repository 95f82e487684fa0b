"""Build training examples: rows with a 0/1 `label` and a `features` array of doubles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, col
from pyspark.sql.types import BooleanType, NumericType

from dipsift.catalog import CLASS_COLUMN, KEY_COLUMN, LINEAGE_COLUMNS
from dipsift.functions.labels import label
from dipsift.functions.sql import array_of, as_double, quoted, text_literal, zero_filled
from dipsift.functions.vectors import dense_vector
from dipsift.operators.cleaning import find_constant_columns

_FEATURE_TYPES = (NumericType, BooleanType)


def feature_columns(df: DataFrame, ignore: Sequence[str] = ()) -> list[str]:
    """Return all columns except the key, class, lineage and `ignore` columns, in schema order."""
    return [
        name
        for name in df.columns
        if name not in (KEY_COLUMN, CLASS_COLUMN, *LINEAGE_COLUMNS, *ignore)
    ]


def assemble_features(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (KEY_COLUMN,),
    *,
    fill: bool = True,
) -> DataFrame:
    """Build one example per row, with the `keep` columns. Features must be numeric or boolean.

    With `fill`, null and NaN become 0. Otherwise they are preserved, and fitting a scaler on them
    fails.
    """
    valid_cols = {
        field.name for field in df.schema if isinstance(field.dataType, _FEATURE_TYPES)
    }
    invalid_cols = [name for name in columns if name not in valid_cols]
    if invalid_cols:
        raise ValueError(
            f"features must be numeric columns; these are not: {', '.join(invalid_cols)}"
        )
    features = array_of(map(zero_filled if fill else as_double, columns))
    return df.select(*keep, label(), features.alias("features"))


def densify(sparse_df: DataFrame, length: int) -> DataFrame:
    """Add a dense `features` array built from sparse `positions` and `entries`."""
    features = dense_vector(col("positions"), col("entries"), length)
    return sparse_df.withColumn("features", features)


def with_missing_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `missing_features`, listing which of the given columns are null or NaN in each row.

    Columns that are missing in every row are uninformative and are excluded.
    """
    is_missing = {name: f"nanvl({as_double(name)}, NULL) IS NULL" for name in columns}
    flags_df = df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in is_missing.items())
    )
    constant_flags = find_constant_columns(flags_df)
    missing_names = (
        f"if({expr}, {text_literal(name)}, '')"
        for name, expr in is_missing.items()
        if name not in constant_flags
    )
    return df.withColumn(
        "missing_features", array_remove(array_of(missing_names, "string"), "")
    )
