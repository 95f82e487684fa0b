"""Tests for the cleaning operators and the cleaning job."""

import math

import pytest

from dipsift.literal import create_literal_df
from dipsift.operators.cleaning import (
    find_constant_columns,
    drop_constant_columns,
    exclude_class,
)
from dipsift.plans.cleaning import clean, run_cleaning
from dipsift.plans.inspection import inspect_catalog
from tests.support import assert_rows_equal

# Synthetic CSV download that deliberately includes truncated records and missing keys.
DOWNLOAD_CSV = """\
# a remark
index,rowid,koi_disposition,koi_comment,koi_eccen_err1,\
koi_ror,koi_ror_err1,koi_ror_err2,koi_eccen,odd.name,same

0,1,CONFIRMED,"a, b",,0.5,0.25,-0.25,0,x
1,2,CANDIDATE,,0.1,9,9,-9,9,y,other
2,3,,,,NaN,1,-1,,"say ""hi""\"
3,,FALSE POSITIVE,,,2,,-0.5,0,z,,surplus
4,,CONFIRMED,,,4
"""

COLUMNS = (
    "rowid int, koi_disposition string, koi_ror int, koi_ror_err1 int, koi_ror_err2 int"
)


@pytest.fixture
def download(tmp_path):
    path = tmp_path / "in" / "download.csv"
    path.parent.mkdir()
    path.write_text(DOWNLOAD_CSV)
    return str(path)


def test_exclude_class_drops_only_exact_matches(spark):
    classes = [("CANDIDATE",), (None,), ("",), ("candidate",), ("CANDIDATE ",)]
    assert_rows_equal(
        exclude_class(create_literal_df(spark, classes, "koi_disposition string")),
        classes[1:],
    )


def test_constant_columns_have_exactly_one_distinct_value(spark):
    df = spark.range(1000, numPartitions=4).selectExpr(
        "id",
        "int(NULL) AS all_null",
        "double('NaN') AS all_nan",
        "if(id % 2 = 0, 0D, -0D) AS zeros",
        "true AS `always.true`",
        "if(id = 999, NULL, 1) AS late_null",
        "if(id = 999, 'b', 'a') AS late_value",
        "if(id = 999, double('NaN'), NULL) AS late_nan",
    )
    assert find_constant_columns(df) == ["all_null", "all_nan", "zeros", "always.true"]
    assert find_constant_columns(df.filter("id < 0")) == []
    pruned = drop_constant_columns(df, protect=["zeros"])
    assert pruned.columns == ["id", "zeros", "late_null", "late_value", "late_nan"]


def test_job_writes_cleaned_download_to_single_file(spark, download, tmp_path):
    result = run_cleaning(spark, download, str(tmp_path / "out"), single_file=True)
    assert_rows_equal(
        result.cleaned,
        [
            (1, 0.5, 0.25, -0.25, 0, "x", "CONFIRMED", 0.75, 0.25),
            (3, 0.0, 1.0, -1.0, 0, 'say "hi"', None, 1.0, -1.0),
            (0, 2.0, 0.0, -0.5, 0, "z", "FALSE POSITIVE", 2.0, 1.5),
            (0, 2.0, 0.0, -0.5, 0, "z", "CONFIRMED", 2.0, 1.5),
            (0, 4.0, 0.0, 0.0, 0, None, "FALSE POSITIVE", 4.0, 4.0),
            (0, 4.0, 0.0, 0.0, 0, None, "CONFIRMED", 4.0, 4.0),
        ],
    )
    (output_file,) = (tmp_path / "out").glob("*.csv")
    assert output_file.read_text().splitlines()[0] == (
        "rowid,koi_ror,koi_ror_err1,koi_ror_err2,koi_eccen,odd.name,"
        "koi_disposition,koi_ror_max,koi_ror_min"
    )

    inspection = result.inspection
    assert (inspection.n_rows, len(inspection.schema), len(inspection.first_rows)) == (
        5,
        11,
        5,
    )
    assert inspection.commonest_classes[0] == ("CONFIRMED", 2)
    expected_counts = [
        ("CONFIRMED", 2),
        ("CANDIDATE", 1),
        ("FALSE POSITIVE", 1),
        (None, 1),
    ]
    assert_rows_equal(spark.read.parquet(inspection.class_counts_path), expected_counts)
    assert inspection.cardinalities == {"koi_eccen_err1": 1}
    assert sorted(inspection.statistics) == [
        ("koi_disposition", 3, None, None, None, None, "CONFIRMED", "FALSE POSITIVE"),
        ("koi_eccen", 2, 0.0, 0.0, 0.0, 0.0, None, None),
    ]
    assert "Dropped columns: index, koi_comment, koi_eccen_err1, same" in str(result)


@pytest.mark.parametrize("output_format", ["csv", "parquet"])
def test_rerun_overwrites_partial_output(spark, download, tmp_path, output_format):
    partial_file = tmp_path / "out" / f"part-0.{output_format}"
    partial_file.parent.mkdir()
    partial_file.write_text("half a\nfile")
    output_dir = str(partial_file.parent)
    result = run_cleaning(
        spark, download, output_dir, output_format=output_format, rejoin=False
    )
    assert result.cleaned.count() == 4
    assert not partial_file.exists()


def test_job_rejects_output_path_overlapping_input(spark, download, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        run_cleaning(spark, download, str(tmp_path / "in"))
    assert (tmp_path / "in" / "download.csv").read_text() == DOWNLOAD_CSV


def test_rejects_missing_or_constant_required_columns(spark):
    df = create_literal_df(spark, [(1, "A", 1, 5, 1), (2, "B", 2, 5, 2)], COLUMNS)
    with pytest.raises(ValueError, match="absent: rowid"):
        clean(df.drop("rowid"))
    with pytest.raises(ValueError, match="constant: koi_ror_err1"):
        clean(df)


def test_string_ratio_column_yields_bounds_only_for_numeric_values(spark):
    rows = [(1, "A", " 1.5", 1.0, -1), (2, "B", "n/a", math.nan, -2)]
    schema = COLUMNS.replace("ror int", "ror string").replace("err1 int", "err1 double")
    bounds = clean(create_literal_df(spark, rows, schema)).select(
        "koi_ror_max", "koi_ror_min"
    )
    assert_rows_equal(bounds, [(2.5, 0.5), (None, None)])


def test_single_file_output_requires_csv(spark, download, tmp_path):
    with pytest.raises(ValueError, match="only CSV"):
        run_cleaning(
            spark,
            download,
            f"{tmp_path}/out",
            output_format="parquet",
            single_file=True,
        )


def test_inspection_counts_all_classes_and_skips_missing_columns(spark, tmp_path):
    catalog = spark.range(1000).selectExpr("string(id % 500) AS koi_disposition")
    inspection = inspect_catalog(catalog, str(tmp_path))
    assert_rows_equal(
        inspection.class_counts, [(str(label), 2) for label in range(500)]
    )
    assert f"all 500 are in {tmp_path}" in str(inspection)
    assert inspection.cardinalities == {}
    assert [row.column_name for row in inspection.statistics] == ["koi_disposition"]
    assert "1000 rows, 1 columns" in str(inspection)
