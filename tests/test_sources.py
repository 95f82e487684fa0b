"""Tests for CSV I/O, archived downloads and scratch folders."""

import gzip
import math
from functools import partial
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from dipsift.literal import create_literal_df
from dipsift.sources.archive import extract_file_id, restore_files
from dipsift.sources.csv import (
    infer_types,
    read_checked,
    read_declared,
    read_fields,
    read_inferred,
    read_records,
    read_trusted,
)
from dipsift.sources.folders import (
    require_disjoint_paths,
    scratch_folder,
    new_scratch_path,
)
from dipsift.sources.tables import write_table, write_with_quarantine
from tests.made_up import LINE_BREAKS, TEXTS, csv_line
from tests.support import assert_rows_equal

SCHEMA = "id bigint, size double, note string"

# Synthetic records, most of them intentionally malformed.
MALFORMED_CSV = 'id,size,note\n1,2.5,"a,""b"""\n2,1d,#x\n,NaN,\n4\n5,1,,extra\n\n#6,1,x\n 7,1e2, y \n'


@pytest.fixture
def damaged(tmp_path):
    (tmp_path / "damaged.csv").write_text(MALFORMED_CSV)
    return str(tmp_path / "damaged.csv")


def test_read_declared_keeps_parseable_values(spark, damaged):
    assert_rows_equal(
        read_declared(spark, damaged, StructType.fromDDL(SCHEMA)),
        [
            (1, 2.5, 'a,"b"'),
            (2, None, "#x"),
            (None, math.nan, None),
            (4, None, None),
            (5, 1.0, None),
            (None, 100.0, " y "),
        ],
    )


def test_read_checked_reports_first_defect_per_record(spark, damaged):
    assert_rows_equal(
        read_checked(spark, damaged, StructType.fromDDL(SCHEMA), "id").select(
            "raw_text", "defect"
        ),
        [
            ('1,2.5,"a,""b"""', None),
            ("2,1d,#x", "bad_value"),
            (",NaN,", "no_id"),
            ("4", "field_count"),
            ("5,1,,extra", "field_count"),
            (" 7,1e2, y ", "bad_value"),
        ],
    )


@pytest.mark.parametrize(
    "read",
    [
        read_declared,
        partial(read_checked, key="id"),
        lambda spark, path, schema: read_inferred(spark, path),
    ],
    ids=["declared", "checked", "inferred"],
)
def test_read_fails_on_reordered_columns(spark, damaged, tmp_path, read):
    (tmp_path / "remark.csv").write_text("# once: note,size,id\nid,size,note\n")
    assert len(read(spark, str(tmp_path), StructType.fromDDL(SCHEMA)).collect()) == 6
    (tmp_path / "reordered.csv").write_text("size,id,note\n1,2,x\n")
    with pytest.raises(Exception, match="header does not"):
        read(spark, str(tmp_path), StructType.fromDDL(SCHEMA)).collect()


@pytest.mark.parametrize("split_bytes", [16, 2**20])
def test_all_readers_identify_the_same_records(spark, configure, tmp_path, split_bytes):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    # Synthetic download whose five records include a whitespace-only line and a repeated header.
    text = "# a\nid,size,note\n1,1.5,a\n   \n\n2,2.5,b\nid,size,note\n# b\n3,3.5,c\n"
    (tmp_path / "download.csv").write_text(text)
    path = str(tmp_path)
    schema = StructType.fromDDL(SCHEMA)
    valid_rows = [(1, 1.5, "a"), (2, 2.5, "b"), (3, 3.5, "c")]
    assert_rows_equal(
        read_declared(spark, path, schema),
        [*valid_rows, (None,) * 3, (None, None, "note")],
    )
    assert_rows_equal(
        read_checked(spark, path, schema, "id").groupBy("defect").count(),
        [(None, 3), ("field_count", 1), ("bad_value", 1)],
    )
    string_rows = [
        *(tuple(map(str, row)) for row in valid_rows),
        ("   ", None, None),
        tuple(schema.names),
    ]
    assert_rows_equal(read_fields(spark, path), string_rows)
    assert_rows_equal(read_inferred(spark, path), string_rows)


def test_read_fails_on_missing_header(spark, tmp_path):
    (tmp_path / "download.csv").write_text("1,1.5,a\nid,size,note\n")
    with pytest.raises(Exception, match="header does not"):
        read_checked(spark, str(tmp_path), StructType.fromDDL(SCHEMA), "id").count()


@pytest.mark.parametrize("header", [",id", "id,id"])
def test_read_fails_on_empty_or_duplicate_column_names(spark, tmp_path, header):
    (tmp_path / "download.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(Exception, match="header does not"):
        read_inferred(spark, str(tmp_path))


@pytest.mark.parametrize("multiline", [False, True])
def test_reads_gzipped_csv_with_bom_and_crlf(spark, tmp_path, multiline):
    text = '\ufeff# a remark\r\nid,size\r\n1,2.5\r\n\r\n2,"3"\r\n'
    (tmp_path / "download.csv.gz").write_bytes(gzip.compress(text.encode()))
    df = read_inferred(spark, str(tmp_path), multiline=multiline)
    assert df.dtypes == [("id", "int"), ("size", "double")]
    assert_rows_equal(df, [(1, 2.5), (2, 3.0)])
    assert df.count() == 2


def test_single_incompatible_value_widens_inferred_type(spark):
    cases = [
        ("-2147483648", "+7", "int"),
        ("1", "2147483648", "bigint"),
        ("1", "9223372036854775808", "double"),
        ("1", "NaN", "double"),
        (".5", "1e5", "double"),
        ("2024-02-29", None, "date"),
        ("2024-02-29", "2023-02-29", "string"),
        ("2024-02-29", "1", "string"),
        ("1", "1d", "string"),
        ("1", " 1", "string"),
        (None, None, "string"),
    ]
    *records, expected = zip(*cases)
    schema = ", ".join(f"field_{index} string" for index in range(len(cases)))
    types = sorted(infer_types(create_literal_df(spark, records, schema)).collect())
    assert tuple(row.inferred_type for row in types) == expected


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_is_lossless(spark, tmp_path, single_file):
    numbers = [None, math.nan, -0.0, 0.1 + 0.2, 5e-324, 1.7976931348623157e308]
    texts = [text for text in TEXTS + LINE_BREAKS if text != ""]
    rows = [(text, number) for text in texts for number in numbers]
    df = create_literal_df(spark, rows, "`a,b` string, number double")
    for _ in range(2):
        write_table(df, "csv", str(tmp_path), single_file=single_file)
    actual = read_trusted(spark, str(tmp_path), df.schema, multiline=True).collect()
    assert sorted(map(repr, map(tuple, actual))) == sorted(map(repr, rows))


def generate_short_strings(alphabet):
    return [
        "".join(chars)
        for length in range(1, 5)
        for chars in product(alphabet, repeat=length)
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_all_short_strings_round_trip(spark, tmp_path, single_file):
    rows = [(text, text) for text in generate_short_strings('a,"\\# \t\n\r\0\ufeff')]
    df = create_literal_df(spark, rows, "first string, last string")
    write_table(df, "csv", str(tmp_path), single_file=single_file)
    assert_rows_equal(
        read_trusted(spark, str(tmp_path), df.schema, multiline=True), rows
    )


def test_reads_all_short_strings_from_external_writer(spark, tmp_path):
    rows = [
        (row_id, text, text)
        for row_id, text in enumerate(generate_short_strings('a,"\\# \t\0\u2028'))
    ]
    schema = StructType.fromDDL("id int, inner string, last string")
    (tmp_path / "texts.csv").write_text("\n".join(map(csv_line, [schema.names, *rows])))
    assert_rows_equal(read_declared(spark, str(tmp_path), schema), rows)
    checked_df = read_checked(spark, str(tmp_path), schema, "id")
    assert_rows_equal(checked_df.filter("defect IS NULL").select(schema.names), rows)


def test_empty_single_file_output_has_header(spark, tmp_path):
    write_table(
        create_literal_df(spark, [], SCHEMA), "csv", str(tmp_path), single_file=True
    )
    assert [path.read_text() for path in tmp_path.glob("*.csv")] == ["id,size,note\n"]


@pytest.mark.parametrize("n_rows, n_partitions", [(0, 1), (5, 1), (600, 6)])
def test_single_file_write_concatenates_parts_on_supported_file_systems(
    spark, configure, tmp_path, n_rows, n_partitions
):
    configure("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    configure("fs.file.impl.disable.cache", True)
    df = spark.range(0, n_rows, 1, n_partitions).selectExpr("id", "'a,b' AS note")
    job_group = f"joined-{n_rows}"
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    for _ in range(2):
        write_table(df, "csv", str(tmp_path / "out"), single_file=True)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    expected = "id,note\n" + "".join(f'{n},"a,b"\n' for n in range(n_rows))
    written = {path.name: path.read_text() for path in (tmp_path / "out").iterdir()}
    assert written == {"part-00000.csv": expected, "_SUCCESS": ""}
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    assert {len(job.stageIds) for job in jobs} == {1}


def test_restore_files_splits_large_files_into_parts_with_headers(spark, tmp_path):
    files = {
        1: ["id,note", *(f"{n},a" for n in range(25))],
        2: ["#", "", "#", "id,note", "7,b"],
    }
    lines = [
        (file_id, *line)
        for file_id, texts in files.items()
        for line in enumerate(texts, start=1)
    ]
    folder = str(tmp_path / "files")
    schema = "file_id bigint, line_no int, line_text string"
    restore_files(
        create_literal_df(spark, reversed(lines), schema), folder, lines_per_part=10
    )
    records_df = read_records(spark, folder, ["id", "note"])
    assert len(records_df.inputFiles()) == 4
    assert_rows_equal(
        records_df.select(extract_file_id(records_df.source_file), "raw_text"),
        [*((1, f"{n},a") for n in range(25)), (2, "7,b")],
    )


def test_rerun_clears_quarantine(spark, tmp_path):
    df = spark.range(6).selectExpr("id", "'too great' AS reason")
    first = write_with_quarantine(df, str(tmp_path), df.id > 3, ["reason"])
    assert_rows_equal(first.quarantined, [(4, "too great"), (5, "too great")])
    second = write_with_quarantine(df, str(tmp_path), df.id > 9, ["reason"])
    assert (second.accepted.count(), second.quarantined.count()) == (6, 0)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "test")
    second = new_scratch_path(spark, "test")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_scratch_folder_is_deleted_after_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch_folder(spark, "test") as folder:
        (Path(folder) / "file").write_text("scratch")
        raise ZeroDivisionError
    assert not Path(folder).exists()


@pytest.mark.parametrize(
    "source, target",
    [
        ("/a/b", "/a/b/"),
        ("/a/b", "file:/a"),
        ("/a", "/a/b"),
        ("/a/*/c", "/a/b"),
        ("/{a,b}", "/b"),
    ],
)
def test_rejects_overlapping_paths(spark, source, target):
    require_disjoint_paths(spark, source, "/ab")
    with pytest.raises(ValueError, match="overlaps"):
        require_disjoint_paths(spark, source, target)
