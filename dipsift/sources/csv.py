"""Read and write CSV files with a header, `#` comments and quotes escaped by doubling.

A path can be a file, a glob pattern or a folder, which is read recursively. A header that does not
match the expected columns fails the job instead of loading data into the wrong columns. Empty or
duplicate column names also fail the job.

All readers of untrusted files follow the record definition in `read_records`.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_and,
    col,
    concat,
    concat_ws,
    count,
    explode,
    from_csv,
    lit,
    monotonically_increasing_id,
    raise_error,
    to_csv,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from dipsift.functions.parsing import compatible_type_mask, narrowest_type, parse_as
from dipsift.functions.sql import quoted, text_literal
from dipsift.operators.columns import melt, complete_column_summary
from dipsift.sources.folders import (
    supports_concat,
    change_extension,
    write_concatenated_file,
)

COMMENT_PREFIX = "#"

# Preserve backslashes, NUL characters and surrounding whitespace. Quotes are escaped by doubling.
DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {**DIALECT, "emptyValue": "", "lineSep": "\n"}

# Limit output file size, because a multiline CSV file is not splittable and is read by one task.
ROWS_PER_FILE = 200_000


def read_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read each record's `source_file` and `raw_text`, validating headers against `columns`.

    Empty lines and comments are skipped. The first remaining line of a file is its header, and
    every later line is a record, including whitespace-only lines and repeated headers. Spark's CSV
    reader would drop the former and a line filter would drop the latter, so a second scan, which
    parses only headers, finds each file's first line and counts its duplicates.
    """
    line = col("raw_text")
    lines = (
        spark.read.text(path, recursiveFileLookup=True)
        .selectExpr(
            "_metadata.file_path AS source_file",
            "_metadata.file_block_start = 0 AS opens_file",
            "value AS raw_text",
        )
        .filter((line != "") & ~line.startswith(COMMENT_PREFIX))
    )
    is_header = _is_header(line, columns)
    # Comparing two row ids per file allows a hash aggregate; aggregating the text would force a sort.
    row_id = when(col("opens_file"), monotonically_increasing_id())
    header_stats = (
        lines.select("source_file", is_header.alias("is_header"), row_id.alias("place"))
        .groupBy("source_file")
        .agg(
            F.expr("int(count_if(is_header)) AS n_headers"),
            F.expr(
                "min(place) <=> min(if(is_header, place, NULL)) AS opens_with_header"
            ),
        )
    )
    error_message = concat(
        lit("the header does not match the schema in "), "source_file"
    )
    n_duplicates = when(col("opens_with_header"), col("n_headers") - 1)
    n_duplicates = n_duplicates.otherwise(raise_error(error_message))
    duplicates = array_repeat(_to_csv_line(columns, text_literal), n_duplicates)
    repeated_headers = header_stats.select("source_file", explode(duplicates))
    return lines.filter(~is_header).drop("opens_file").union(repeated_headers)


def read_fields(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read all fields as strings, taking column names from the header.

    Empty and missing fields become null, and extra fields are ignored. `multiline` allows newlines
    inside quoted fields, so records can span lines and files cannot be split across tasks.
    """
    raw_df = _build_reader(spark, multiline).csv(path)
    return raw_df if multiline else _read_with_schema(spark, path, raw_df.schema)


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read untrusted files with a schema. Unparseable values become null; no record is dropped."""
    return _cast_to_schema(
        _read_with_schema(spark, path, _build_string_schema(schema.names)), schema
    ).drop("_has_bad_value")


def read_trusted(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read machine-generated files, such as `write_csv` output, with Spark's lenient parsers.

    Without a schema, Spark infers one from all records, which requires an extra pass.
    """
    return _build_reader(spark, multiline).csv(path, schema, inferSchema=schema is None)


def read_inferred(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read untrusted files, inferring the schema with `infer_types` in an extra pass."""
    column_types = sorted(
        infer_types(read_fields(spark, path, multiline=multiline)).collect()
    )
    schema = ", ".join(
        f"{quoted(row.column_name)} {row.inferred_type}" for row in column_types
    )
    # Spark's reader needs one scan and drops only whitespace-only lines. If there are any such
    # lines, the first column is inferred as string.
    if multiline or column_types[0].inferred_type != "string":
        return read_trusted(spark, path, schema, multiline=multiline)
    return _read_with_schema(spark, path, StructType.fromDDL(schema))


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Infer each column as the first of int, bigint, double, date or string to fit all values."""
    type_stats = (
        melt(raw_df, map(quoted, raw_df.columns), "string")
        .withColumn("type_bits", F.expr(compatible_type_mask("value")))
        .groupBy("column_no")
        .agg(bit_and("type_bits").alias("type_bits"), count("value").alias("n_values"))
    )
    return complete_column_summary(
        type_stats, raw_df.columns, counts=["n_values"]
    ).selectExpr(
        "column_no",
        "column_name",
        f"{narrowest_type('type_bits')} AS inferred_type",
        "n_values",
    )


def read_checked(
    spark: SparkSession, path: str, schema: StructType, key: str
) -> DataFrame:
    """Read and validate typed records, adding `source_file`, `raw_text` and a nullable `defect`.

    `defect` names the first failed check: 'field_count' for too few or too many fields, 'no_<key>'
    for an empty key, or 'bad_value' for a value that cannot be parsed as its declared type.
    """
    records = (
        read_records(spark, path, schema.names)
        .withColumn(
            "fields", _parse_fields_with_count_check(col("raw_text"), schema.names)
        )
        .select("source_file", "raw_text", "fields.*")
        .withColumn("_lacks_key", col(quoted(key)).isNull())
    )
    defect = (
        when(col("_misshapen").isNotNull(), "field_count")
        .when(col("_lacks_key"), f"no_{key}")
        .when(col("_has_bad_value"), "bad_value")
    )
    validated_df = _cast_to_schema(records, schema).withColumn("defect", defect)
    return validated_df.drop("_misshapen", "_lacks_key", "_has_bad_value")


def write_csv(frame: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV files with headers. Lossless, except empty strings become null."""
    options = {**_WRITE_OPTIONS, "header": True, "maxRecordsPerFile": ROWS_PER_FILE}
    frame.write.options(**options).csv(path, mode="overwrite")


def write_single_csv(frame: DataFrame, path: str) -> None:
    """Like `write_csv`, but write a single file, for tools that cannot read multiple part files.

    If the file system supports concat, as HDFS does without copying data, tasks write their parts
    in parallel. Otherwise, lines are formatted in parallel and written by a single task.
    """
    spark = frame.sparkSession
    header = _to_csv_line(frame.columns, text_literal)
    record = _to_csv_line(frame.columns, quoted)
    if supports_concat(spark, path):
        lines = spark.range(0, 1, 1, 1).select(header).union(frame.select(record))
        write_concatenated_file(lines.toDF("line"), path, "part-00000.csv")
        return
    # Prepend the header to the first row. The null placeholder guarantees a row for empty input.
    null_line = spark.sql("SELECT string(NULL)")
    lines = frame.select(record.alias("line")).union(null_line).repartition(1)
    is_first = monotonically_increasing_id() == 0
    text = when(is_first, concat_ws("\n", header, "line")).otherwise(col("line"))
    lines.select(text.alias("line")).dropna().write.mode("overwrite").text(path)
    change_extension(spark, path, ".txt", ".csv")


def _build_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    options = {
        "header": True,
        "enforceSchema": False,
        "comment": COMMENT_PREFIX,
        "multiLine": multiline,
    }
    return spark.read.options(**DIALECT, **options, recursiveFileLookup=True)


def _read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    fields = from_csv("raw_text", schema.toDDL(), DIALECT)
    return (
        read_records(spark, path, schema.names)
        .select(fields.alias("fields"))
        .select("fields.*")
    )


def _parse_fields_with_count_check(line: Column, columns: Sequence[str]) -> Column:
    """Parse a line into string fields plus `_misshapen`, which is null if the field count matches."""
    options = {**DIALECT, "columnNameOfCorruptRecord": "_misshapen"}
    return from_csv(
        line, _build_string_schema([*columns, "_misshapen"]).toDDL(), options
    )


def _is_header(line: Column, columns: Sequence[str]) -> Column:
    expected = F.expr(f"struct({', '.join(map(text_literal, columns))}, string(NULL))")
    is_candidate = line.contains(max(columns, key=len).replace('"', '""'))
    return when(
        is_candidate, _parse_fields_with_count_check(line, columns).eqNullSafe(expected)
    ).otherwise(False)


def _to_csv_line(columns: Sequence[str], to_sql: Callable[[str], str]) -> Column:
    return to_csv(F.expr(f"struct({', '.join(map(to_sql, columns))})"), _WRITE_OPTIONS)


def _build_string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def _cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the schema, flagging rows with parse failures in `_has_bad_value`.

    Columns of the same type share one `transform` loop, which is faster than per-column codegen.
    """
    names_by_type = defaultdict(list)
    for field in schema:
        names_by_type[field.dataType.simpleString()].append(field.name)
    names_by_type.pop("string", None)

    parsed_arrays, exprs = {}, {}
    for type_index, (type_name, names) in enumerate(names_by_type.items()):
        inputs = ", ".join(map(quoted, names))
        parsed = parse_as("text", type_name)
        parsed_arrays[f"_parsed_{type_index}"] = F.expr(
            f"transform(array({inputs}), text -> {parsed})"
        )
        exprs |= {
            name: f"_parsed_{type_index}[{index}]" for index, name in enumerate(names)
        }

    select_exprs = (
        f"{exprs.get(name, quoted(name))} AS {quoted(name)}" for name in raw_df.columns
    )
    failures = [
        f"{quoted(name)} IS NOT NULL AND {expr} IS NULL" for name, expr in exprs.items()
    ]
    any_failure = f"array_contains(array({', '.join(['false', *failures])}), true) AS _has_bad_value"
    return raw_df.withColumns(parsed_arrays).selectExpr(*select_exprs, any_failure)
