"""Restore CSV downloads from an archive table of `file_id`, `line_no` and `line_text`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    floor,
    greatest,
    lit,
    regexp_extract,
    when,
)

from dipsift.sources.csv import COMMENT_PREFIX

LINES_PER_PART = 100_000


def restore_files(
    lines: DataFrame, output_path: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write the archived lines as text files under `output_path/file_id=N/part=M`.

    Large downloads are split into parts so that no single task has to write or read a whole file.
    Each part starts with the header, which all downloads share.
    """
    last_header_no, header = _find_last_header(lines)
    part = greatest(floor((col("line_no") - last_header_no) / lines_per_part), lit(0))
    row_number = F.row_number().over(
        Window.partitionBy("file_id", "part").orderBy("line_no")
    )
    repeated_header = when((col("part") > 0) & (row_number == 1), header)
    (
        lines.withColumn("part", part)
        .withColumn("line_text", concat_ws("\n", repeated_header, "line_text"))
        .sortWithinPartitions("file_id", "part", "line_no")
        .select("file_id", "part", "line_text")
        .write.partitionBy("file_id", "part")
        .text(output_path)
    )


def extract_file_id(restored_path: Column) -> Column:
    """Extract the `file_id` partition value from a file path written by `restore_files`."""
    return regexp_extract(restored_path, r"/file_id=(-?\d+)/part=\d+/[^/]+$", 1).cast(
        "bigint"
    )


def _find_last_header(lines: DataFrame) -> tuple[int, str]:
    """Return the highest header line number across all files, and that header's text."""
    text = col("line_text")
    last = (
        lines.filter((text != "") & ~text.startswith(COMMENT_PREFIX))
        .groupBy("file_id")
        .agg(F.min("line_no").alias("line_no"))
        .orderBy(desc("line_no"))
        .first()
    )
    if last is None:
        raise ValueError("no archived download has a header")
    header = lines.filter(
        (col("file_id") == last.file_id) & (col("line_no") == last.line_no)
    )
    return last.line_no, header.first().line_text
