"""Path and folder utilities for the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_FOLDER_NUMBER_WIDTH = 8


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the session's checkpoint folder, accessible to all executors."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/dipsift/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder at a `new_scratch_path` and delete it on exit."""
    folder = new_scratch_path(spark, purpose)
    cleanup = make_folder(spark, folder)
    try:
        yield folder
    finally:
        cleanup()


def make_folder(spark: SparkSession, folder: str) -> Callable[[], object]:
    """Create a folder and return a callback that deletes it, or a no-op if it already existed."""
    file_system, path = _get_fs_and_path(spark, folder)
    if file_system.exists(path):
        return lambda: None
    file_system.mkdirs(path)
    return lambda: file_system.delete(path, True)


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so a plan can reuse it without recomputation."""
    root = _get_checkpoint_root(frame.sparkSession)
    sc = frame.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return frame.checkpoint()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path, qualified with its file system URI."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/")


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker of a completed Spark write."""
    file_system, marker = _get_fs_and_path(spark, f"{folder}/_SUCCESS")
    return file_system.exists(marker)


def list_subfolder_numbers(spark: SparkSession, folder: str) -> list[int]:
    """Return the sorted numbers of all `numbered_subfolder_path` subfolders, complete or not."""
    file_system, pattern = _get_fs_and_path(
        spark, f"{folder}/{'[0-9]' * _FOLDER_NUMBER_WIDTH}"
    )
    statuses = file_system.globStatus(pattern) or []
    return sorted(int(status.getPath().getName()) for status in statuses)


def numbered_subfolder_path(folder: str, number: int) -> str:
    """Return the zero-padded subfolder path for a batch or version number."""
    return f"{folder}/{number:0{_FOLDER_NUMBER_WIDTH}d}"


def change_extension(
    spark: SparkSession, folder: str, old_ext: str, new_ext: str
) -> None:
    """Change the extension of the Spark part files in a folder."""
    file_system, pattern = _get_fs_and_path(spark, f"{folder}/part-*{old_ext}")
    for part in file_system.globStatus(pattern):
        _, target = _get_fs_and_path(
            spark, part.getPath().toString().removesuffix(old_ext) + new_ext
        )
        if not file_system.rename(part.getPath(), target):
            raise OSError(f"could not create {target.toString()}")


def supports_concat(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder's file system supports file concatenation."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.hasPathCapability(path, "fs.capability.paths.concat")


def write_concatenated_file(lines: DataFrame, folder: str, file_name: str) -> None:
    """Overwrite the folder with one text file, merging the part files with file system concat.

    The first partition comes first. The `_SUCCESS` marker is written only after concatenation.
    """
    spark = lines.sparkSession
    writer = lines.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.mode("overwrite").text(folder)
    file_system, pattern = _get_fs_and_path(spark, f"{folder}/part-*.txt")
    parts = file_system.globStatus(pattern)
    non_empty_paths = [part.getPath() for part in parts if part.getLen()]
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    sources = spark.sparkContext._gateway.new_array(path_class, len(non_empty_paths))
    sources[:] = non_empty_paths

    _, target = _get_fs_and_path(spark, f"{folder}/{file_name}")
    file_system.create(target).close()
    file_system.concat(target, sources)
    for part in parts:
        file_system.delete(part.getPath(), False)
    _, marker = _get_fs_and_path(spark, f"{folder}/_SUCCESS")
    file_system.create(marker).close()


def require_disjoint_paths(spark: SparkSession, source: str, *targets: str) -> None:
    """Raise `ValueError` if any path contains another. `source` may be a glob pattern."""
    for other, target in combinations([source, *targets], 2):
        if _paths_overlap(spark, other, target):
            raise ValueError(
                f"{target} overlaps {other}; writing there would destroy or alter it"
            )


def _paths_overlap(spark: SparkSession, pattern: str, location: str) -> bool:
    hadoop = spark._jvm.org.apache.hadoop.fs
    full_pattern = qualify_path(spark, pattern)
    full_location = qualify_path(spark, location)

    def segment_matches(segment: str, glob: str) -> bool:
        return segment == glob or hadoop.GlobPattern(glob).matches(segment)

    return any(
        all(map(segment_matches, full_location.split("/"), expanded_pattern.split("/")))
        for expanded_pattern in hadoop.GlobExpander.expand(full_pattern)
    )


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dipsift-"))
    return sc.getCheckpointDir()


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
