"""File and directory utilities for any Hadoop-compatible file system."""

import re
import uuid
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

OUTPUT_MARKER = "_STARCUBE_OUTPUT"

_DISCOVERY_CONF_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"
# On these file systems, fetching a file's status is faster than launching a task.
_FAST_LISTING_SCHEMES = ("file", "hdfs", "viewfs")


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob_path(uri: str) -> str:
    """Decode `uri` and escape its glob characters so Spark reads it as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def listing_settings(spark: SparkSession, source: str | list[str]) -> dict[str, str]:
    """Return session settings for listing a directory or path list with a large number of files.

    By default Spark launches one task per path, and each task result is several times larger than
    the file status it carries. Fast file systems are listed on the driver instead. Others, such as
    object stores, use one task per core.
    """
    settings = {
        f"{_DISCOVERY_CONF_PREFIX}.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    sample_paths = [source] if isinstance(source, str) else source[:1]
    if all(
        qualified(spark, path).partition(":")[0] in _FAST_LISTING_SCHEMES
        for path in sample_paths
    ):
        settings[f"{_DISCOVERY_CONF_PREFIX}.threshold"] = str(2**31 - 1)
    return settings


def count_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their paths from the JVM."""
    return len(df._jdf.inputFiles())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step has completed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def is_spark_output(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` is the output of a completed, interrupted or streaming Spark job."""
    markers = ("_SUCCESS", "_temporary", "_spark_metadata")
    return any(exists(spark, f"{folder}/{marker}") for marker in markers)


def move_file(spark: SparkSession, own_file: str, target: str) -> None:
    """Move a file written by this job to its final path."""
    fs, source_path = resolve_hadoop_path(spark, own_file)
    if not fs.rename(source_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"{own_file} could not be moved to {target}")


def unique_attempt_options() -> dict[str, int]:
    """Return write options that prevent an append from committing a killed run's task files.

    Hadoop commits all completed task files with the same attempt ID, so each append uses a new ID.
    """
    return {"mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31}


def append_idempotent(
    rows: DataFrame, folder: str, name: str, kind: str = "parquet", **options: Any
) -> None:
    """Append `rows` to `folder` as new files, using `name` as the idempotency key.

    Files are written to a hidden temporary directory and then moved into `folder` one at a time. If
    an earlier attempt finished writing, a retry skips the write and moves only the remaining files.
    """
    spark = rows.sparkSession
    attempts_root = f"{folder}/_appends/{name}"
    attempt_dirs = (
        f"{attempts_root}/{attempt_id}"
        for attempt_id in list_names(spark, attempts_root)
    )
    temp_dir = next(
        (path for path in attempt_dirs if exists(spark, f"{path}/{OUTPUT_MARKER}")),
        None,
    )
    if temp_dir is None:
        temp_dir = f"{attempts_root}/{uuid.uuid4().hex}"
        rows.write.save(temp_dir, kind, **options)
        create_marker(spark, f"{temp_dir}/{OUTPUT_MARKER}")
    for file_name in list_names(spark, temp_dir):
        if file_name.startswith("part-"):
            move_file(spark, f"{temp_dir}/{file_name}", f"{folder}/{file_name}")


def write_output(
    rows: DataFrame, folder: str, kind: str = "parquet", **options: Any
) -> None:
    """Write a job's output to `folder`, overwriting the output of a previous run.

    Spark clears a directory on overwrite, so one with any other content is rejected: a mistyped
    argument must not delete source data, an input table or a warehouse. Completed output contains a
    marker file. During the write, an in-progress marker next to the directory serves the same
    purpose, so a run can be retried after failing at any point.
    """
    spark = rows.sparkSession
    parent, _, name = qualified(spark, folder).rpartition("/")
    marker = f"{folder}/{OUTPUT_MARKER}"
    in_progress_marker = f"{parent}/{OUTPUT_MARKER}.{name}"
    if list_names(spark, folder) and not (
        exists(spark, marker) or exists(spark, in_progress_marker)
    ):
        raise FileExistsError(
            f"{folder} holds files that are not the output of an earlier run"
        )
    fs, in_progress_path = resolve_hadoop_path(spark, in_progress_marker)
    fs.create(in_progress_path, True).close()
    rows.write.save(
        folder, kind, "overwrite", partitionOverwriteMode="static", **options
    )
    create_marker(spark, marker)
    fs.delete(in_progress_path, False)
