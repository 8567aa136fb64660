"""Intermediate tables stored in the cluster's shared checkpoint directory.

Data written there survives executor loss. Each scratch directory has a unique random name and is
deleted by the application that created it.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starcube.session import shuffle_partitions
from starcube.sources import files

_TO_RELEASE: ContextVar[list[str] | None] = ContextVar(
    "scratch_to_release", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="starcube-")).as_uri()
    fs, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory that is deleted when the application or `released_scratch` exits."""
    folder = (
        f"{get_scratch_root(spark).rstrip('/')}/starcube-{purpose}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (tracked_folders := _TO_RELEASE.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield an empty scratch directory and delete it when the block exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        _delete_scratch_folder(spark, folder)


@contextmanager
def released_scratch(spark: SparkSession) -> Iterator[None]:
    """Track the scratch directories this thread creates in the block and delete them on exit.

    A query result may read from scratch storage. Writing the result inside this block prevents
    scratch data from accumulating in a long-running session.
    """
    tracked_folders: list[str] = []
    token = _TO_RELEASE.set(tracked_folders)
    try:
        yield
    finally:
        _TO_RELEASE.reset(token)
        for folder in tracked_folders:
            _delete_scratch_folder(spark, folder)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `df` as Parquet under `folder` (default: a new scratch directory) and read it back.

    This truncates the lineage. Unlike a checkpoint, it allows column pruning in later scans and
    gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'table')}/{uuid.uuid4().hex}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, key: str, folder: str | None = None
) -> DataFrame:
    """Materialize `df` bucketed by `key`, so later joins on `key` shuffle only the other side.

    `df` should already be grouped or partitioned by `key` to produce one file per bucket. Bucketing
    requires a catalog table. It is dropped immediately, but the DataFrame retains the bucket spec.
    """
    spark = df.sparkSession
    table_name = f"starcube_scratch_{uuid.uuid4().hex}"
    num_buckets = shuffle_partitions(spark)
    writer = df.write.bucketBy(num_buckets, key).format("parquet")
    writer.saveAsTable(
        table_name,
        path=f"{folder or create_scratch_folder(spark, 'table')}/{table_name}",
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
