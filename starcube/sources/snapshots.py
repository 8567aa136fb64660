"""Small, versioned tables that are overwritten atomically."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starcube.operators.frames import create_small_df, upsert
from starcube.sources import files

RETAINED_VERSIONS = 3


class SnapshotTable:
    """A versioned Parquet table that can be overwritten with data derived from its current version.

    Each write goes to a new version directory and is committed by a marker file, so an interrupted
    write leaves the previous version intact. Concurrent writers are not supported. An instance
    prunes only the old versions it wrote itself, never those of previous runs.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._written: list[str] = []

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        names = files.list_names(self.spark, self.folder)
        versions = sorted(
            (int(name) for name in names if name.isdecimal()), reverse=True
        )
        committed = (
            v
            for v in versions
            if files.exists(self.spark, f"{self._path(v)}/_COMMITTED")
        )
        return next(committed, 0)

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame before the first write."""
        return self.attachment("rows", self.schema)

    def attachment(self, name: str, schema: str) -> DataFrame:
        """Read an auxiliary table committed with the current version."""
        version = self.version()
        if not version:
            return create_small_df(self.spark, [], schema).limit(0)
        return self.spark.read.schema(schema).parquet(f"{self._path(version)}/{name}")

    def write(self, df: DataFrame, **attachments: DataFrame) -> None:
        """Atomically commit `df` and any auxiliary tables as a new version."""
        names = files.list_names(self.spark, self.folder)
        path = self._path(
            max((int(name) for name in names if name.isdecimal()), default=0) + 1
        )
        for name, table_df in {"rows": df, **attachments}.items():
            table_df.write.parquet(f"{path}/{name}")
        files.create_marker(self.spark, f"{path}/_COMMITTED")

        self._written.append(path)
        if len(self._written) > RETAINED_VERSIONS:
            fs, oldest_path = files.resolve_hadoop_path(
                self.spark, self._written.pop(0)
            )
            fs.delete(oldest_path, True)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `updates_df`, replacing rows that match on `keys` and inserting the rest."""
        self.write(upsert(self.read(), updates_df, keys))

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:08d}"
