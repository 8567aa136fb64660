"""Append-only tables bucketed by key."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starcube.session import shuffle_partitions
from starcube.sources import files


class BucketedTable:
    """An append-only Parquet table, bucketed so that joins on `key` do not shuffle it.

    The first append fixes the bucket count at `num_buckets`, which defaults to the session's
    shuffle partition count. Each append writes at most one file per bucket. A folder that already
    contains unbucketed files is read and appended to without bucketing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        num_buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = key
        self._wanted_buckets = num_buckets
        self._layout = f"{folder}/_buckets"

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        num_buckets = self._stored_buckets()
        if not num_buckets:
            files.make_folder(self.spark, self.folder)
            return self.spark.read.schema(self.schema).parquet(self.folder)
        with self._in_catalog(num_buckets) as table_name:
            return self.spark.table(table_name)

    def append(self, df: DataFrame) -> None:
        """Append `df`, whose columns must match the table schema in order."""
        if not files.list_names(self.spark, self.folder):
            initial_buckets = self._wanted_buckets or shuffle_partitions(self.spark)
            files.create_marker(self.spark, f"{self._layout}/{initial_buckets}")
        num_buckets = self._stored_buckets()
        if not num_buckets:
            df.write.options(**files.unique_attempt_options()).parquet(
                self.folder, mode="append"
            )
            return
        with self._in_catalog(num_buckets) as table_name:
            df.repartition(num_buckets, *self.key).write.insertInto(table_name)

    def _stored_buckets(self) -> int:
        return max(map(int, files.list_names(self.spark, self._layout)), default=0)

    @contextmanager
    def _in_catalog(self, num_buckets: int) -> Iterator[str]:
        """Temporarily register the folder as a catalog table and yield its name.

        Bucketing requires a catalog table. Creating a new one each time avoids stale file listings.
        """
        table_name = f"starcube_buckets_{uuid.uuid4().hex}"
        options = ", ".join(
            f"'{key}' = '{value}'"
            for key, value in files.unique_attempt_options().items()
        )
        self.spark.sql(
            f"""CREATE TABLE {table_name} ({self.schema}) USING parquet OPTIONS ({options})
                CLUSTERED BY ({", ".join(self.key)}) INTO {num_buckets} BUCKETS LOCATION :path""",
            {"path": files.qualified(self.spark, self.folder)},
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
