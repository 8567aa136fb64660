"""Streaming sources for landing directories, and configuration shared by all streaming jobs."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starcube.model import BATCH_SCHEMA, FACT_SCHEMA, FACT_TABLE, RAW_SCHEMA
from starcube.session import clone_session
from starcube.sources import files

SCHEMAS = {
    "raw_sales": RAW_SCHEMA,
    "staged_sales": BATCH_SCHEMA,
    FACT_TABLE: FACT_SCHEMA,
}
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_POLL_SECONDS = 5


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming job.

    Without an `interval` such as "1 minute", the job processes all available data and then stops.
    Restarting with the same `checkpoint` resumes where the job left off.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, df: DataFrame, sink_name: str) -> DataStreamWriter:
        """Return a stream writer with the configured trigger and a checkpoint for `sink_name`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{self.checkpoint}/{sink_name}"
        return df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
            **trigger
        )


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files in `folder`, oldest first, using the declared schema of `table`."""
    rate_limit = {"maxFilesPerTrigger": max_files} if max_files else {}
    return spark.readStream.schema(SCHEMAS[table]).options(**rate_limit).parquet(folder)


def read_file_path_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the paths of files at any depth under `folder`, oldest first, without opening them."""
    rate_limit = {"maxFilesPerTrigger": max_files} if max_files else {}
    # A file source always uses the listing settings of the session that created it.
    listing_session = clone_session(spark, files.listing_settings(spark, folder))
    reader = listing_session.readStream.options(recursiveFileLookup=True, **rate_limit)
    paths_df = reader.load(folder, "binaryFile", _FILE_SCHEMA).select(
        "_metadata.file_path"
    )
    view = f"starcube_arrivals_{uuid.uuid4().hex}"
    paths_df.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def collect_file_paths(batch_df: DataFrame) -> list[str]:
    """Collect the paths in a `read_file_path_stream` micro-batch (already listed on the driver)."""
    return [files.escape_glob_path(uri) for (uri,) in batch_df.collect()]


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
