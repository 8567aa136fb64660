"""Cross-batch deduplication of staged rows that an earlier batch already delivered.

Rows can be resent after any delay, so no watermark could bound a state store. State is kept in a
table of SHA-256 digests instead, which each micro-batch reads and then appends to. The table is
bucketed, so a micro-batch shuffles only its own rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from starcube.model import BATCH_SCHEMA, BATCH_TYPES, STAGED_FIELDS
from starcube.operators.frames import union_all
from starcube.operators.joins import lookup, prefilter_lookup_table
from starcube.plans.concurrency import run_concurrently
from starcube.sources import files, scratch
from starcube.sources.buckets import BucketedTable
from starcube.streaming.arrivals import StreamConfig

_SEEN_SCHEMA = "digest binary, first_batch bigint"
_OUTPUTS = ("passed", "held", "unbatched")


class ResendDeduplicator:
    """Routes incoming rows to the `passed` and `held` subfolders of `folder`.

    Rows are duplicates if all their fields match as exact text, with null-safe equality. A row is
    held if it already appeared with a lower `batch_id`, so duplicates within its first batch all
    pass. Batches must arrive in ascending order. A row with a null `batch_id` cannot be ordered,
    and is written to the `unbatched` subfolder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._seen = BucketedTable(spark, f"{folder}/digests", _SEEN_SCHEMA, ["digest"])
        for output_name in _OUTPUTS:
            files.make_folder(spark, f"{folder}/{output_name}")

    def start(self, staged: DataFrame, stream_config: StreamConfig) -> StreamingQuery:
        """Start deduplicating a stream of staged rows. A folder must always use the same checkpoint."""
        return (
            stream_config.writer(staged, "resent")
            .foreachBatch(self.take_arrival)
            .start()
        )

    def passed(self) -> DataFrame:
        """Return the rows that have passed deduplication so far."""
        return self._read("passed").select(*BATCH_TYPES)

    def held(self) -> DataFrame:
        """Return the rows held as duplicates so far."""
        return self._read("held").select(*BATCH_TYPES)

    def unbatched(self) -> DataFrame:
        """Return the rows received so far with a null `batch_id`."""
        return self._read("unbatched").select(*BATCH_TYPES)

    def account(self) -> DataFrame:
        """Return the passed and held row counts per batch."""
        passed_df = self.passed().select("batch_id", lit(True).alias("passed"))
        held_df = self.held().select("batch_id", lit(False).alias("passed"))
        return (
            passed_df.unionByName(held_df)
            .groupBy("batch_id")
            .agg(
                count_if("passed").alias("passed_rows"),
                count_if(~col("passed")).alias("held_rows"),
            )
        )

    def take_arrival(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        """Deduplicate one micro-batch. A replay rewrites only the incomplete outputs."""
        digest = unhex(sha2(to_json(struct(*STAGED_FIELDS, "city_name")), 256))
        with scratch.temporary_folder(self.spark, "resent") as temp_folder:
            key_columns = {"digest": digest, "row_id": monotonically_increasing_id()}
            batch_df = scratch.materialize(
                batch_df.withColumns(key_columns), temp_folder
            )
            joined_df = lookup(
                batch_df,
                self._first_batches(batch_df, temp_folder),
                ["digest"],
                row_id="row_id",
            )
            outputs = {
                "passed": joined_df.where("batch_id = first_batch"),
                "held": joined_df.where("batch_id > first_batch"),
                "unbatched": batch_df.where(isnull("batch_id")),
            }
            run_concurrently(
                self.spark,
                *(
                    partial(self._write, name, micro_batch_id, df)
                    for name, df in outputs.items()
                ),
            )

    def _first_batches(self, batch_df: DataFrame, temp_folder: str) -> DataFrame:
        """Return the lowest batch ID per digest, appending only new or lower ones to the digest table."""
        seen_df = prefilter_lookup_table(
            self._seen.read().select("digest", "first_batch"),
            batch_df,
            ["digest"],
            temp_folder,
        )
        first_batches_df = scratch.materialize(
            union_all([batch_df.select("digest", "batch_id"), seen_df])
            .groupBy("digest")
            .agg(
                F.min("batch_id").alias("batch_id"),
                F.min("first_batch").alias("first_batch"),
            )
            .where(isnotnull("batch_id")),
            temp_folder,
        )
        updates_df = first_batches_df.where(
            "first_batch IS NULL OR batch_id < first_batch"
        )
        self._seen.append(
            updates_df.select("digest", col("batch_id").alias("first_batch"))
        )
        return first_batches_df.select(
            "digest", least("batch_id", "first_batch").alias("first_batch")
        )

    def _part(self, output_name: str, micro_batch_id: int) -> str:
        return f"{self.folder}/{output_name}/arrival_no={micro_batch_id}"

    def _read(self, output_name: str) -> DataFrame:
        schema = f"{BATCH_SCHEMA}, arrival_no bigint"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{output_name}")

    def _write(self, output_name: str, micro_batch_id: int, df: DataFrame) -> None:
        partition_path = self._part(output_name, micro_batch_id)
        if not files.exists(self.spark, f"{partition_path}/_SUCCESS"):
            df.select(*BATCH_TYPES).write.parquet(partition_path, mode="overwrite")
