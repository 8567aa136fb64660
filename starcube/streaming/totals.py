"""Streaming aggregations that keep totals up to date as rows arrive.

Late data is always accepted, so there are no watermarks: the state has one entry per region and
period, and is bounded by the calendar. The state store holds absolute totals and each micro-batch
writes them to a snapshot table, so replaying a micro-batch after a restart is idempotent.
"""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, isnotnull, month, year
from pyspark.sql.streaming import StreamingQuery

from starcube.functions.numbers import exact_mean, exact_sum
from starcube.loading.convert import get_loadable_rows
from starcube.model import DATE, MEAN_TYPE, REGION, SUM_TYPE
from starcube.operators.frames import upsert
from starcube.operators.joins import lookup_many
from starcube.operators.windows import top_per_group
from starcube.sources.snapshots import SnapshotTable
from starcube.sources.tables import Star
from starcube.streaming.arrivals import StreamConfig

MIN_STATE_PARTITIONS = 8

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_START_LOCK = threading.Lock()


class LiveTable:
    """A table in `folder` that is maintained by a streaming aggregation.

    Every state partition writes files for every micro-batch, so by default there is one per core
    rather than one per shuffle partition. The count is fixed when a checkpoint is first used.
    """

    name: str
    schema: str

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        self.table = SnapshotTable(spark, folder, self.schema)
        num_cores = spark.sparkContext.defaultParallelism
        self.state_partitions = state_partitions or max(num_cores, MIN_STATE_PARTITIONS)

    def read(self) -> DataFrame:
        """Return the result as of the latest micro-batch."""
        return self.table.read()

    def _follow(
        self,
        totals_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame], None],
        stream_config: StreamConfig,
    ) -> StreamingQuery:
        writer = stream_config.writer(totals_df, self.name).outputMode(output_mode)
        writer = writer.foreachBatch(lambda batch_df, _: write_batch(batch_df))
        # A query copies the session config at startup; there is no per-query option for this key.
        conf = totals_df.sparkSession.conf
        with _START_LOCK:
            original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
            conf.set(_SHUFFLE_PARTITIONS_KEY, self.state_partitions)
            try:
                return writer.start()
            finally:
                conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


class LiveMonthlyVolume(LiveTable):
    """Loadable row count, volume, mean price and latest staging time per region and month."""

    name = "monthly_volume"
    schema = f"""region_name string, sale_year int, sale_month int, facts bigint,
        total_volume {SUM_TYPE}, avg_price {MEAN_TYPE}, last_staged_at timestamp_ntz"""

    def start(self, staged: DataFrame, stream_config: StreamConfig) -> StreamingQuery:
        """Aggregate a stream of staged rows, upserting the months that each micro-batch changes."""
        group_keys = ("region_name", "sale_year", "sale_month")
        monthly_df = (
            get_loadable_rows(staged, "staged_at")
            .withColumns(
                {"sale_year": year("sale_date"), "sale_month": month("sale_date")}
            )
            .groupBy(*group_keys)
            .agg(
                count("*").alias("facts"),
                exact_sum("total_volume").alias("total_volume"),
                exact_mean("average_price").alias("avg_price"),
                F.max("staged_at").alias("last_staged_at"),
            )
        )
        return self._follow(
            monthly_df,
            "update",
            lambda batch_df: self.table.upsert(batch_df, group_keys),
            stream_config,
        )


class LiveTopRegions(LiveTable):
    """Top regions by volume for each year, with ties broken by name."""

    name = "top_regions"
    schema = f"sale_year int, place_no int, region_name string, total_volume {SUM_TYPE}"

    def start(
        self, facts: DataFrame, star: Star, stream_config: StreamConfig, k: int = 10
    ) -> StreamingQuery:
        """Aggregate a fact stream. Sales returns can lower a total, so all regions are re-ranked."""

        def write_top_regions(batch_df: DataFrame) -> None:
            top_df = top_per_group(
                batch_df, ["sale_year"], [desc("total_volume"), "region_name"], k
            )
            self.table.write(
                top_df.select("sale_year", "place_no", "region_name", "total_volume")
            )

        by_year_and_region = _join_date_and_region(facts, star).groupBy(
            year("sale_date").alias("sale_year"), "region_name"
        )
        totals_df = by_year_and_region.agg(
            exact_sum("total_volume").alias("total_volume")
        )
        return self._follow(totals_df, "complete", write_top_regions, stream_config)


class LiveCumulativeVolume(LiveTable):
    """Daily volume and its running total per region."""

    name = "cumulative_volume"
    schema = f"""region_name string, sale_date date,
        day_volume {SUM_TYPE}, cumulative_volume {SUM_TYPE}"""

    def start(
        self, facts: DataFrame, star: Star, stream_config: StreamConfig
    ) -> StreamingQuery:
        """Aggregate a fact stream. A late fact updates its day and all later running totals."""
        group_keys = ("region_name", "sale_date")
        running_total = F.sum("day_volume").over(
            Window.partitionBy("region_name").orderBy("sale_date")
        )

        def update_running_totals(updates_df: DataFrame) -> None:
            merged_df = upsert(
                self.table.read().drop("cumulative_volume"), updates_df, group_keys
            )
            self.table.write(
                merged_df.withColumn("cumulative_volume", running_total.cast(SUM_TYPE))
            )

        day_volume = exact_sum("total_volume").alias("day_volume")
        daily_df = (
            _join_date_and_region(facts, star).groupBy(*group_keys).agg(day_volume)
        )
        return self._follow(daily_df, "update", update_running_totals, stream_config)


def _join_date_and_region(facts: DataFrame, star: Star) -> DataFrame:
    """Inner-join the facts that have a non-null volume to the date and region dimensions."""
    lookups = [
        (star.members(dimension), [dimension.id]) for dimension in (DATE, REGION)
    ]
    return lookup_many(
        facts.where(isnotnull("total_volume")), lookups, row_id="sale_id"
    )
