"""Materialized monthly aggregates that let later queries avoid scanning the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, month, when, year

from starcube.functions.numbers import exact_sum
from starcube.loading.convert import get_loadable_rows
from starcube.model import SUM_TYPE
from starcube.operators.frames import create_small_df, union_all
from starcube.operators.joins import lookup
from starcube.plans.cube import ADDITIVE_MEASURES, Cube, Source, open_cube
from starcube.sources import files, scratch
from starcube.sources.snapshots import SnapshotTable
from starcube.sources.tables import read_table

_CELL_KEYS = ("region_name", "sale_year", "sale_month")
_SCHEMA = f"""region_name string, sale_year int, sale_month int,
    facts bigint, total_volume {SUM_TYPE}, outcome string"""
_BATCHES_SCHEMA = "batch_id bigint"


class MonthlyVolumes:
    """Fact count and volume per region and month, updated incrementally from staged batches.

    Merged batch IDs are committed atomically with the cells, so merging a batch is idempotent.
    `outcome` records whether the latest merge inserted a cell, updated it or left it unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._table = SnapshotTable(spark, folder, _SCHEMA)

    def read(self) -> DataFrame:
        """Return the current snapshot of the summary."""
        return self._table.read()

    def rebuild(self, cube: Cube) -> None:
        """Recompute the summary from all facts with a known date and region."""
        cells = cube.by(*_CELL_KEYS).cells("facts", "total_volume")
        empty_batches = create_small_df(self.spark, [], _BATCHES_SCHEMA)
        self._table.write(
            cells.withColumn("outcome", lit("unchanged")), batches=empty_batches
        )

    def merge(self, staged: DataFrame) -> None:
        """Merge the loadable rows of unprocessed batches, including late-arriving data."""
        merged_ids = self._table.attachment("batches", _BATCHES_SCHEMA)
        rows = get_loadable_rows(
            lookup(staged, merged_ids, ["batch_id"], "left_anti"), "batch_id"
        )
        increments = (
            rows.withColumns(
                {"sale_year": year("sale_date"), "sale_month": month("sale_date")}
            )
            .groupBy(*_CELL_KEYS, "batch_id")
            .agg(
                count("*").alias("facts"),
                exact_sum("total_volume").alias("total_volume"),
            )
        )
        with scratch.temporary_folder(self.spark, "merge") as folder:
            increments = scratch.materialize(increments, folder)
            if not increments.isEmpty():
                batch_ids = merged_ids.unionByName(
                    increments.select("batch_id")
                ).distinct()
                self._table.write(
                    _merge_cells(self.read(), increments), batches=batch_ids
                )


def _merge_cells(existing: DataFrame, increments: DataFrame) -> DataFrame:
    outcome = (
        when(count("batch_id") == 0, "unchanged")
        .when(count("batch_id") == count("*"), "inserted")
        .otherwise("updated")
    )
    return (
        union_all([existing, increments])
        .groupBy(*_CELL_KEYS)
        .agg(
            F.sum("facts").alias("facts"),
            F.sum("total_volume").cast(SUM_TYPE).alias("total_volume"),
            outcome.alias("outcome"),
        )
    )


def monthly_summary(
    spark: SparkSession, source: Source, summary_folder: str | None = None
) -> DataFrame:
    """Write and return counts and sums by region, type and month.

    The measures are additive, so volume and mean price roll up exactly to any coarser grain.
    Output goes to `summary_folder` or a scratch folder, and a rerun overwrites it.
    """
    folder = summary_folder or scratch.create_scratch_folder(spark, "summary")
    cube = open_cube(spark, source).by(
        "region_name", "type_name", "sale_year", "sale_month"
    )
    cells = cube.cells(*ADDITIVE_MEASURES)
    files.write_output(cells, folder)
    return spark.read.schema(cells.schema).parquet(folder)


def monthly_summary_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the facts by region and month, merge in `staged_sales`, and return the result."""
    summary = MonthlyVolumes(spark, scratch.create_scratch_folder(spark, "summary"))
    summary.rebuild(open_cube(spark, folder))
    summary.merge(read_table(spark, folder, "staged_sales"))
    return summary.read()
