"""Helpers for setting up trial loads from a folder of tables and inspecting the results."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from starcube.functions.numbers import exact_sum
from starcube.loading import job
from starcube.loading.convert import get_candidate_keys, get_loadable_rows
from starcube.loading.members import MemberLoader
from starcube.model import (
    FACT_TABLE,
    MEASURES,
    REQUIRED_DIMENSIONS,
    REQUIRED_IDS,
    REQUIRED_KEYS,
    Dimension,
)
from starcube.operators.frames import union_all
from starcube.operators.joins import materialize_if_large
from starcube.plans.concurrency import run_concurrently
from starcube.sources.tables import Star, TableFolder, read_table
from starcube.sources.warehouse import QUARANTINE, Warehouse


def read_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staged rows without the optional city column."""
    return read_table(spark, folder, "staged_sales").drop("city_name")


def read_staged_with_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staged rows and add a scan-order `row_id` that is stable across task retries."""
    return read_staged_rows(spark, folder).withColumn(
        "row_id", monotonically_increasing_id()
    )


def materialize_loadable_rows(
    spark: SparkSession, folder: str, scratch_dir: str | None = None
) -> DataFrame:
    """Return the loadable rows with `batch_id` and `row_id`, materialized for reuse if large."""
    loadable_df = get_loadable_rows(
        read_staged_with_row_id(spark, folder), "batch_id", "row_id"
    )
    return materialize_if_large(loadable_df, scratch_dir)


def trial_copy(
    spark: SparkSession,
    folder: str,
    dimensions: tuple[Dimension, ...] = REQUIRED_DIMENSIONS,
) -> Warehouse:
    """Create a trial warehouse initialized with a copy of the star schema in `folder`."""
    warehouse = Warehouse.for_trial(spark)
    job.import_star(TableFolder(spark, folder), warehouse, dimensions)
    return warehouse


def merge_into_dimension_copies(
    spark: SparkSession, folder: str, *dimensions: Dimension
) -> dict[Dimension, DataFrame]:
    """Merge all valid staged keys into a copy of each dimension and return the merged copies.

    `stored_id` is a member's id before the merge, or null for a newly inserted member.
    """
    source = TableFolder(spark, folder)
    warehouse = Warehouse.for_trial(spark)
    staged_df = read_staged_rows(spark, folder)

    def merge_dimension(dimension: Dimension) -> DataFrame:
        job.copy_dimensions(source, warehouse, dimension)
        MemberLoader(warehouse).add(get_candidate_keys(staged_df, dimension), dimension)
        member_id = col(dimension.id)
        max_stored_id = source.members(dimension).agg(F.max(dimension.id)).scalar()
        return warehouse.members(dimension).select(
            lit(dimension.table).alias("table_name"),
            *dimension.key,
            when(member_id <= max_stored_id, member_id).alias("stored_id"),
            member_id.alias("member_id"),
        )

    merged_dfs = run_concurrently(
        spark, *(partial(merge_dimension, dimension) for dimension in dimensions)
    )
    return dict(zip(dimensions, merged_dfs, strict=True))


def read_denormalized_facts(star: Star) -> DataFrame:
    """Join the facts to the five required dimensions and return ids, natural keys and measures."""
    denormalized_df = star.flatten(REQUIRED_DIMENSIONS)
    return denormalized_df.select("sale_id", *REQUIRED_IDS, *REQUIRED_KEYS, *MEASURES)


def count_table_rows(star: Star) -> DataFrame:
    """Return row counts for the fact table and its five dimensions, plus the total fact volume."""

    def count_rows(table_name: str, *extra_aggs: Column) -> DataFrame:
        row_count = count("*").alias("row_count")
        return star.table(table_name).agg(
            lit(table_name).alias("table_name"), row_count, *extra_aggs
        )

    fact_stats_df = count_rows(
        FACT_TABLE, exact_sum("total_volume").alias("total_volume")
    )
    return union_all(
        [
            fact_stats_df,
            *(count_rows(dimension.table) for dimension in REQUIRED_DIMENSIONS),
        ]
    )


def summarize_batch_outcomes(warehouse: Warehouse, load_no: int) -> DataFrame:
    """Summarize a load's row outcomes per batch, using the fact and quarantine tables."""
    facts_df = warehouse.facts().select("load_no", "batch_id", "total_volume")
    rejected_df = warehouse.table(QUARANTINE).select("load_no", "batch_id", "reason")
    return (
        union_all([facts_df, rejected_df])
        .where(col("load_no") == load_no)
        .groupBy("batch_id")
        .agg(
            count("*").alias("staged_rows"),
            count_if(col("reason") == "unloadable").alias("unloadable_rows"),
            count_if(col("reason") == "unresolved").alias("unresolved_rows"),
            count_if(isnull("reason")).alias("appended_rows"),
            zeroifnull(exact_sum("total_volume")).alias("appended_volume"),
        )
    )
