"""Run individual load steps on a folder of tables to inspect their output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnull

from starcube.functions.columns import all_not_null
from starcube.functions.text import parse_int
from starcube.loading import job, members
from starcube.loading.convert import (
    get_candidate_keys,
    convert_natural_keys,
    get_loadable_rows,
)
from starcube.loading.preflight import key_as_text
from starcube.loading.trial import (
    read_staged_with_row_id,
    merge_into_dimension_copies,
    materialize_loadable_rows,
    read_staged_rows,
    count_table_rows,
    trial_copy,
)
from starcube.model import (
    BAGS,
    FACT_TABLE,
    MEASURES,
    PRODUCT,
    REGION,
    REQUIRED_DIMENSIONS,
    REQUIRED_IDS,
    Dimension,
)
from starcube.operators.frames import union_all
from starcube.operators.joins import prefilter_lookup_table
from starcube.plans.concurrency import run_concurrently
from starcube.sources import scratch
from starcube.sources.tables import Star, TableFolder, open_star
from starcube.sources.warehouse import Warehouse


def stored_table(
    spark: SparkSession, source: str | Star, name: str = FACT_TABLE
) -> DataFrame:
    """Read a star schema table by name."""
    return open_star(spark, source).table(name)


def reopened_star(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the star schema into a new warehouse, reopen it, and return its table row counts."""
    warehouse = trial_copy(spark, folder)
    return count_table_rows(Warehouse(spark, warehouse.database, warehouse.location))


def appended_products(spark: SparkSession, folder: str) -> DataFrame:
    """Append the star's product members to a new warehouse's table, and read that table back."""
    warehouse = Warehouse.for_trial(spark)
    warehouse.append_members(PRODUCT, TableFolder(spark, folder).members(PRODUCT))
    return warehouse.members(PRODUCT)


def parsed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each staged row's product and bag values as 32-bit integers, or null if invalid."""
    count_cols = (parse_int(col(name)).alias(name) for name in PRODUCT.key + BAGS.key)
    return read_staged_rows(spark, folder).select("batch_id", *count_cols)


def typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid rows with the star schema's types and column names."""
    return get_loadable_rows(read_staged_rows(spark, folder), "batch_id")


def region_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each staged row's region id by name, returning null if there is no match."""
    return _lookup_stored_ids(
        read_staged_with_row_id(spark, folder), TableFolder(spark, folder), REGION
    )


def product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each staged row's product id by composite key, returning null if there is no match.

    A key value that is not a 32-bit integer becomes null, so its row does not match.
    """
    keys_df = convert_natural_keys(
        read_staged_with_row_id(spark, folder), PRODUCT, "batch_id", "row_id"
    )
    return _lookup_stored_ids(keys_df, TableFolder(spark, folder), PRODUCT)


def unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct staged product keys that are not yet in the product dimension."""
    keys_df = get_candidate_keys(read_staged_rows(spark, folder), PRODUCT)
    existing_df = prefilter_lookup_table(
        TableFolder(spark, folder).members(PRODUCT), keys_df, PRODUCT.key
    )
    return keys_df.distinct().join(existing_df, list(PRODUCT.key), "left_anti")


def resolved_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids and measures of the valid rows whose five dimension members all exist."""
    star = TableFolder(spark, folder)
    resolved_df = members.resolve_ids(
        materialize_loadable_rows(spark, folder), star, row_id="row_id"
    )
    return resolved_df.where(all_not_null(REQUIRED_IDS)).select(
        "batch_id", *REQUIRED_IDS, *MEASURES
    )


def added_bags(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the staged bag keys into a copy of their dimension, and return the inserted keys."""
    merged_df = merge_into_dimension_copies(spark, folder, BAGS)[BAGS]
    return merged_df.where(isnull("stored_id")).select(*BAGS.key)


def filled_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Populate a new star's five dimensions from the valid rows, and return their natural keys."""
    warehouse = Warehouse.for_trial(spark)
    with scratch.temporary_folder(spark, "load") as scratch_folder:
        valid_df = scratch.materialize(typed_rows(spark, folder), scratch_folder)
        load_dimension = partial(
            members.MemberLoader(warehouse, scratch_folder).add, valid_df
        )
        run_concurrently(
            spark,
            *(partial(load_dimension, dimension) for dimension in REQUIRED_DIMENSIONS)
        )
    return union_all(
        warehouse.members(dimension).select(inline(array(key_as_text(dimension))))
        for dimension in REQUIRED_DIMENSIONS
    )


def facts_of_known_members(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return facts using copies of the existing dimensions, without inserting members."""
    warehouse = Warehouse.for_trial(spark)
    job.copy_dimensions(TableFolder(spark, folder), warehouse, *REQUIRED_DIMENSIONS)
    job.load(
        read_staged_rows(spark, folder), warehouse, job.LoadOptions(add_members=False)
    )
    return warehouse.facts().select(*REQUIRED_IDS, *MEASURES, "sale_year")


def _lookup_stored_ids(rows: DataFrame, star: Star, dimension: Dimension) -> DataFrame:
    resolved_df = members.resolve_ids(rows, star, [dimension], row_id="row_id")
    return resolved_df.select("batch_id", *dimension.key, dimension.id)
