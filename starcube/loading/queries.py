"""Load queries over a folder of tables: `staged_sales` and, for incremental loads, the star schema.

Loads write to a trial warehouse in scratch storage, so the source tables are never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from starcube.functions.columns import all_not_null
from starcube.functions.numbers import exact_sum
from starcube.loading import job, members, preflight, revise
from starcube.loading.convert import (
    get_candidate_keys,
    convert_fields,
    get_loadable_rows,
)
from starcube.loading.job import LoadOptions
from starcube.loading.trial import (
    summarize_batch_outcomes,
    merge_into_dimension_copies,
    materialize_loadable_rows,
    read_staged_rows,
    count_table_rows,
    trial_copy,
)
from starcube.model import (
    BAGS,
    DATE,
    FACT_TABLE,
    MEASURES,
    PRODUCT,
    REGION,
    REQUIRED_DIMENSIONS,
    REQUIRED_IDS,
    REQUIRED_KEYS,
    TYPE,
)
from starcube.operators.frames import union_all
from starcube.operators.id_sets import id_set, with_membership_flag
from starcube.operators.numbering import number_rows
from starcube.plans.cube import Cube
from starcube.sources.scratch import (
    materialize,
    create_scratch_folder,
    temporary_folder,
)
from starcube.sources.tables import TableFolder, read_table
from starcube.sources.warehouse import QUARANTINE, Warehouse


def coerce_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Cast every staged row to the star schema's types and list the fields that fail validation."""
    return convert_fields(read_staged_rows(spark, folder), "batch_id")


def resolve_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the five dimension ids of each valid row, returning null for missing members."""
    valid_df = materialize_loadable_rows(spark, folder)
    is_resolved = all_not_null(REQUIRED_IDS).alias("resolved")
    return members.resolve_ids(
        valid_df, TableFolder(spark, folder), row_id="row_id"
    ).select(
        "batch_id", "sale_date", "region_name", *MEASURES, *REQUIRED_IDS, is_resolved
    )


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive ids to the valid rows, starting above the existing maximum.

    The ids are deterministic across runs and input partitionings.
    """
    max_sale_id = members.get_max_id(read_table(spark, folder, FACT_TABLE), "sale_id")
    valid_df = materialize_loadable_rows(spark, folder)
    numbered = number_rows(
        valid_df, "sale_id", order=job.FACT_SORT_COLUMNS, after=max_sale_id
    )
    return numbered.rows.select("sale_id", *job.FACT_SORT_COLUMNS)


def new_members(spark: SparkSession, folder: str) -> DataFrame:
    """Count the members each batch would add to each dimension, without loading anything."""
    valid_df = materialize_loadable_rows(spark, folder)
    return preflight.count_new_members(valid_df, TableFolder(spark, folder))


def already_loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows per batch that are already loaded, which an append would duplicate."""
    with temporary_folder(spark, "reconcile") as scratch_folder:
        valid_df = materialize_loadable_rows(spark, folder, scratch_folder)
        return materialize(
            preflight.reconcile(valid_df, TableFolder(spark, folder), scratch_folder)
        )


def approx_dimension_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate growth by batch of a new star's two high-cardinality dimensions, product and bag."""
    return preflight.estimate_growth(
        get_loadable_rows(read_staged_rows(spark, folder), "batch_id")
    )


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Merge staged dates, types and regions into copies of their dimensions; return the members."""
    return union_all(
        merged_df.toDF(
            "table_name", "natural_key", "stored_id", "member_id"
        ).withColumn("natural_key", col("natural_key").cast("string"))
        for merged_df in merge_into_dimension_copies(
            spark, folder, DATE, TYPE, REGION
        ).values()
    )


def insert_ignore_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Merge staged product and bag keys into copies of their dimensions; return the members."""
    return union_all(
        merged_df.toDF(
            "table_name", "value_1", "value_2", "value_3", "stored_id", "member_id"
        )
        for merged_df in merge_into_dimension_copies(
            spark, folder, PRODUCT, BAGS
        ).values()
    )


def load_regions_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Match staged regions to members case- and accent-insensitively, inserting missing ones."""
    warehouse = Warehouse.for_trial(spark)
    job.copy_dimensions(TableFolder(spark, folder), warehouse, REGION)
    names_df = get_candidate_keys(read_staged_rows(spark, folder), REGION, "batch_id")
    spellings_df = members.MemberLoader(warehouse).add_regions_folded(names_df)
    return spellings_df.withColumnRenamed("region_id", "member_id")


def load_star_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Append the staged rows to a copy of the star schema, and return all facts denormalized.

    `stored_sale_id` is the unchanged id of an existing fact, or null for a new fact.
    """
    # Reopen the copy as any later run of the loader would. This does not modify the data.
    warehouse = Warehouse(spark, trial_copy(spark, folder).database)
    committed_load = job.load(read_staged_rows(spark, folder), warehouse)
    stored_id = when(col("load_no") < committed_load.load_no, col("sale_id")).alias(
        "stored_sale_id"
    )
    denormalized_df = warehouse.flatten(REQUIRED_DIMENSIONS)
    return denormalized_df.select("sale_id", stored_id, *REQUIRED_KEYS, *MEASURES)


def load_star_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate failure recovery: abandon a load just before its commit, then rerun it.

    Returns the fact count, distinct member counts and volume per region and year, which must match
    those of an uninterrupted load.
    """
    warehouse = Warehouse.for_trial(spark)
    staged_df = read_staged_rows(spark, folder)
    options = LoadOptions(name="recovery rehearsal")
    job.prepare_load(staged_df, warehouse, options)
    if not warehouse.facts().isEmpty():
        raise RuntimeError(
            "readers can see the facts of a load that was never committed"
        )

    reopened_warehouse = Warehouse(spark, warehouse.database)
    job.load(staged_df, reopened_warehouse, options)
    levels = ("region_name", "sale_year")
    return (
        Cube(reopened_warehouse)
        .by(*levels)
        .facts()
        .groupBy(*levels)
        .agg(
            count("*").alias("facts"),
            count_distinct(PRODUCT.id).alias("products"),
            count_distinct(BAGS.id).alias("bags"),
            exact_sum("total_volume").alias("total_volume"),
        )
    )


def load_star_rerun(
    spark: SparkSession,
    folder: str,
    modes: tuple[str, ...] = ("append", "append", "overwrite"),
) -> DataFrame:
    """Load the same rows into a new star once per mode, and count table rows after each run.

    Appending duplicates the facts and overwriting does not. Dimensions change only on the first run.
    """
    warehouse = Warehouse.for_trial(spark)
    staged_df = read_staged_rows(spark, folder)
    row_count_dfs = []
    for run_no, mode in enumerate(modes, start=1):
        job.load(staged_df, warehouse, LoadOptions(mode=mode))
        row_count_dfs.append(
            materialize(count_table_rows(warehouse)).select(
                lit(run_no).alias("run_no"), "*"
            )
        )
    return union_all(row_count_dfs)


def reload_year(spark: SparkSession, folder: str, year: int = 2018) -> DataFrame:
    """Overwrite one year in a copy of the star with its staged rows, and return totals per year."""
    warehouse = trial_copy(spark, folder)
    committed_load = job.load(
        read_staged_rows(spark, folder),
        warehouse,
        LoadOptions(mode="overwrite", year=year),
    )
    return (
        warehouse.facts()
        .groupBy("sale_year")
        .agg(
            count("*").alias("facts"),
            count_if(col("load_no") == committed_load.load_no).alias("new_facts"),
            exact_sum("total_volume").alias("total_volume"),
        )
    )


def load_batches_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Load each batch all-or-nothing into a new star schema, and return a summary per batch."""
    warehouse = Warehouse.for_trial(spark)
    committed_load = job.load(
        read_staged_rows(spark, folder), warehouse, LoadOptions(whole_batches=True)
    )
    return summarize_batch_outcomes(warehouse, committed_load.load_no).select(
        "batch_id",
        "staged_rows",
        col("unloadable_rows").alias("bad_rows"),
        (col("unloadable_rows") == 0).alias("accepted"),
        col("appended_rows").alias("facts"),
        col("appended_volume").alias("total_volume"),
    )


def load_facts_known_members(spark: SparkSession, folder: str) -> DataFrame:
    """Append only rows whose members exist to a copy of the star, and summarize each batch."""
    warehouse = trial_copy(spark, folder)
    committed_load = job.load(
        read_staged_rows(spark, folder), warehouse, LoadOptions(add_members=False)
    )
    return summarize_batch_outcomes(warehouse, committed_load.load_no)


def replay_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate late-arriving dimension members and quarantine replays on a copy of the star.

    Run 1 loads the rows whose members exist. Run 2 replays the quarantine after the missing dates,
    products and bags are inserted, run 3 does so after the regions are, and run 4 must be a no-op.
    Returns every valid row with its `sale_id` and `run_no`, both null if the row is still
    quarantined because of an unknown type.
    """
    warehouse = trial_copy(spark, folder)
    staged_df = read_staged_rows(spark, folder)
    first_load = job.load(staged_df, warehouse, LoadOptions(add_members=False))
    with temporary_folder(spark, "members") as scratch_folder:
        valid_df = materialize_loadable_rows(spark, folder, scratch_folder)
        for dimensions_to_load in ((DATE, PRODUCT, BAGS), (REGION,), ()):
            for dimension in dimensions_to_load:
                members.MemberLoader(warehouse, scratch_folder).add(valid_df, dimension)
            revise.replay(warehouse)
    facts_df = warehouse.flatten_where(
        col("load_no") >= first_load.load_no, REQUIRED_DIMENSIONS
    )
    loaded_df = facts_df.withColumn("run_no", col("load_no") - first_load.follows)
    quarantined_df = get_loadable_rows(warehouse.table(QUARANTINE))
    return union_all([loaded_df, quarantined_df]).select(
        "sale_id", "run_no", *REQUIRED_KEYS, *MEASURES
    )


def upsert_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged rows into a copy of the star, and return every fact with its outcome."""
    warehouse = trial_copy(spark, folder)
    revised_folder = create_scratch_folder(spark, "revised") + "/facts"
    is_existing = col("sale_id") <= warehouse.last_load().highest_ids["sale_id"]
    revise.upsert(read_staged_rows(spark, folder), warehouse, revised_folder)
    updated_ids = id_set(spark.read.parquet(revised_folder), "sale_id")
    facts_df = with_membership_flag(
        warehouse.facts(), "sale_id", updated_ids, "is_revised", "sale_id"
    )
    outcome = when(~is_existing, "inserted").when(col("is_revised"), "updated")
    return warehouse.flatten(REQUIRED_DIMENSIONS, facts=facts_df).select(
        "sale_id",
        when(is_existing, col("sale_id")).alias("stored_sale_id"),
        outcome.otherwise("unchanged").alias("outcome"),
        *REQUIRED_KEYS,
        *MEASURES,
    )
