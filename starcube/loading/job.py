"""Load job: convert staged rows, insert their dimension members, and commit their facts.

Members are written before the facts that reference them, and facts become visible only on commit.
If a run fails in between, readers see only unreferenced members, which a retry reuses.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    to_json,
    when,
    xxhash64,
)

from starcube.functions.columns import all_not_null
from starcube.loading.convert import to_batch_schema, convert_fields
from starcube.loading.members import MemberLoader, resolve_ids
from starcube.model import (
    BATCH_TYPES,
    CITY,
    DATE,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_IDS,
    MEASURES,
    REQUIRED_DIMENSIONS,
    REQUIRED_IDS,
    REQUIRED_KEYS,
    Dimension,
)
from starcube.operators.frames import require_columns
from starcube.operators.id_sets import id_set, filter_not_in_set
from starcube.operators.joins import lookup, materialize_if_large
from starcube.operators.numbering import number_rows
from starcube.plans.concurrency import run_concurrently
from starcube.sources import files, scratch
from starcube.sources.staged import read_staged_csv
from starcube.sources.tables import Star
from starcube.sources.warehouse import LoadLogEntry, Warehouse

LOAD_MODES = ("append", "overwrite")
# Sort order for assigning deterministic fact ids.
FACT_SORT_COLUMNS = ("batch_id", *REQUIRED_KEYS, *MEASURES)


@dataclass(frozen=True)
class LoadOptions:
    """Options that control how a load handles staged rows and existing facts.

    name: idempotency key. A named load is committed at most once, which makes retries safe.
        Reusing a committed name with different rows raises an error.
    mode: "append" adds facts without deduplicating; "overwrite" replaces the existing facts.
    year: load only the rows dated in this year, and overwrite only that year's facts.
    whole_batches: reject the entire batch if any of its rows is invalid.
    add_members: if false, leave the dimensions unchanged and quarantine rows with unknown members.
    fold_regions: match regions case- and accent-insensitively when adding members.
    repeatable_ids: sort before assigning ids, so they do not depend on input order or partitioning.
    """

    name: str | None = None
    mode: str = "append"
    year: int | None = None
    whole_batches: bool = False
    add_members: bool = True
    fold_regions: bool = False
    repeatable_ids: bool = False

    def __post_init__(self) -> None:
        if self.mode not in LOAD_MODES:
            raise ValueError(f"unknown mode {self.mode!r}; choose from {LOAD_MODES}")
        if self.fold_regions and not self.add_members:
            raise ValueError("regions can be folded only when members may be added")


DEFAULT_LOAD_OPTIONS = LoadOptions()


def load(
    staged_df: DataFrame,
    warehouse: Warehouse,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> LoadLogEntry:
    """Load valid staged rows as facts and quarantine the rest.

    A fact references the city dimension if its row has a non-empty `city_name`.
    """
    if not options.name:
        return warehouse.commit(prepare_load(staged_df, warehouse, options))
    fingerprint = _compute_fingerprint(staged_df)
    committed_load = warehouse.find_load(options.name)
    if committed_load is None:
        pending_load = prepare_load(staged_df, warehouse, options)
        return warehouse.commit(replace(pending_load, fingerprint=fingerprint))
    if committed_load.fingerprint not in (None, fingerprint):
        raise ValueError(
            f"{options.name!r} was loaded with other rows; these need a new name"
        )
    return committed_load


def load_staged_folder(
    spark: SparkSession,
    staged_folder: str,
    warehouse: Warehouse,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> LoadLogEntry:
    """Load the staged CSV files in a folder."""
    return load(read_staged_csv(spark, staged_folder), warehouse, options)


def prepare_load(
    staged_df: DataFrame,
    warehouse: Warehouse,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> LoadLogEntry:
    """Write a load without committing it. Its facts stay invisible until `Warehouse.commit`."""
    if options.whole_batches:
        require_columns(staged_df, ["batch_id"])
    spark = warehouse.spark
    pending_load = warehouse.next_load(options.name)
    dimensions = get_target_dimensions(staged_df)

    with scratch.temporary_folder(spark, "load") as folder:
        # Assigning ids materializes the converted rows, so later steps do not re-parse the input.
        validated_df, last_sale_id = number_rows(
            validate_staged_rows(staged_df, options),
            "sale_id",
            order=(*FACT_SORT_COLUMNS, "city_name") if options.repeatable_ids else (),
            after=pending_load.highest_ids.get("sale_id", 0),
            folder=folder,
        )
        if options.whole_batches:
            validated_df = _reject_invalid_batches(validated_df, folder)
        if options.add_members:
            loader = MemberLoader(
                warehouse, folder, pending_load.highest_ids, options.repeatable_ids
            )
            accepted_df = validated_df.where(isnull("reason"))
            facts_df = loader.with_ids(accepted_df, dimensions, options.fold_regions)
            pending_load = pending_load.with_ids(loader.last_ids)
        else:
            facts_df, validated_df = _split_unresolved_rows(
                validated_df, warehouse, dimensions, folder
            )
        write_load(warehouse, pending_load, to_fact_rows(facts_df), validated_df)
    pending_load = pending_load.with_ids({"sale_id": last_sale_id})
    return (
        pending_load.replacing(options.year)
        if options.mode == "overwrite"
        else pending_load
    )


def copy_dimensions(source: Star, warehouse: Warehouse, *dimensions: Dimension) -> None:
    """Copy dimensions from another star schema, preserving ids. The target tables must be empty."""
    non_empty_tables = [
        dim.table for dim in dimensions if files.count_files(warehouse.members(dim))
    ]
    if non_empty_tables:
        raise ValueError(
            f"{warehouse.database} already has members in {non_empty_tables}"
        )

    def copy_dimension(dimension: Dimension) -> None:
        warehouse.append_members(dimension, source.members(dimension))

    run_concurrently(
        warehouse.spark,
        *(partial(copy_dimension, dimension) for dimension in dimensions),
    )


def import_star(
    source: Star, warehouse: Warehouse, dimensions: tuple[Dimension, ...] = DIMENSIONS
) -> LoadLogEntry:
    """Import an existing star schema into an empty warehouse as its first load, preserving ids.

    Facts are written partitioned by year. Their maximum ids are recorded so that an orphaned
    foreign key is never assigned to a new member.
    """
    pending_load = warehouse.next_load()
    if pending_load.follows:
        raise ValueError(f"{warehouse.database} already has facts")

    facts_df = source.facts().select(
        *FACT_COLUMNS, lit(None).cast("bigint").alias("batch_id")
    )
    years_df = source.members(DATE).select(
        DATE.id, F.year("sale_date").alias("sale_year")
    )
    max_ids_df = facts_df.agg(
        *(greatest(F.max(name), lit(0)).alias(name) for name in FACT_IDS)
    )
    facts_with_year_df = lookup(facts_df, years_df, [DATE.id], "left", row_id="sale_id")
    max_ids, *_ = run_concurrently(
        warehouse.spark,
        max_ids_df.first,
        partial(copy_dimensions, source, warehouse, *dimensions),
        partial(warehouse.write_facts, pending_load, facts_with_year_df),
    )
    return warehouse.commit(pending_load.with_ids(max_ids.asDict()))


def validate_staged_rows(
    staged_df: DataFrame, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> DataFrame:
    """Convert staged rows and flag invalid ones in the `reason` column.

    The `staged` column keeps the raw values of rows that may be quarantined.
    """
    city_col = nullif("city_name", lit("")).alias("city_name")
    df = convert_fields(
        to_batch_schema(staged_df),
        "batch_id",
        city_col,
        struct(*BATCH_TYPES).alias("staged"),
    )
    if options.year is not None:
        df = df.where(isnull("sale_date") | (F.year("sale_date") == options.year))

    is_invalid = col("bad_columns") != ""
    if options.add_members and not options.whole_batches:
        df = df.withColumn("staged", when(is_invalid, col("staged")))
    df = df.withColumn("reason", when(is_invalid, "unloadable"))
    return df.withColumnRenamed("type_encoded", "type_name")


def get_target_dimensions(staged_df: DataFrame) -> tuple[Dimension, ...]:
    """Return the dimensions to load, including city only if the input has a `city_name` column."""
    return DIMENSIONS if "city_name" in staged_df.columns else REQUIRED_DIMENSIONS


def to_fact_rows(resolved_df: DataFrame) -> DataFrame:
    """Add `sale_year` to resolved rows, plus a null city id if that column is missing."""
    if CITY.id not in resolved_df.columns:
        resolved_df = resolved_df.withColumn(CITY.id, lit(None).cast("bigint"))
    return resolved_df.withColumn("sale_year", F.year("sale_date"))


def write_load(
    warehouse: Warehouse,
    pending_load: LoadLogEntry,
    facts_df: DataFrame,
    validated_df: DataFrame,
) -> None:
    """Write a load's facts and quarantine the rejected rows in `validated_df`."""
    rejected_df = validated_df.where(isnotnull("reason")).select(
        "staged.*", "reason", "bad_columns"
    )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.write_facts, pending_load, facts_df),
        partial(warehouse.write_quarantine, pending_load, rejected_df),
    )


def _compute_fingerprint(staged_df: DataFrame) -> str:
    """Return an order-independent fingerprint: the row count and the sum of the row hashes."""
    row_hash = xxhash64(to_json(struct(*BATCH_TYPES))).cast("decimal(28,0)")
    row_count, hash_sum = (
        to_batch_schema(staged_df).agg(count("*"), F.sum(row_hash)).first()
    )
    return f"{row_count}:{hash_sum or 0}"


def _reject_invalid_batches(df: DataFrame, folder: str) -> DataFrame:
    invalid_batches_df = df.where(isnotnull("reason")).select("batch_id").distinct()
    rejections_df = materialize_if_large(
        invalid_batches_df.withColumn("refusal", lit("refused_batch")), folder
    )
    flagged_df = lookup(df, rejections_df, ["batch_id"], "left", row_id="sale_id")
    return flagged_df.withColumn("reason", coalesce("reason", "refusal")).drop(
        "refusal"
    )


def _split_unresolved_rows(
    df: DataFrame, star: Star, dimensions: tuple[Dimension, ...], folder: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into facts whose required members all exist and rejected rows with a `reason`.

    The raw staged values are kept out of the joins. Any row that did not become a fact is rejected.
    """
    resolved_df = resolve_ids(
        df.where(isnull("reason")), star, dimensions, folder, "sale_id"
    )
    columns = (
        "sale_id",
        *(dim.id for dim in dimensions),
        *MEASURES,
        "batch_id",
        "sale_date",
    )
    facts_df = scratch.materialize(
        resolved_df.where(all_not_null(REQUIRED_IDS)).select(*columns), folder
    )
    rejected_df = filter_not_in_set(df, "sale_id", id_set(facts_df, "sale_id", folder))
    return facts_df, rejected_df.withColumn(
        "reason", coalesce("reason", lit("unresolved"))
    )
