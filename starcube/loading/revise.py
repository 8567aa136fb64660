"""Loads that revise earlier loads: replaying quarantined rows and upserting corrected reports.

Each is a single commit to the load log, so it is atomic for readers and a failed run is safe to
retry.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    try_to_date,
)

from starcube.loading import job
from starcube.loading.members import MemberLoader
from starcube.model import (
    CITY,
    MEASURES,
    REQUIRED_DIMENSIONS,
    REQUIRED_IDS,
    REQUIRED_KEYS,
    Dimension,
)
from starcube.operators.frames import union_all
from starcube.operators.id_sets import (
    id_set,
    lookup_sparse,
    filter_not_in_set,
    split_by_key_hash,
)
from starcube.operators.joins import fits_broadcast, lookup
from starcube.operators.numbering import number_rows
from starcube.plans.concurrency import run_concurrently
from starcube.sources import files
from starcube.sources.scratch import materialize, temporary_folder
from starcube.sources.warehouse import QUARANTINE, LoadLogEntry, Warehouse


def replay(warehouse: Warehouse) -> LoadLogEntry:
    """Load the rows quarantined for a missing dimension member whose members now all exist.

    No members are inserted. Rows that are still unresolved, or were rejected for any other reason,
    stay quarantined. Unresolved rows whose load or year has been overwritten are discarded.
    """
    unresolved_df = warehouse.table(QUARANTINE).where("reason = 'unresolved'")
    with_year_df = unresolved_df.withColumn(
        "sale_year", F.year(try_to_date("sale_date"))
    )
    current_df = with_year_df.where(warehouse.last_load().current_rows())
    pending_load = job.prepare_load(
        current_df, warehouse, job.LoadOptions(add_members=False)
    )
    return warehouse.commit(replace(pending_load, last_replay=pending_load.load_no))


def upsert(
    staged_df: DataFrame, warehouse: Warehouse, revised_folder: str | None = None
) -> LoadLogEntry:
    """Update the measures of facts that match a staged report, and insert the unmatched reports.

    A report is identified by its date, type, region, product and bag keys. Duplicates are resolved
    by highest batch, then largest volume, then highest price. Updated facts keep their ids, and
    only year partitions with updates are rewritten. Reapplying the same rows changes no facts.

    If `revised_folder` is set, each updated fact's `sale_id` and previous measures are written to it.
    """
    pending_load = warehouse.next_load()
    with temporary_folder(warehouse.spark, "upsert") as folder:
        validated_df = job.validate_staged_rows(staged_df).withColumn(
            "sale_id", monotonically_increasing_id()
        )
        validated_df = materialize(validated_df, folder)
        loader = MemberLoader(warehouse, folder, pending_load.highest_ids)
        resolved_df = loader.with_ids(
            validated_df.where(isnull("reason")), REQUIRED_DIMENSIONS
        )
        reports_df = _get_latest_reports(resolved_df, folder)
        existing_df = _with_canonical_ids(warehouse.facts(), loader.consulted, folder)
        matched_df = _match_facts_to_reports(existing_df, reports_df, folder)

        unmatched_df = filter_not_in_set(
            reports_df, "report_no", id_set(matched_df, "report_no", folder)
        )
        inserts_df, last_sale_id = number_rows(
            unmatched_df.select(*REQUIRED_IDS, "sale_date", "latest.*"),
            "sale_id",
            after=pending_load.highest_ids.get("sale_id", 0),
            folder=folder,
        )
        if CITY in job.get_target_dimensions(staged_df):
            inserts_df = loader.with_ids(inserts_df, [CITY])

        new_measures = struct(*(f"latest.{name}" for name in MEASURES))
        updates_df = matched_df.where(struct(*MEASURES) != new_measures)
        affected_years, rewritten_df = _apply_revisions(
            warehouse.facts(), updates_df, folder
        )
        job.write_load(
            warehouse,
            pending_load,
            union_all([rewritten_df, job.to_fact_rows(inserts_df)]),
            validated_df,
        )
        if revised_folder:
            files.write_output(updates_df.select("sale_id", *MEASURES), revised_folder)
    pending_load = pending_load.with_ids(loader.last_ids | {"sale_id": last_sale_id})
    return warehouse.commit(pending_load.rewriting(affected_years))


def _get_latest_reports(resolved_df: DataFrame, folder: str) -> DataFrame:
    """Deduplicate to one row per report, with its ids, `latest` values and a unique `report_no`."""
    latest_values = F.max(
        struct("batch_id", "total_volume", "average_price", "city_name")
    )
    reports_df = resolved_df.groupBy(*REQUIRED_KEYS, *REQUIRED_IDS).agg(
        latest_values.alias("latest")
    )
    return materialize(
        reports_df.withColumn("report_no", monotonically_increasing_id()), folder
    )


def _with_canonical_ids(
    facts_df: DataFrame, existing_members: Mapping[Dimension, DataFrame], folder: str
) -> DataFrame:
    """Remap foreign keys to the lowest id per natural key, matching the ids reports resolve to."""

    def find_duplicate_members(dimension: Dimension) -> DataFrame:
        members_df = existing_members[dimension]
        key_columns = dimension.key
        min_id = F.min(dimension.id).alias("lowest")
        duplicate_keys_df = (
            members_df.groupBy(*key_columns)
            .agg(min_id, count("*").alias("n"))
            .where("n > 1")
        )
        duplicates_df = members_df.join(duplicate_keys_df, list(key_columns)).where(
            f"{dimension.id} > lowest"
        )
        return materialize(
            duplicates_df.select(dimension.id, "lowest").distinct(), folder
        )

    duplicate_dfs = run_concurrently(
        facts_df.sparkSession,
        *(partial(find_duplicate_members, dim) for dim in existing_members),
    )
    for dim, duplicates_df in zip(existing_members, duplicate_dfs, strict=True):
        if not duplicates_df.isEmpty():
            facts_df = lookup(facts_df, duplicates_df, [dim.id], "left", "sale_id")
            facts_df = facts_df.withColumn(dim.id, coalesce("lowest", dim.id)).drop(
                "lowest"
            )
    return facts_df


def _match_facts_to_reports(
    facts_df: DataFrame, reports_df: DataFrame, folder: str
) -> DataFrame:
    """Join facts to reports on the five dimension ids, keeping the measures from both sides."""
    # Skip reports with new members: their ids exceed any id in the facts, so they cannot match.
    max_ids = facts_df.agg(*map(F.max, REQUIRED_IDS)).first()
    for id_column, max_id in zip(REQUIRED_IDS, max_ids, strict=True):
        reports_df = reports_df.where(col(id_column) <= lit(max_id))
    if not fits_broadcast(reports_df):
        facts_df, _ = split_by_key_hash(facts_df, reports_df, REQUIRED_IDS, folder)
    matched_df = lookup(facts_df, reports_df, REQUIRED_IDS, row_id="sale_id")
    columns = ("sale_id", "sale_year", *MEASURES, "report_no", "latest")
    return materialize(matched_df.select(*columns), folder)


def _apply_revisions(
    facts_df: DataFrame, updates_df: DataFrame, folder: str
) -> tuple[list[int], DataFrame]:
    """Return the years with changed measures, and all their facts with the updates applied."""
    affected_years = [
        year for (year,) in updates_df.select("sale_year").distinct().collect()
    ]
    affected_df = facts_df.where(col("sale_year").isin(affected_years))
    new_values_df = updates_df.select("sale_id", "latest")
    joined_df = lookup_sparse(
        affected_df, new_values_df, ["sale_id"], "sale_id", folder
    )
    return affected_years, joined_df.withColumns(
        {name: coalesce(f"latest.{name}", name) for name in MEASURES}
    )
