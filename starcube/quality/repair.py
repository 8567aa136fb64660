"""Repair a corrupted star schema by writing a corrected copy to a new warehouse.

The source is never modified, and the repaired facts are committed atomically, so readers never see
a partial repair. Rows not listed in the audit log keep their ids and values.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, struct

from starcube.functions.columns import any_of, first_match
from starcube.functions.text import fold_name
from starcube.loading.job import import_star
from starcube.model import DIMENSIONS, FACT_COLUMNS, FACT_TABLE, REGION, Dimension
from starcube.operators.frames import union_all
from starcube.operators.id_sets import (
    filter_in_set,
    id_set,
    lookup_sparse,
    with_membership_flag,
    filter_not_in_set,
)
from starcube.operators.joins import fits_broadcast, lookup
from starcube.plans.concurrency import run_concurrently
from starcube.sources import files
from starcube.sources.scratch import materialize, temporary_folder
from starcube.sources.tables import Star, open_star
from starcube.sources.warehouse import Warehouse


def repair(source: Star, target: Warehouse) -> DataFrame:
    """Write a repaired copy of `source` to the empty warehouse `target` and return the audit log.

    In order: regions that differ only in case or accents are 'merged' into the lowest id and their
    facts 'moved'; a fact with a broken foreign key is 'dangling'; a duplicate of a fact with a
    lower id is a 'copy'; a member left unreferenced is 'unused'. The audit log and the removed
    facts are written to the warehouse's `repair_changes` and `repair_quarantine` folders.
    """
    spark = source.spark
    if target.last_load().load_no:
        raise ValueError(f"{target.database} already has facts")
    with temporary_folder(spark, "repair") as folder:
        regions_df = _with_canonical_region_ids(source.members(REGION), folder)
        facts_df = _assign_repair_actions(source, regions_df, folder)
        is_removed = col("action").isin("dangling", "copy").eqNullSafe(True)
        valid_df = facts_df.where(~is_removed).withColumn(
            REGION.id, coalesce("kept_id", REGION.id)
        )

        tables = {FACT_TABLE: valid_df.select(*FACT_COLUMNS)}
        audit_dfs = [
            _to_audit_rows(
                facts_df.where(isnotnull("action")),
                FACT_TABLE,
                "sale_id",
                col("action"),
            ),
            _to_audit_rows(
                regions_df.where("region_id > kept_id"),
                REGION.table,
                REGION.id,
                lit("merged"),
            ),
        ]
        members = {dim: source.members(dim) for dim in DIMENSIONS}
        members[REGION] = regions_df.where("region_id = kept_id").drop("kept_id")
        jobs = (
            partial(id_set, members[d], d.id, folder, but=valid_df) for d in DIMENSIONS
        )
        for dim, unused_ids in zip(
            DIMENSIONS, run_concurrently(spark, *jobs), strict=True
        ):
            tables[dim.table] = filter_not_in_set(
                members[dim].dropna(subset=dim.id), dim.id, unused_ids
            )
            null_id_df = members[dim].where(isnull(dim.id))
            unused_df = filter_in_set(members[dim], dim.id, unused_ids).unionByName(
                null_id_df
            )
            unused_df = unused_df.withColumn("kept_id", lit(None))
            audit_dfs.append(
                _to_audit_rows(unused_df, dim.table, dim.id, lit("unused"))
            )

        repaired_star = _RepairedStar(spark, tables)
        if not all(
            ids.isEmpty() for ids in _dangling_ids(repaired_star, folder).values()
        ):
            raise RuntimeError("the repaired star has a broken foreign key")
        quarantine_df = facts_df.where(is_removed).select(
            *FACT_COLUMNS, col("action").alias("reason")
        )
        files.write_output(quarantine_df, f"{target.location}/repair_quarantine")
        files.write_output(union_all(audit_dfs), f"{target.location}/repair_changes")
        import_star(repaired_star, target)
    return spark.read.parquet(f"{target.location}/repair_changes")


def repair_star(spark: SparkSession, source: str | Star) -> DataFrame:
    """Repair the star schema into a trial warehouse and list each changed fact and member."""
    return repair(open_star(spark, source), Warehouse.for_trial(spark))


class _RepairedStar(Star):
    """A star schema backed by repaired DataFrames that have not been written yet."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        super().__init__(spark)
        self._tables = tables

    def table(self, name: str) -> DataFrame:
        return self._tables[name]


def _with_canonical_region_ids(regions_df: DataFrame, folder: str) -> DataFrame:
    folded_df = materialize(
        regions_df.withColumn("folded", fold_name(col("region_name"))), folder
    )
    canonical_df = folded_df.groupBy("folded").agg(F.min(REGION.id).alias("kept_id"))
    kept_id = coalesce("kept_id", REGION.id).alias("kept_id")
    mapped_df = lookup(folded_df, canonical_df, ["folded"], "left", REGION.id)
    return materialize(mapped_df.select(*regions_df.columns, kept_id), folder)


def _dangling_ids(star: Star, folder: str) -> dict[Dimension, DataFrame]:
    """Return, per dimension, the set of foreign key values that have no matching member."""
    facts_df = star.facts()
    jobs = (
        partial(id_set, facts_df, d.id, folder, but=star.members(d)) for d in DIMENSIONS
    )
    return dict(zip(DIMENSIONS, run_concurrently(star.spark, *jobs), strict=True))


def _flag_facts(star: Star, regions_df: DataFrame, folder: str) -> DataFrame:
    """Add `is_dangling` and `kept_region` to each fact, materializing large joins for reuse."""
    mapping_df = regions_df.select(REGION.id, col("kept_id").alias("kept_region"))
    facts_df = lookup(star.facts(), mapping_df, [REGION.id], "left", "sale_id")
    if not fits_broadcast(mapping_df):
        facts_df = materialize(facts_df, folder)
    dangling_flags = [lit(False)]
    for dim, ids in _dangling_ids(star, folder).items():
        if not ids.isEmpty():
            facts_df = with_membership_flag(facts_df, dim.id, ids, dim.table, "sale_id")
            facts_df = (
                facts_df if fits_broadcast(ids) else materialize(facts_df, folder)
            )
            dangling_flags.append(col(dim.table))
    return facts_df.select(
        *FACT_COLUMNS, "kept_region", any_of(dangling_flags).alias("is_dangling")
    )


def _assign_repair_actions(star: Star, regions_df: DataFrame, folder: str) -> DataFrame:
    """Return the original facts with their repair `action` and the surviving id in `kept_id`."""
    dedup_cols = (
        col("kept_region" if n == REGION.id else n).alias(n) for n in FACT_COLUMNS[1:]
    )
    facts_df = _flag_facts(star, regions_df, folder).withColumn(
        "mended", struct(*dedup_cols)
    )
    valid_df = facts_df.where("NOT is_dangling")
    counts_df = valid_df.groupBy("mended").agg(
        F.min("sale_id").alias("first"), count("*").alias("n")
    )
    duplicates_df = materialize(counts_df.where("n > 1"), folder)
    facts_df = lookup_sparse(facts_df, duplicates_df, ["mended"], "sale_id", folder)
    rules = [
        (col("is_dangling"), "dangling", None),
        (col("sale_id") > col("first"), "copy", col("first")),
        (col(REGION.id) != col("kept_region"), "moved", col("kept_region")),
    ]
    action = first_match((cond, name) for cond, name, _ in rules).alias("action")
    kept_id = first_match((cond, survivor_id) for cond, _, survivor_id in rules).alias(
        "kept_id"
    )
    return materialize(facts_df.select(*FACT_COLUMNS, action, kept_id), folder)


def _to_audit_rows(
    rows: DataFrame, table: str, id_column: str, action: Column
) -> DataFrame:
    audit_df = rows.select(lit(table), id_column, action, col("kept_id").cast("bigint"))
    return audit_df.toDF("table_name", "row_id", "action", "kept_id")
