"""Look up and insert dimension members. Existing members are never updated or deleted."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    xxhash64,
)

from starcube.functions.columns import all_not_null
from starcube.functions.text import fold_name
from starcube.model import (
    REGION,
    REQUIRED_DIMENSIONS,
    REQUIRED_IDS,
    REQUIRED_KEYS,
    Dimension,
)
from starcube.operators.frames import union_all
from starcube.operators.joins import (
    lookup,
    lookup_many,
    materialize_if_large,
    prefilter_lookup_table,
)
from starcube.operators.numbering import number_rows
from starcube.plans.concurrency import run_concurrently
from starcube.sources.scratch import materialize
from starcube.sources.tables import Star
from starcube.sources.warehouse import Warehouse


def resolve_ids(
    df: DataFrame,
    star: Star,
    dimensions: Sequence[Dimension] = REQUIRED_DIMENSIONS,
    folder: str | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Add each dimension's surrogate key by natural key lookup, or null if no member matches.

    If several members share a natural key, the lowest id is used to avoid join fan-out. A unique
    `row_id` column lets identical rows be distributed across tasks even if they are in one file.
    """

    def build_id_lookup(dimension: Dimension) -> DataFrame:
        existing_df = prefilter_lookup_table(
            star.members(dimension), df, dimension.key, folder
        )
        return existing_df.groupBy(*dimension.key).agg(
            F.min(dimension.id).alias(dimension.id)
        )

    return lookup_many(
        df, [(build_id_lookup(dim), dim.key) for dim in dimensions], "left", row_id
    )


def find_matching_facts(
    facts_df: DataFrame, df: DataFrame, star: Star, folder: str | None = None
) -> DataFrame:
    """Return the facts that match a row of `df` on all five natural keys, with those keys added.

    The keys are resolved to ids first, so the facts are joined only once and never to a dimension.
    """
    keys_df = df.select(*REQUIRED_KEYS).distinct()
    keys_df = materialize_if_large(
        keys_df.withColumn("key_hash", xxhash64(*REQUIRED_KEYS)), folder
    )
    lookups = [
        (prefilter_lookup_table(star.members(dim), keys_df, dim.key, folder), dim.key)
        for dim in REQUIRED_DIMENSIONS
    ]
    resolved_keys_df = materialize(
        lookup_many(keys_df, lookups, row_id="key_hash").drop("key_hash"), folder
    )
    return lookup(facts_df, resolved_keys_df, REQUIRED_IDS, row_id="sale_id")


def get_max_id(df: DataFrame, column: str, at_least: int | None = None) -> int:
    """Return the maximum of an id column (0 for an empty table), but never less than `at_least`.

    Parquet statistics let the scan skip row groups with no value above `at_least`.
    """
    ids_df = df.select(column)
    candidates_df = ids_df if at_least is None else ids_df.where(col(column) > at_least)
    max_row = candidates_df.orderBy(desc(column)).first()
    return max_row[0] if max_row else at_least or 0


@dataclass(frozen=True)
class MemberLoader:
    """Idempotently inserts missing members into a warehouse's dimensions.

    New ids are consecutive and start above both the existing ids and `highest_ids`, which defaults
    to the maximum ids the load log has recorded for facts. With `repeatable_ids`, ids are assigned
    in natural key order, which requires a sort. Intermediate tables go to the scratch `folder`.
    `last_ids` records the maximum id of each loaded dimension, and `consulted` records the existing
    members that `add` matched against.
    """

    warehouse: Warehouse
    folder: str | None = None
    highest_ids: Mapping[str, int] | None = None
    repeatable_ids: bool = False
    last_ids: dict[str, int] = field(default_factory=dict, init=False)
    consulted: dict[Dimension, DataFrame] = field(default_factory=dict, init=False)

    def add(self, df: DataFrame, dimension: Dimension) -> DataFrame:
        """Insert any new natural keys from `df`, and return each distinct key with its id.

        The facts need only this mapping, so a load joins the dimension table only once.
        """
        key_columns = dimension.key
        keys_df = df.select(*key_columns).where(all_not_null(key_columns))
        existing_df = prefilter_lookup_table(
            self.warehouse.members(dimension), keys_df, key_columns, self.folder
        )
        self.consulted[dimension] = existing_df
        # One aggregation both deduplicates keys and matches them to members. Map-side partial
        # aggregation limits skew from hot keys.
        matched_df = (
            union_all([keys_df.withColumn("wanted", lit(True)), existing_df])
            .groupBy(*key_columns)
            .agg(
                F.min(dimension.id).alias("stored_id"),
                bool_or("wanted").alias("wanted"),
            )
            .where("wanted")
        )
        return self._append_unmatched(matched_df, dimension).select(
            *key_columns, dimension.id
        )

    def with_ids(
        self, df: DataFrame, dimensions: Sequence[Dimension], fold_regions: bool = False
    ) -> DataFrame:
        """Insert missing members into `dimensions` concurrently, and return `df` with their ids.

        `df` must have a `sale_id` column.
        """

        def load_dimension(dimension: Dimension) -> tuple[DataFrame, Sequence[str]]:
            if dimension == REGION and fold_regions:
                spellings_df = self.add_regions_folded(df).select(
                    *REGION.key, REGION.id
                )
                return materialize_if_large(spellings_df, self.folder), REGION.key
            return self.add(df, dimension), dimension.key

        lookups = run_concurrently(
            df.sparkSession, *(partial(load_dimension, dim) for dim in dimensions)
        )
        # Guard against skew: identical rows compress so well that one partition may hold most.
        return lookup_many(df, lookups, "left", row_id="sale_id")

    def add_regions_folded(self, df: DataFrame) -> DataFrame:
        """Insert missing regions, matching names case- and accent-insensitively.

        Each spelling maps to the lowest matching existing id. A new member uses the spelling from
        the lowest `batch_id`. Returns each spelling with its `staged_rows`, `member_name`,
        `stored_id` (null for a new member) and `region_id`.
        """
        spellings_df = df.groupBy("region_name").agg(
            count("*").alias("staged_rows"), F.min("batch_id").alias("first_batch")
        )
        names_df = union_all([spellings_df, self.warehouse.members(REGION)])
        names_df = names_df.withColumn("folded", fold_name(col("region_name")))
        names_df = materialize(names_df, self.folder)

        precedence = struct(
            isnull("region_id"), "region_id", "first_batch", "region_name"
        )
        matched_df = names_df.groupBy("folded").agg(
            F.min("region_id").alias("stored_id"),
            min_by("region_name", precedence).alias("region_name"),
        )
        members_df = self._append_unmatched(matched_df, REGION)
        return lookup(
            names_df.where(isnotnull("staged_rows")).select(
                "folded", "region_name", "staged_rows"
            ),
            members_df.selectExpr(
                "folded", "region_name AS member_name", "stored_id", "region_id"
            ),
            ["folded"],
        ).drop("folded")

    def _append_unmatched(
        self, matched_df: DataFrame, dimension: Dimension
    ) -> DataFrame:
        max_used_ids = self.highest_ids
        if max_used_ids is None:
            max_used_ids = self.warehouse.last_load().highest_ids
        members_df = self.warehouse.members(dimension)
        id_offset = get_max_id(
            members_df, dimension.id, at_least=max_used_ids.get(dimension.id, 0)
        )

        is_new = isnull("stored_id")
        sort_columns = dimension.key if self.repeatable_ids else ()
        members_df, last_id = number_rows(
            matched_df,
            dimension.id,
            order=sort_columns,
            after=id_offset,
            only=is_new,
            folder=self.folder,
        )
        self.last_ids[dimension.id] = last_id
        if last_id > id_offset:
            self.warehouse.append_members(dimension, members_df.where(is_new))
        return members_df.withColumn(dimension.id, coalesce("stored_id", dimension.id))
