"""Many-to-one joins that choose a strategy based on lookup table size and join key skew.

Broadcasts are never forced. Spark broadcasts a table that is within the session's threshold, and
these functions apply the same check to decide whether any further optimization is needed.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    xxhash64,
)

from starcube.functions.columns import first_match
from starcube.session import shuffle_partitions
from starcube.sources.scratch import materialize, get_scratch_root

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
# A key with fewer rows than this cannot cause a straggler task, whatever its share of the data.
MIN_HOT_KEY_ROWS = 200
# Hot keys are salted so that this many salt buckets add up to one task's share of the rows.
SALTS_PER_TASK = 4
# Streams cannot be sampled, so every key is salted with this fixed number of buckets.
STREAM_SALTS = 16

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def materialize_if_large(table: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a derived table to scratch storage, unless it is small enough to recompute cheaply.

    This also prepares an aggregate for `lookup`. Spark estimates an aggregate to be as large as its
    input, and knowing the actual size usually avoids shuffling the other side of the join.
    """
    # Fail fast if the cluster has no scratch folder, even on small inputs that would not use it.
    get_scratch_root(table.sparkSession)
    return table if fits_broadcast(table) else materialize(table, folder)


def prefilter_lookup_table(
    table: DataFrame, rows: DataFrame, keys: Sequence[str], folder: str | None = None
) -> DataFrame:
    """Semi-join `table` to the keys in `rows`, or return it unchanged if it can be broadcast.

    Downstream work then scales with the size of `rows`. The table itself is scanned but not
    shuffled if it is bucketed by `keys`, or if the distinct keys of `rows` can be broadcast.
    """
    get_scratch_root(table.sparkSession)
    if fits_broadcast(table):
        return table
    distinct_keys_df = materialize_if_large(rows.select(*keys).distinct(), folder)
    return materialize(table.join(distinct_keys_df, list(keys), "left_semi"), folder)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_id: str | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` that is unique on `keys`, handling key skew in `rows`.

    A table within the broadcast threshold is broadcast. Otherwise both sides are shuffled, and each
    key with more than one task's share of the rows, including null, is salted in proportion to its
    frequency. Frequencies come from a sample, which affects load balancing but never the result.
    """
    return lookup_many(rows, [(table, keys)], how, row_id)


def lookup_many(
    rows: DataFrame,
    tables: Iterable[tuple[DataFrame, Sequence[str]]],
    how: str = "inner",
    row_id: str | None = None,
) -> DataFrame:
    """Run `lookup` against several tables, each with its own join keys.

    A row's salt is derived from its input partition or, for a finer distribution, from the unique
    column `row_id`. Unlike a random salt, both are stable across task retries.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}; choose from {_JOIN_TYPES}")
    join_specs = [(fits_broadcast(table), table, list(keys)) for table, keys in tables]
    # Run broadcast joins before shuffle joins if they filter rows, after if they only add columns.
    join_specs.sort(key=lambda spec: spec[0], reverse=how != "left")
    salt_counts = iter(
        _salts_from_sample(
            rows, [keys for can_broadcast, _, keys in join_specs if not can_broadcast]
        )
    )

    joined_df = rows
    for can_broadcast, table, keys in join_specs:
        num_salts = None if can_broadcast else next(salt_counts)
        if num_salts is None:
            joined_df = joined_df.join(table, keys, how)
            continue
        # Reuse one salt seed for all joins, so buckets that land in one task can be split again.
        if "_origin" not in joined_df.columns:
            salt_seed = F.hash(row_id) if row_id else spark_partition_id()
            joined_df = joined_df.withColumn("_origin", salt_seed)
        joined_df = _salted_join(joined_df, table, keys, how, num_salts)
    return joined_df.drop("_origin")


def lookup_counted(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    count: str,
    row_id: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run `lookup` against a materialized aggregate of `rows` with per-key row counts in `count`.

    Hot keys are detected from those counts, so `rows` is not sampled. Rows with a hot key are
    salted by a hash of their `row_id` columns.
    """
    num_salts = (
        None if fits_broadcast(table) else _salts_from_counts(table, keys, count)
    )
    if num_salts is None:
        return rows.join(table, list(keys), how)
    seeded_df = rows.withColumn("_origin", F.hash(*row_id))
    return _salted_join(seeded_df, table, list(keys), how, num_salts).drop("_origin")


def _salts_from_counts(
    table: DataFrame, keys: Sequence[str], count: str
) -> Column | None:
    key_hash = _key_hash(table.select(*keys))
    num_tasks = shuffle_partitions(table.sparkSession)
    candidates_df = table.where(col(count) >= MIN_HOT_KEY_ROWS).select(key_hash, count)
    top_keys = candidates_df.orderBy(desc(count)).take(num_tasks)
    total = table.agg(F.sum(count)).first()[0] if top_keys else 0
    return _salts_from_shares(
        key_hash,
        {value: n / total for value, n in top_keys if n * num_tasks > total},
        num_tasks,
    )


def _salts_from_sample(
    rows: DataFrame, join_keys: list[list[str]]
) -> list[Column | None]:
    """Return a per-key salt count expression for each join, or None where no salting is needed.

    All joins share one sample. Each join has fewer hot keys than there are tasks.
    """
    if rows.isStreaming:
        return [lit(STREAM_SALTS)] * len(join_keys)
    if all(fits_broadcast(rows.select(*keys)) for keys in join_keys):
        return [None] * len(join_keys)

    num_tasks = shuffle_partitions(rows.sparkSession)
    key_hashes = [_key_hash(rows.select(*keys)) for keys in join_keys]
    sample_df = rows.sample(SAMPLE_FRACTION, seed=0).select(
        posexplode(array(*key_hashes))
    )
    counts_df = sample_df.groupingSets([["pos", "col"], ["pos"]], "pos", "col").count()
    top_counts = counts_df.orderBy(desc("count"), "col", "pos").take(
        num_tasks * len(join_keys)
    )
    total = max((count for *_, count in top_counts), default=0)
    hot_key_shares: list[dict[int, float]] = [{} for _ in join_keys]
    for join_index, hash_value, count in top_counts:
        if (
            hash_value is not None
            and count >= MIN_SAMPLED_ROWS
            and count * num_tasks > total
        ):
            hot_key_shares[join_index][hash_value] = count / total
    return [
        _salts_from_shares(key_hash, shares, num_tasks)
        for key_hash, shares in zip(key_hashes, hot_key_shares, strict=True)
    ]


def _key_hash(keys: DataFrame) -> Column:
    # The hash depends on the input type's width, so cast both sides of the join to the same types.
    return xxhash64(*(col(key.name).try_cast(key.dataType) for key in keys.schema))


def _salts_from_shares(
    key_hash: Column, hot_key_shares: dict[int, float], num_tasks: int
) -> Column | None:
    """Build the per-key salt count expression from each hot key hash's share of the rows."""
    # Round up to powers of two so that each row is tested against only a few sets of keys.
    hashes_by_salt_count = defaultdict(list)
    for hash_value, share in hot_key_shares.items():
        hashes_by_salt_count[
            2 ** math.ceil(math.log2(share * num_tasks * SALTS_PER_TASK))
        ].append(hash_value)
    if not hashes_by_salt_count:
        return None
    cases = (
        (key_hash.isin(hashes), num_salts)
        for num_salts, hashes in hashes_by_salt_count.items()
    )
    return first_match(cases).otherwise(1)


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, num_salts: Column
) -> DataFrame:
    salted_df = rows.withColumn("_salt", pmod("_origin", num_salts))
    replicated_df = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
