"""Window functions for groups that are too large for one task.

A regular window sorts each group in a single task. These functions split a group into blocks of
consecutive rows, process each block, and combine the results using one or two rows per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    floor,
    from_json,
    get,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from starcube.operators.frames import union_all
from starcube.session import shuffle_partitions

BLOCKS_PER_TASK = 4
SAMPLES_PER_BLOCK = 16
# Overestimates the stored row size, so a size-based row count estimate yields enough samples.
STORED_ROW_BYTES = 64


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their rank in `place_no`.

    Spark keeps only `k` rows per group in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("place_no", row_number).where(col("place_no") <= k)


def running_total(
    df: DataFrame, group: Sequence[str], order: str, value: Column, block_width: int
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `value` within the group, and `group_total`.

    `order` is a numeric column that is unique within a group, and each block covers a range of
    `block_width` on it. Neither `order` nor the group columns may be null.
    """
    block_keys = [*group, "_block"]
    df = df.withColumn("_block", floor(col(order) / block_width))

    group_window = Window.partitionBy(*group)
    prior_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        df.groupBy(*block_keys)
        .agg(F.sum(value).alias("_sum"))
        .select(
            *block_keys,
            zeroifnull(F.sum("_sum").over(prior_window)).alias("_carried"),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )
    window = (
        Window.partitionBy(*block_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(offsets_df, block_keys)
        .withColumn("running_total", col("_carried") + F.sum(value).over(window))
        .drop("_block", "_carried")
    )


def running_aggregates(
    df: DataFrame, order: str, agg_funcs: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Return the unique column `order` and the cumulative aggregate of each column in `agg_funcs`.

    Each aggregate must be able to merge its own partial results, like a sum or a sketch union.
    `df` is scanned several times, so it should be materialized.
    """

    def aggregate_over(window: WindowSpec) -> list[Column]:
        return [func(name).over(window).alias(name) for name, func in agg_funcs.items()]

    blocked_df = _with_range_blocks(
        df.select(order, *agg_funcs), [order], has_short_rows=False
    )
    totals_df = blocked_df.groupBy("_block").agg(
        *(f(n).alias(n) for n, f in agg_funcs.items())
    )
    # Prepend a carry row to each block, holding the aggregate of all preceding blocks.
    global_window = Window.orderBy("_block")
    carry_df = totals_df.select(
        lead("_block").over(global_window).alias("_block"),
        *aggregate_over(global_window),
    )
    block_window = Window.partitionBy("_block").orderBy(
        asc_nulls_first("_is_own"), order
    )
    union_df = union_all([blocked_df.withColumn("_is_own", lit(True)), carry_df])
    return (
        union_df.select(order, *aggregate_over(block_window), "_is_own")
        .where("_is_own")
        .drop("_is_own")
    )


def with_adjacent_rows(
    df: DataFrame, group: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous` and `next`: structs of `columns` from the adjacent rows of the same group.

    `order` must be unique within a group. The structs are null at the group boundaries.
    """
    row_struct = struct(*columns)
    block_window = Window.partitionBy("_block", *group).orderBy(*order)
    linked_df = _with_range_blocks(df, [*group, *order]).withColumns(
        {
            "previous": lag(row_struct).over(block_window),
            "next": lead(row_struct).over(block_window),
        }
    )

    # A block's first or last row finds its missing neighbour in a window over only the boundary rows.
    is_boundary = isnull("previous") | isnull("next")
    group_window = Window.partitionBy(*group).orderBy(*order)
    boundary_df = linked_df.where(is_boundary).withColumns(
        {
            "previous": coalesce("previous", lag(row_struct).over(group_window)),
            "next": coalesce("next", lead(row_struct).over(group_window)),
        }
    )
    return linked_df.where(~is_boundary).unionByName(boundary_df).drop("_block")


def _with_range_blocks(
    df: DataFrame, order: Sequence[str], has_short_rows: bool = True
) -> DataFrame:
    """Add `_block`, a non-decreasing id that splits `order` into ranges of similar row count.

    Split points are sampled once and inlined as a literal, so a row's block is a pure function of
    its values. Their number depends on the session's parallelism, not on the data. The input is
    pre-sampled only if `has_short_rows`, since only then can row count be estimated from byte size.
    """
    key = struct(*order)
    sample_size = (
        shuffle_partitions(df.sparkSession) * BLOCKS_PER_TASK * SAMPLES_PER_BLOCK
    )
    min_rows = _largest_input_bytes(df) / STORED_ROW_BYTES if has_short_rows else 0
    fraction = sample_size / max(min_rows, sample_size)
    sample_df = (
        df.select(*order)
        .sample(fraction, seed=0)
        .orderBy(xxhash64(key))
        .limit(sample_size)
    )
    quantiles = F.filter(
        sort_array(collect_list(key)),
        lambda _, index: pmod(index + 1, SAMPLES_PER_BLOCK) == 0,
    )
    splits_df = sample_df.agg(quantiles.alias("splits"))
    splits_json, num_splits = splits_df.select(
        to_json("splits"), F.size("splits")
    ).first()
    splits = from_json(lit(splits_json), splits_df.schema["splits"].dataType)

    # Binary search for the number of split points at or below the row's key.
    block = col("_block")
    df = df.withColumns({"_key": key, "_block": lit(0)})
    for step in (2**bit for bit in reversed(range(num_splits.bit_length()))):
        should_advance = get(splits, block + (step - 1)) <= col("_key")
        df = df.withColumn("_block", block + when(should_advance, step).otherwise(0))
    return df.drop("_key")


def _largest_input_bytes(df: DataFrame) -> int:
    """Return the size of the largest input of `df` from plan statistics, without scanning data."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    # Spark reports an unknown size as Long.MaxValue.
    return max((size for size in sizes if size < 2**63 - 1), default=0)
