"""Distributed row numbering and replication without a single-partition bottleneck."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, get, lit, spark_partition_id, when

from starcube.functions.columns import nested_literal
from starcube.session import shuffle_partitions
from starcube.sources.files import count_files
from starcube.sources.scratch import materialize

COPIES_PER_CHUNK = 10_000

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION = f"monotonically_increasing_id() & {2**33 - 1}"


class NumberedRows(NamedTuple):
    """Numbered rows and the high-water mark that subsequent numbering should start after."""

    rows: DataFrame
    last: int


def number_rows(
    df: DataFrame,
    output_col: str,
    *,
    order: Sequence[str] = (),
    after: int = 0,
    only: Column | None = None,
    folder: str | None = None,
) -> NumberedRows:
    """Add `output_col` with unique, consecutive row numbers starting at `after` + 1.

    With `order`, numbers follow that sort order regardless of input partitioning. Without it, they
    follow the existing partition order and no shuffle is needed. With `only`, rows that do not
    match the condition get null.
    """
    df = df.withColumn("_size", lit(1) if only is None else when(only, 1).otherwise(0))
    if order:
        df = _repartition_by_range(df, order)
    if order or only is not None:
        df = df.sortWithinPartitions(*([] if only is None else [desc("_size")]), *order)
    indexed_df = df.selectExpr(
        "*", "spark_partition_id() AS _part", f"{_POSITION} AS _position"
    )
    return _add_partition_offsets(indexed_df, output_col, after, folder)


def number_runs(
    df: DataFrame, output_col: str, order: Sequence[str], copies_col: str
) -> DataFrame:
    """Number run-length encoded rows, setting `output_col` to the first row number of each run."""
    partitioned_df = _repartition_by_range(df, order).selectExpr(
        "*", "spark_partition_id() _part", f"{copies_col} _size"
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    indexed_df = partitioned_df.withColumn(
        "_position", F.sum("_size").over(running_window) - col("_size")
    )
    return _add_partition_offsets(indexed_df, output_col, 0, None).rows


def repeat_rows(df: DataFrame, copies_col: str, order: Sequence[str]) -> DataFrame:
    """Repeat each row `copies_col` times, sorted by `order`, and add a 0-based `copy_no`.

    Runs are split into chunks, which are range-partitioned and sorted before being exploded. The
    exploded rows are never shuffled, and a very long run is spread across many tasks.
    """
    chunk_starts = f"explode(IF({copies_col} > 0, sequence(0L, {copies_col} - 1, {COPIES_PER_CHUNK}), NULL))"
    copy_numbers = f"explode(sequence(_first, least(_first + {COPIES_PER_CHUNK}, {copies_col}) - 1))"
    # An explicit partition count stops AQE from coalescing the small input into one partition.
    return (
        df.withColumn("_first", expr(chunk_starts))
        .repartitionByRange(shuffle_partitions(df.sparkSession), *order, "_first")
        .sortWithinPartitions(*order, "_first")
        .withColumn("copy_no", expr(copy_numbers))
        .drop("_first", copies_col)
    )


def _repartition_by_range(df: DataFrame, order: Sequence[str]) -> DataFrame:
    # Break ties on the input partition id so that a skewed sort key can span several ranges.
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return tagged_df.repartitionByRange(*order, "_origin").drop("_origin")


def _add_partition_offsets(
    indexed_df: DataFrame, output_col: str, after: int, folder: str | None
) -> NumberedRows:
    """Convert per-partition positions to global row numbers, collecting one total per partition.

    The positions are materialized first, so recomputation after executor loss cannot change them.
    """
    indexed_df = materialize(indexed_df, folder)
    # A single file was written by one task, so one task can count it without a shuffle.
    count_input_df = (
        indexed_df.coalesce(1) if count_files(indexed_df) == 1 else indexed_df
    )
    partition_sizes = dict(count_input_df.groupBy("_part").sum("_size").collect())
    partition_ids = range(max(partition_sizes, default=0) + 1)
    offsets = list(
        accumulate(
            (partition_sizes.get(pid, 0) for pid in partition_ids), initial=after
        )
    )

    row_number = get(nested_literal(offsets, "array<bigint>"), "_part") + expr(
        "_position + 1"
    )
    numbered_df = indexed_df.withColumn(output_col, when(expr("_size > 0"), row_number))
    return NumberedRows(numbered_df.drop("_size", "_part", "_position"), offsets[-1])
