"""Helpers for validating, reshaping and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from starcube.functions.columns import nested_literal


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `ValueError` if any of the named columns is missing."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"the input lacks the columns {missing}")


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns, raising on an unknown name that `DataFrame.drop` would silently ignore."""
    require_columns(df, names)
    return df.drop(*names)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def select_without_pushdown(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select expensive columns while blocking predicate pushdown from downstream filters.

    Spark pushes a filter below a projection by inlining the projected expressions, so each row
    would be parsed at least twice. It cannot push a filter below the generator used here.
    """
    return df.select(inline(array(struct(*columns))))


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few literal rows, without a Python worker."""
    records = nested_literal(rows, f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(records))


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge `updates_df` into `target_df`, replacing rows with matching keys and adding the rest.

    Both inputs must be unique on `keys`. `updates_df` is read only once, since stateful
    micro-batches should not be re-evaluated.
    """
    combined_df = union_all(
        [target_df.withColumn("_age", lit(1)), updates_df.withColumn("_age", lit(0))]
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_age"))
    return (
        combined_df.withColumn("_place", row_number)
        .where("_place = 1")
        .drop("_age", "_place")
    )
