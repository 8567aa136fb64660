"""Dry-run checks that predict a load's effect from valid rows without writing to the star."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starcube.functions.numbers import exact_sum
from starcube.loading.members import find_matching_facts
from starcube.model import (
    BAGS,
    MEASURES,
    PRODUCT,
    REQUIRED_DIMENSIONS,
    REQUIRED_KEYS,
    Dimension,
)
from starcube.operators.frames import union_all
from starcube.operators.joins import lookup_many, prefilter_lookup_table
from starcube.operators.windows import running_aggregates
from starcube.sources.scratch import materialize
from starcube.sources.tables import Star

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def key_as_text(dimension: Dimension) -> Column:
    """Return a struct of `table_name` and `natural_key` with the same schema for any dimension."""
    key_parts = (col(name).cast("string") for name in dimension.key)
    return struct(
        lit(dimension.table).alias("table_name"),
        concat_ws(",", *key_parts).alias("natural_key"),
    )


def count_new_members(df: DataFrame, star: Star) -> DataFrame:
    """Count the distinct, existing and new natural keys per batch and dimension.

    A key counts as new only in the first batch that contains it.
    """
    staged_keys_df = df.select(
        "batch_id", inline(array(*map(key_as_text, REQUIRED_DIMENSIONS)))
    )
    existing_key_dfs = [
        prefilter_lookup_table(star.members(dim), df, dim.key).select(
            inline(array(key_as_text(dim)))
        )
        for dim in REQUIRED_DIMENSIONS
    ]
    # Each key has one row per batch containing it, plus one with a null batch if it already exists.
    key_window = Window.partitionBy("table_name", "natural_key")
    occurrences_df = union_all(
        [staged_keys_df.distinct(), *existing_key_dfs]
    ).withColumns(
        {
            "is_stored": bool_or(isnull("batch_id")).over(key_window),
            "is_first": col("batch_id") == F.min("batch_id").over(key_window),
        }
    )
    return (
        occurrences_df.where(isnotnull("batch_id"))
        .groupBy("batch_id", "table_name")
        .agg(
            count("*").alias("distinct_keys"),
            count_if("is_stored").alias("stored_keys"),
            count_if(col("is_first") & ~col("is_stored")).alias("new_keys"),
        )
    )


def reconcile(df: DataFrame, star: Star, folder: str | None = None) -> DataFrame:
    """Count the rows per batch that match an existing fact, differ only in measures, or are new.

    `df` must have a unique `row_id` column.
    """
    compare_columns = (*REQUIRED_KEYS, *MEASURES)
    existing_df = find_matching_facts(star.facts(), df, star, folder).select(
        *compare_columns
    )
    existing_df = materialize(existing_df.distinct(), folder)

    existing_keys_df = existing_df.select(*REQUIRED_KEYS).distinct()
    flagged_df = lookup_many(
        df,
        [
            (existing_keys_df.withColumn("reported", lit(True)), REQUIRED_KEYS),
            (existing_df.withColumn("identical", lit(True)), compare_columns),
        ],
        "left",
        row_id="row_id",
    )
    identical_volume = exact_sum(when(col("identical"), col("total_volume")))
    return flagged_df.groupBy("batch_id").agg(
        count("identical").alias("identical_rows"),
        (count("reported") - count("identical")).alias("revised_rows"),
        (count("*") - count("reported")).alias("fresh_rows"),
        zeroifnull(identical_volume).alias("identical_volume"),
    )


def estimate_growth(df: DataFrame) -> DataFrame:
    """Return the cumulative fact count and approximate product and bag cardinalities by batch.

    Each batch is reduced to a count and two fixed-size HLL sketches before the running aggregation.
    """
    sketch_keys = {"product_members": PRODUCT.key, "bag_members": BAGS.key}
    batch_stats_df = df.groupBy("batch_id").agg(
        count("*").alias("facts_so_far"),
        *(
            hll_sketch_agg(xxhash64(*key), SKETCH_BITS).alias(name)
            for name, key in sketch_keys.items()
        ),
    )
    merge_functions = {"facts_so_far": F.sum} | dict.fromkeys(
        sketch_keys, hll_union_agg
    )
    totals_df = running_aggregates(
        materialize(batch_stats_df), "batch_id", merge_functions
    )
    # Union each sketch with itself so that its estimate does not depend on row order.
    return totals_df.withColumns(
        {name: hll_sketch_estimate(hll_union(name, name)) for name in sketch_keys}
    )
