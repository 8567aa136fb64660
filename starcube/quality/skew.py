"""Skew detection: find frequently referenced members, which are hot keys in dimension joins."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    isnotnull,
    pmod,
    spark_partition_id,
)

from starcube.model import BAGS, PRODUCT
from starcube.sources.tables import Star, open_star

# Per-partition sketches are merged in two stages: first into this many groups, then across groups.
MERGE_GROUPS = 256
# The count error of a frequent-items sketch with m counters is at most this factor times rows / m.
_SKETCH_ERROR = 3.5


def approx_frequent_members(
    spark: SparkSession,
    source: str | Star,
    share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return product and bag ids found in at least `share` of all facts, with estimated counts.

    There are no false negatives, no id below `share - tolerance` is reported, and the count error
    is less than `tolerance` times the number of facts. Only fixed-size sketches are shuffled.
    """
    num_counters = math.ceil(2 * _SKETCH_ERROR / tolerance)
    # Upper bound on the number of qualifying ids, plus one slot for null.
    top_k = math.ceil(1 / (share - tolerance)) + 1

    ids_df = (
        open_star(spark, source)
        .facts()
        .unpivot([], [PRODUCT.id, BAGS.id], "column_name", "id")
    )
    sketches_df = (
        ids_df.withColumn("merge_group", pmod(spark_partition_id(), MERGE_GROUPS))
        .groupBy("column_name", "merge_group")
        .agg(
            count("*").alias("facts"),
            expr(f"approx_top_k_accumulate(id, {num_counters}) sketch"),
        )
    )
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        sketches_df.groupBy("column_name")
        .agg(F.sum("facts").alias("facts"), top_items.alias("top"))
        .select(
            "column_name", "facts", inline("top").alias("member_id", "estimated_facts")
        )
        .where(col("estimated_facts") >= col("facts") * (share - tolerance / 2))
        .where(isnotnull("member_id"))
        .drop("facts")
    )
