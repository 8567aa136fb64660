"""Read-only checks for facts that satisfy the key constraints but are probably wrong."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct

from starcube.functions.columns import sum_columns
from starcube.model import BAGS, FACT_COLUMNS, PRODUCT, SUM_TYPE
from starcube.operators.joins import lookup_counted, lookup_many, materialize_if_large
from starcube.sources.tables import Star, open_star

# Each of the six volumes loses less than 1 when cleaning truncates it.
MAX_TRUNCATION_LOSS = len(PRODUCT.key + BAGS.key)


def repeated_facts(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return facts that duplicate a lower-id fact in all other columns, e.g. after a double load.

    `first_sale_id` is the lowest id in the duplicate group, and `copies` includes that original.
    """
    # Struct comparison is null-safe.
    dedup_key = struct(*(name for name in FACT_COLUMNS if name != "sale_id"))
    facts_df = (
        open_star(spark, source).facts().select("sale_id", dedup_key.alias("content"))
    )
    duplicates_df = (
        facts_df.groupBy("content")
        .agg(F.min("sale_id").alias("first_sale_id"), count("*").alias("copies"))
        .where("copies > 1")
    )
    return (
        lookup_counted(
            facts_df,
            materialize_if_large(duplicates_df),
            ["content"],
            "copies",
            ["sale_id"],
        )
        .where("sale_id > first_sale_id")
        .select("sale_id", "first_sale_id", "copies", "content.total_volume")
    )


def volume_balance(
    spark: SparkSession, source: str | Star, tolerance: int = MAX_TRUNCATION_LOSS
) -> DataFrame:
    """Return facts whose total differs from loose plus bagged volume by at least `tolerance`."""
    star = open_star(spark, source)
    lookups = [
        (star.members(dim).select(dim.id, sum_columns(dim.key).alias(name)), [dim.id])
        for dim, name in ((PRODUCT, "loose_volume"), (BAGS, "bagged_volume"))
    ]
    difference = col("total_volume") - (col("loose_volume") + col("bagged_volume"))
    return (
        lookup_many(
            star.facts().where(isnotnull("total_volume")), lookups, row_id="sale_id"
        )
        .withColumn("difference", difference.cast(SUM_TYPE))
        .where(F.abs("difference") >= tolerance)
        .select(
            "sale_id", "total_volume", "loose_volume", "bagged_volume", "difference"
        )
    )
