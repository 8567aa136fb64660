"""Validation of the star schema's key and length constraints, which Parquet does not enforce."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from starcube.functions.columns import all_not_null
from starcube.model import DIMENSIONS, FACT_TABLE, Dimension
from starcube.operators.frames import union_all
from starcube.sources.tables import Star, open_star


def check_constraints(spark: SparkSession, source: str | Star) -> DataFrame:
    """Count violations of each primary key, unique, not-null, length and foreign key constraint.

    Returns one row per constraint, even with zero violations. Null foreign keys are allowed.
    """
    star = open_star(spark, source)
    id_counts_df = star.facts().groupBy("sale_id").agg(count("*").alias("rows"))
    checks = [
        _count_violations(
            id_counts_df,
            {(FACT_TABLE, "primary_key"): _count_invalid_id_rows("sale_id")},
        )
    ]
    for dimension in DIMENSIONS:
        checks += [_check_ids(star, dimension), _check_natural_key(star, dimension)]
    return union_all(checks)


def unused_members(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return dimension members that no fact references, such as those left by a failed load."""
    star = open_star(spark, source)
    return union_all(
        _id_usage(star, dimension)
        .where("facts = 0")
        .select(
            lit(dimension.table).alias("table_name"),
            col(dimension.id).alias("member_id"),
        )
        for dimension in DIMENSIONS
    )


def _id_usage(star: Star, dimension: Dimension) -> DataFrame:
    """Count dimension `rows` and `facts` per id, using a union to avoid a skewed join."""
    members_df = star.members(dimension).select(
        dimension.id, lit(True).alias("is_member")
    )
    references_df = star.facts().select(dimension.id, lit(False).alias("is_member"))
    return (
        members_df.unionByName(references_df)
        .groupBy(dimension.id)
        .agg(
            count_if("is_member").alias("rows"),
            count_if(~col("is_member")).alias("facts"),
        )
    )


def _check_ids(star: Star, dimension: Dimension) -> DataFrame:
    is_dangling = isnotnull(dimension.id) & (col("rows") == 0)
    rules = {
        (dimension.table, "primary_key"): _count_invalid_id_rows(dimension.id),
        (FACT_TABLE, f"fk_{dimension.id}"): when(is_dangling, col("facts")),
    }
    return _count_violations(_id_usage(star, dimension), rules)


def _check_natural_key(star: Star, dimension: Dimension) -> DataFrame:
    key_counts_df = (
        star.members(dimension).groupBy(*dimension.key).agg(count("*").alias("rows"))
    )
    is_complete = all_not_null(dimension.key)
    row_count = col("rows")
    violations = {"not_null": ~is_complete, "unique": is_complete & (row_count > 1)}
    if dimension.max_length:
        violations["length"] = length(dimension.key[0]) > dimension.max_length
    rules = {
        (dimension.table, rule): when(cond, row_count)
        for rule, cond in violations.items()
    }
    return _count_violations(key_counts_df, rules)


def _count_invalid_id_rows(id_column: str) -> Column:
    return when(isnull(id_column) | (col("rows") > 1), col("rows"))


def _count_violations(
    counts_df: DataFrame, rules: dict[tuple[str, str], Column]
) -> DataFrame:
    results = (
        struct(
            lit(table).alias("table_name"),
            lit(rule).alias("rule_name"),
            zeroifnull(F.sum(violations)).alias("violations"),
        )
        for (table, rule), violations in rules.items()
    )
    return counts_df.agg(array(*results).alias("results")).select(inline("results"))
