"""Test that skew-resistant operators match plain Spark and spread hot keys across tasks."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    input_file_name,
    lag,
    lead,
    row_number,
    sha1,
    spark_partition_id,
    struct,
)

from starcube.operators import frames, joins, numbering, windows
from starcube.operators.clustering import cluster
from starcube.operators.labels import CODES_SCHEMA, fit_codes
from starcube.operators.quantiles import exact_quantiles
from starcube.operators.regression import fit_linear
from starcube.session import settings
from starcube.sources.scratch import materialize
from tests.support import NO_BROADCASTS, physical_plan, row_multiset

LARGE_DATA_SETTINGS = NO_BROADCASTS | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


@pytest.fixture
def skewed(spark):
    """Yield 24,000 rows, a third with the hot key 7 and a third with a null key."""
    key_expr = "CAST(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS int) AS key"
    with settings(spark, LARGE_DATA_SETTINGS):
        yield spark.range(24_000, numPartitions=16).selectExpr("id", key_expr)


def count_nonempty_partitions(df):
    return df.select(spark_partition_id()).distinct().count()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(500).selectExpr("id AS key", "id * 2 AS value")
    joined_df = joins.lookup(skewed, lookup_df, ["key"], how)
    assert "_salt" in physical_plan(joined_df)
    assert "Broadcast" not in physical_plan(joined_df)
    assert row_multiset(joined_df) == row_multiset(skewed.join(lookup_df, "key", how))


def test_lookup_spreads_hot_and_null_keys_across_tasks(spark, skewed):
    joined_df = joins.lookup(skewed, spark.range(500).toDF("key"), ["key"], "left")
    tasks_per_key = Counter(
        key for key, _ in row_multiset(joined_df.select("key", spark_partition_id()))
    )
    assert tasks_per_key[7] > 3 and tasks_per_key[None] > 3 and tasks_per_key[8] == 1


def test_row_id_salt_spreads_hot_key_from_single_partition(spark, skewed):
    lookups = [(spark.range(500).toDF("key"), ["key"])]
    joined_df = joins.lookup_many(
        materialize(skewed.coalesce(1)), lookups, "left", row_id="id"
    )
    tasks_per_key = Counter(
        key for key, _ in row_multiset(joined_df.select("key", spark_partition_id()))
    )
    assert tasks_per_key[7] > 3
    assert row_multiset(joined_df.select("id", "key")) == row_multiset(skewed)


def test_evenly_distributed_keys_are_not_salted(spark, skewed):
    balanced_df = skewed.selectExpr("id % 10 AS id").union(spark.range(10, 100_000))
    assert "_salt" not in physical_plan(
        joins.lookup(balanced_df, spark.range(500), ["id"])
    )


def test_lookup_broadcasts_only_tables_within_threshold(spark):
    df = spark.range(100_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "Broadcast" in physical_plan(joins.lookup(df, spark.range(100), ["id"]))
        assert "Broadcast" not in physical_plan(
            joins.lookup(df, spark.range(1000), ["id"])
        )


def test_large_lookup_table_is_prefiltered_for_any_batch_size(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert (
            joins.prefilter_lookup_table(
                spark.range(10_000), spark.range(5), ["id"]
            ).count()
            == 5
        )
        assert (
            joins.prefilter_lookup_table(
                spark.range(10_000), spark.range(5000), ["id"]
            ).count()
            == 5000
        )


def test_lookup_rejects_join_types_that_duplicate_salted_rows(spark):
    with pytest.raises(ValueError, match="unknown join type"):
        joins.lookup(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("partitions", [1, 13])
def test_ordered_row_numbers_are_independent_of_partitioning(skewed, partitions):
    df = skewed.repartition(partitions, "id").select("key")
    numbered_df, last_number = numbering.number_rows(df, "n", order=["key"], after=100)
    expected_df = df.withColumn("n", row_number().over(Window.orderBy("key")) + 100)
    assert row_multiset(numbered_df) == row_multiset(expected_df)
    assert last_number == 24_100


def test_row_numbering_spreads_duplicate_rows_across_tasks(skewed):
    numbered_df = numbering.number_rows(skewed.select("key"), "n", order=["key"]).rows
    assert numbered_df.where("key = 7").select(input_file_name()).distinct().count() > 1


def test_row_numbering_skips_rows_not_matching_condition(skewed):
    numbered_df, last_number = numbering.number_rows(skewed, "n", only=col("key") > 7)
    rows = numbered_df.collect()
    assert all(
        (row.n is not None) == (row.key is not None and row.key > 7) for row in rows
    )
    assert sorted(row.n for row in rows if row.n) == list(range(1, last_number + 1))


def test_runs_are_numbered_and_expanded_in_order_across_tasks(spark):
    runs_df = spark.range(40, numPartitions=4).selectExpr(
        "id", "IF(id = 9, 65000, id % 3) AS copies"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        run_starts_df = numbering.number_runs(runs_df, "first", ["id"], "copies")
        expanded_df = numbering.repeat_rows(run_starts_df, "copies", ["id"])
        select_exprs = ("id", "first + copy_no AS n", "spark_partition_id() AS task")
        rows = expanded_df.selectExpr(*select_exprs).collect()
    assert [row.id for row in rows] == [
        run.id for run in runs_df.collect() for _ in range(run.copies)
    ]
    assert [row.n for row in rows] == list(range(1, len(rows) + 1))
    assert len({row.task for row in rows if row.id == 9}) > 1


def test_blockwise_running_total_matches_window_sum(skewed):
    df = skewed.dropna().withColumn("id", col("id") - 5000)
    window = Window.partitionBy("key")
    expected_df = df.select(
        "id", F.sum("id").over(window.orderBy("id")), F.sum("id").over(window)
    )
    totals_df = windows.running_total(df, ["key"], "id", col("id"), block_width=700)
    assert row_multiset(
        totals_df.select("id", "running_total", "group_total")
    ) == row_multiset(expected_df)


def test_blockwise_running_aggregates_match_window_and_spread_across_tasks(spark):
    df = materialize(
        spark.range(2000).selectExpr("nullif(id * id, 9) at", "id n", "id % 97 m")
    )
    window = Window.orderBy("at")
    expected_df = df.select("at", F.sum("n").over(window), F.max("m").over(window))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        aggregated_df = windows.running_aggregates(df, "at", {"n": F.sum, "m": F.max})
        assert row_multiset(aggregated_df) == row_multiset(expected_df)
        rows_per_task = Counter(
            row[0] for row in aggregated_df.select(spark_partition_id(), "n").collect()
        )
    assert max(rows_per_task.values()) < 700


def test_blockwise_adjacent_rows_match_lag_and_lead(skewed):
    df = skewed.selectExpr("*", "id % 2 AS day", "nullif(id % 5, 0) AS price")
    window = Window.partitionBy("key").orderBy("day", "id")
    row_struct = struct("id", "price")
    expected_df = df.select(
        "*", lag(row_struct).over(window), lead(row_struct).over(window)
    )
    adjacent_df = windows.with_adjacent_rows(
        df, ["key"], ["day", "id"], ["id", "price"]
    )
    assert row_multiset(adjacent_df) == row_multiset(expected_df)
    assert count_nonempty_partitions(adjacent_df.where("key = 7 AND day = 0")) > 2


def test_quantiles_are_exact_across_blocks(spark):
    price_expr = "CAST((id * id % 9973 - 4000) * 1.37 AS decimal(10,2)) AS price"
    df = spark.range(1, 3000).selectExpr(
        "CAST(log2(id) AS int) AS size_class", price_expr
    )
    probabilities = {"low": Fraction(1, 4), "high": Fraction(9, 10)}
    rows = df.collect()
    for size_class, *actual in exact_quantiles(
        df, ["size_class"], "price", probabilities
    ).collect():
        sorted_prices = sorted(
            row.price for row in rows if row.size_class == size_class
        )
        assert actual == [
            sorted_prices[math.ceil(p * len(sorted_prices)) - 1]
            for p in probabilities.values()
        ]


def test_existing_label_codes_are_preserved_and_extended(spark):
    kinds = ["b", "a", "Z", None, "a"]
    df = frames.create_small_df(
        spark, [{"kind": kind} for kind in kinds], "kind string"
    )
    saved_codes_df = frames.create_small_df(
        spark, [{"label": "b", "code": 4}], CODES_SCHEMA
    )
    assert dict(fit_codes(df, "kind").collect()) == {"Z": 0, "a": 1, "b": 2}
    assert dict(fit_codes(df, "kind", saved_codes_df).collect()) == {
        "b": 4,
        "Z": 5,
        "a": 6,
    }


def test_drop_columns_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="idd"):
        frames.drop_columns(spark.range(1), "idd")


def test_select_without_pushdown_evaluates_expensive_columns_once(spark):
    df = frames.select_without_pushdown(
        spark.range(9), sha1(col("id").cast("string")).alias("digest")
    )
    assert physical_plan(df.where("digest > '1' AND digest < '9'")).count("sha1") == 1


def test_weighted_linear_fit_recovers_coefficients(spark):
    df = spark.range(2000).selectExpr(
        "id % 7 * 1D a", "sin(id) b", "5D same", "id % 2 weight"
    )
    df = df.withColumn("y", expr("IF(weight = 0, 99, 1 + 2 * a - 3 * b)"))
    model = fit_linear(df, ["a", "b", "same"], "y", "weight")
    assert [model.intercept, *model.slopes.values()] == pytest.approx(
        [1, 2, -3, 0], abs=1e-4
    )


def test_clusters_are_independent_of_partitioning(spark):
    points_df = materialize(
        spark.range(60).selectExpr("id", "array(sin(id), id % 3 * 1D) AS v")
    )
    assignments = [
        row_multiset(cluster(points_df.coalesce(n), "v", 3).drop("v")) for n in (1, 5)
    ]
    assert assignments[0] == assignments[1]
    assert {cluster_no for _, cluster_no, _ in assignments[0]} == {1, 2, 3}


def test_cluster_count_does_not_exceed_distinct_points(spark):
    points_df = spark.range(30, numPartitions=2).selectExpr(
        "array(id % 2 / 3, 0.1D) AS v"
    )
    rows = cluster(points_df, "v", 4).collect()
    assert {row.cluster_no for row in rows} == {1, 2}
    assert np.allclose([row.distance for row in rows], 0)
