"""Tests that sketch-based queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from starcube.loading.preflight import estimate_growth
from starcube.loading.queries import approx_dimension_growth
from starcube.model import BAGS, PRODUCT
from starcube.quality.skew import approx_frequent_members
from starcube.reporting.prices import approx_price_quantiles
from starcube.session import settings
from starcube.statements import expand_statement, load_statement
from tests.support import run_sql, row_multiset, write_tables


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_growth_estimate_is_within_five_percent(spark, folder):
    exact = sorted(run_sql(folder, load_statement("exact_dimension_growth"))[1])
    estimated = sorted(approx_dimension_growth(spark, folder).collect())
    for expected, actual in zip(exact, estimated, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_growth_estimate_is_unaffected_by_duplicates_and_row_order(spark):
    key_exprs = (
        f"id * {n + 1} AS {name}" for n, name in enumerate(PRODUCT.key + BAGS.key)
    )
    base_df = spark.range(1, 40_000, numPartitions=1).selectExpr(
        "ceil(log2(id)) batch_id", *key_exprs
    )
    duplicated_df = base_df.union(base_df.where("small_bags % 3 = 0")).repartition(
        5, "small_bags"
    )
    expected, actual = (
        row_multiset(estimate_growth(df).drop("facts_so_far"))
        for df in (base_df, duplicated_df)
    )
    assert expected == actual


def test_quantile_estimates_are_observed_prices_within_rank_error(spark, folder):
    sql = """SELECT region_name, sale_year, list_sort(list(average_price))
             FROM {{regional_facts}} WHERE average_price IS NOT NULL GROUP BY ALL"""
    exact = sorted(run_sql(folder, expand_statement(sql))[1])
    estimated = sorted(approx_price_quantiles(spark, folder).collect())
    for (*group_key, prices), (region, year, n, *estimates) in zip(
        exact, estimated, strict=True
    ):
        assert ([region, year], n) == (group_key, len(prices))
        assert estimates == sorted(estimates)
        for quantile, price in zip((0.1, 0.5, 0.9), estimates, strict=True):
            ranks = range(
                bisect_left(prices, price) + 1, bisect_right(prices, price) + 1
            )
            assert any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)


def assert_frequent_members(spark, folder):
    sql = """SELECT column_name, id, count(*)
             FROM fact_sales UNPIVOT (id FOR column_name IN (product_id, bags_id)) GROUP BY ALL"""
    exact = {
        (column, member): count for column, member, count in run_sql(folder, sql)[1]
    }
    num_facts = run_sql(folder, "SELECT count(*) FROM fact_sales")[1][0][0]
    estimated = {
        row[:2]: row[2] for row in approx_frequent_members(spark, folder).collect()
    }
    assert {
        member for member, count in exact.items() if count >= 0.005 * num_facts
    } <= set(estimated)
    for member, estimate in estimated.items():
        assert exact[member] >= 0.004 * num_facts
        assert abs(estimate - exact[member]) <= 0.001 * num_facts
    return estimated


def test_finds_all_frequent_members(spark, folder):
    assert_frequent_members(spark, folder)


def test_frequent_members_include_those_at_threshold_and_exclude_those_below_tolerance(
    spark, tmp_path
):
    ids = [-n for n in range(1, 41) for _ in range(500 if n <= 20 else 399)]
    ids += range(100_000 - len(ids))
    facts = [
        {"sale_id": n, "product_id": product_id} for n, product_id in enumerate(ids)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300k"}):
        assert (
            len(
                assert_frequent_members(spark, write_tables(tmp_path, fact_sales=facts))
            )
            == 20
        )
