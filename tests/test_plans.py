"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest

from starcube.queries import QUERIES
from tests.support import physical_plan

CUBE_MODULES = ("standard", "explore", "trends", "mix", "prices", "revenue")
CUBE_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.rpartition(".")[2] in CUBE_MODULES
    and name != "place_lookup_folded"
]


def find_fact_scans(plan):
    return re.findall(r"FileScan parquet \[([^\]]*)\].*fact_sales", plan)


@pytest.mark.parametrize("name", CUBE_QUERIES)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(
    spark, small_sample, name
):
    plan = physical_plan(QUERIES[name](spark, small_sample))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_name_normalization_udf_runs_only_on_dimensions_and_aggregates(
    spark, small_sample
):
    plan = physical_plan(QUERIES["place_lookup_folded"](spark, small_sample))
    udf_inputs = re.findall(r"EvalPython.*\n(?:.*(?:Filter|Project) .*\n)*(.*)", plan)
    assert udf_inputs and all(
        re.search("HashAggregate|dim_(region|city)", line) for line in udf_inputs
    )


def test_dice_reads_three_fact_columns_and_shuffles_only_partial_sums(spark, sample):
    plan = physical_plan(QUERIES["dice_region_year"](spark, sample))
    (scanned_columns,) = find_fact_scans(plan)
    assert re.findall(r"(\w+)#", scanned_columns) == [
        "date_id",
        "region_id",
        "total_volume",
    ]
    assert "EqualTo(region_name,Boston)" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*partial_sum", plan)


def test_top_n_queries_apply_limit_before_shuffle(spark, sample):
    assert "TakeOrderedAndProject" in physical_plan(
        QUERIES["top_regions"](spark, sample)
    )
    plan = physical_plan(QUERIES["top_cities_per_region"](spark, sample))
    assert re.search("WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "drill_path",
        "volume_cube",
        "cumulative_volume",
        "volume_forecast",
        "revenue_bridge",
    ],
)
def test_fact_table_is_scanned_once(spark, sample, name):
    assert len(find_fact_scans(physical_plan(QUERIES[name](spark, sample)))) == 1


def test_price_neighbours_reuses_shuffle_across_both_branches(spark, small_sample):
    result = QUERIES["price_neighbours"](spark, small_sample)
    result.collect()
    assert (
        len(find_fact_scans(physical_plan(result).partition("== Initial Plan ==")[0]))
        == 1
    )


def test_staged_text_is_parsed_once(spark, sample):
    assert physical_plan(QUERIES["typed_rows"](spark, sample)).count("RLIKE") == 9
