"""End-to-end tests of a small synthetic delivery, from CSV to report, with hand-computed results."""

from decimal import Decimal

import pytest

from starcube.loading.trial import count_table_rows
from starcube.reporting import standard
from starcube.sources.warehouse import Warehouse
from starcube.workflows.delivery import Delivery
from tests.support import HEADER, physical_plan, row_multiset

RECORDS = """
0,2015-12-27,1.00,999.9,9.0,9.0,9.0,27.0,9.0,9.0,9.0,conventional,2015,Boston
1,2016-01-03,1.10,100.9,10.9,20.5,1.2,9.9,5.5,3.3,1.1,organic,2016,Boston
2,2016-04-03,1.30,200.5,11.0,21.0,2.0,10.0,6.0,4.0,0.0,conventional,2016,Boston
3,2017-01-01,1.20,300.2,12.0,22.0,3.0,11.0,7.0,4.0,0.0,conventional,2017,Boston
4,2017-01-01,1.85,40.99,1.1,2.1,0.1,3.3,2.1,1.1,0.1,organic,2017,Boston
5,2017-07-02,1.50,60.0,1.9,2.9,0.9,5.7,2.9,1.9,0.9,conventional,2017,Boston
6,2018-01-07,1.40,500.0,13.0,23.0,4.0,12.0,8.0,4.0,0.0,conventional,2018,Boston
7,2018-02-04,1.60,50.0,14.0,24.0,5.0,12.0,8.0,4.0,0.0,organic,2018,Boston
8,2017-01-08,0.90,400.7,15.0,25.0,6.0,14.0,9.0,5.0,0.0,conventional,2017,California
9,2018-01-07,1.05,700.0,16.0,26.0,7.0,16.0,10.0,6.0,0.0,conventional,2018,California
10,2018-01-07,1.05,700.0,16.0,26.0,7.0,16.0,10.0,6.0,0.0,conventional,2018,California
11,2017-03-05,,80.0,3.0,3.0,3.0,3.0,1.0,1.0,1.0,organic,2017,Albany
12,2017-03-05,1.25,90.0,4.0,4.0,4.0,3.0,1.0,1.0,1.0,organic,2017,NA
,2017-03-12,1.35,95.0,5.0,5.0,5.0,3.0,1.0,1.0,1.0,organic,2017,Albany
14,2017-10-01,2.00,70.5,17.0,27.0,8.0,18.0,11.0,7.0,0.0,organic,2017,Albany
"""

EXPECTED_YEARLY_TOTALS = ["2016, 300.00", "2017, 870.00", "2018, 1950.00"]
EXPECTED_REPORT = {
    "Roll Down Results": [
        "2016, 1, 100.00",
        "2016, 2, 200.00",
        "2017, 1, 740.00",
        "2017, 3, 60.00",
        "2017, 4, 70.00",
        "2018, 1, 1950.00",
    ],
    "Drill Up Results": EXPECTED_YEARLY_TOTALS,
    "Dice Results 1": ["Boston, 2017, 400.00"],
    "Dice Results 2": ["California, 1, 2017, 400.00", "California, 1, 2018, 1400.00"],
    "Quarterly Sales Records": ["2018, 1, 1950.00"],
    "Region Sales Records": ["Boston, 2018, 550.00", "California, 2018, 1400.00"],
    "Specific Region Sales Records": [
        "Boston, 1, 2018, 500.00",
        "Boston, 2, 2018, 50.00",
    ],
    "Yearly Sales Records": EXPECTED_YEARLY_TOTALS,
    "OLAP Results": ["Boston, 2016, 300.00"],
    "Top Regions Records": ["Boston, 400.00", "California, 400.00", "Albany, 70.00"],
    "Windowing Records": [
        "Albany, 2017-10-01, 70.00",
        "Boston, 2016-01-03, 100.00",
        "Boston, 2016-04-03, 300.00",
        "Boston, 2017-01-01, 640.00",
        "Boston, 2017-01-01, 640.00",
        "Boston, 2017-07-02, 700.00",
        "Boston, 2018-01-07, 1200.00",
        "Boston, 2018-02-04, 1250.00",
        "California, 2017-01-08, 400.00",
        "California, 2018-01-07, 1800.00",
        "California, 2018-01-07, 1800.00",
    ],
    "Window Records": [
        "Albany, 2017, 2.000000, NULL, NULL",
        "Boston, 2017, 1.516667, 1.200000, 1.500000",
        "California, 2017, 0.900000, NULL, 1.050000",
    ],
}


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    extracts_dir = tmp_path_factory.mktemp("extracts")
    work_dir = tmp_path_factory.mktemp("work")
    (extracts_dir / "sales.csv").write_text(HEADER + RECORDS)
    warehouse = Warehouse.for_trial(spark)
    Delivery(str(extracts_dir), warehouse, str(work_dir)).run()
    return warehouse, work_dir


def test_star_schema_has_expected_row_counts(delivered):
    row_counts = dict(
        count_table_rows(delivered[0]).select("table_name", "row_count").collect()
    )
    assert row_counts == {
        "fact_sales": 11,
        "dim_date": 8,
        "dim_product": 9,
        "dim_type": 2,
        "dim_region": 3,
        "dim_bags": 8,
    }


def test_report_matches_expected_output(delivered):
    report_text = "".join(
        part.read_text() for part in sorted(delivered[1].glob("report/part-*"))
    )
    assert report_text == "".join(
        f" ==== {title} ==== \n" + "".join(f"({row})\n" for row in rows)
        for title, rows in EXPECTED_REPORT.items()
    )


def test_report_queries_accept_parameters(spark, delivered):
    top_regions_df = standard.top_regions(spark, delivered[0], year=2018, k=1)
    assert row_multiset(top_regions_df) == {("California", Decimal(1400)): 1}
    february_df = standard.dice_region_month(
        spark, delivered[0], region="Boston", month=2
    )
    assert row_multiset(february_df) == {("Boston", 2, 2018, Decimal(50)): 1}


def test_single_year_query_prunes_other_partitions(spark, delivered):
    plan = physical_plan(standard.regions_of_year(spark, delivered[0], 2017))
    (scan,) = (
        line
        for line in plan.splitlines()
        if "FileScan" in line and "fact_loads" in line
    )
    assert "(1 paths)" in scan
