"""Tests for cube semantics and reporting job output."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from starcube.model import DATE, REGION
from starcube.plans.cube import CUBE_MEASURES, open_cube
from starcube.reporting import explore, export, report, standard, summaries
from starcube.statements import load_statement
from tests.support import (
    assert_matches_sql,
    make_df,
    run_sql,
    staged_row,
    row_multiset,
    write_tables,
)


@pytest.fixture(scope="module")
def sparse(tmp_path_factory):
    """Write Boston facts for 2016 and 2018 (none for 2017), plus one with no matching date."""
    facts = [
        {"sale_id": n, "date_id": n, "region_id": 1, "type_id": 1}
        | {"average_price": Decimal(n), "total_volume": Decimal(10 * n)}
        for n in (1, 2, 3)
    ]
    return write_tables(
        tmp_path_factory.mktemp("sparse"),
        fact_sales=facts,
        dim_date=[(1, date(2016, 1, 1)), (2, date(2018, 1, 1))],
        dim_region=[(1, "Boston")],
        dim_type=[(1, "0")],
    )


@pytest.mark.parametrize(
    "wrong",
    [
        explore.CubeRequest(levels=["week"]),
        explore.CubeRequest(measures=["profit"]),
        explore.CubeRequest(slices={"week": [1]}),
        explore.CubeRequest(ranges={"week": (1, 2)}),
    ],
)
def test_rejects_unknown_levels_and_measures_before_reading_tables(spark, wrong):
    with pytest.raises(ValueError, match="unknown (level 'week'|measure 'profit')"):
        explore.cube_request(spark, "no such folder", wrong)


def test_preaggregated_cube_matches_base_cube(spark, awkward):
    cube = open_cube(spark, awkward).where(col("sale_id") > 0)
    summary = cube.summarised(DATE, REGION)
    for view in (
        lambda c: c,
        lambda c: c.by("sale_quarter"),
        lambda c: c.between("sale_date", date(2017, 1, 8), None).by("region_name"),
    ):
        expected_df = view(cube).cells(*CUBE_MEASURES)
        assert row_multiset(view(summary).cells(*CUBE_MEASURES)) == row_multiset(
            expected_df
        )
    with pytest.raises(ValueError, match="without dim_type"):
        summary.by("type_name").cells("facts")
    with pytest.raises(ValueError, match="no longer has single facts"):
        summary.measured("total_volume")


def test_roll_up_preserves_total(spark, sparse):
    yearly_cube = open_cube(spark, sparse).by("region_name", "sale_year")
    assert row_multiset(yearly_cube.roll_up("sale_year").cells("facts")) == {
        ("Boston", 2): 1
    }
    assert row_multiset(yearly_cube.by("region_name").cells("facts")) == {
        ("Boston", 3): 1
    }


def test_previous_year_price_falls_back_to_earlier_year_only_within_range(
    spark, sparse
):
    assert (
        standard.price_vs_adjacent_years(spark, sparse, 2018).first().AvgPricePrevYear
        is None
    )
    wider_range_df = standard.price_vs_adjacent_years(
        spark, sparse, 2018, first_year=2016
    )
    assert wider_range_df.first().AvgPricePrevYear == 1


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_report_contains_all_rows_in_order(spark, request, tmp_path, tables):
    folder = request.getfixturevalue(tables)
    result = report.olap_report(spark, folder, str(tmp_path))
    data_lines_df = result.where(col("line_text").startswith("(")).drop("line_no")
    assert_matches_sql(data_lines_df, folder, load_statement("report_rows"))

    lines = result.collect()
    assert [line.line_no for line in lines] == list(range(1, len(lines) + 1))
    written_bytes = b"".join(
        part.read_bytes() for part in sorted(tmp_path.glob("part-*"))
    )
    assert written_bytes.decode() == "".join(f"{line.line_text}\n" for line in lines)

    sections = [
        [text for _, number, text in lines if number == section_no]
        for section_no in range(1, 13)
    ]
    assert sum(sections, []) == [line.line_text for line in lines]
    assert all(section[0].startswith(" ==== ") for section in sections)
    for section_no, name in ((10, "top_regions"), (11, "cumulative_volume")):
        _, expected_rows = run_sql(folder, load_statement(name))
        formatted_rows = [
            ["NULL" if value is None else str(value) for value in row]
            for row in expected_rows
        ]
        assert sections[section_no - 1][1:] == [
            f"({', '.join(values)})" for values in formatted_rows
        ]


def test_city_report_has_one_line_per_result_row(spark, awkward):
    query_names = [
        "dice_city_year",
        "dice_city_month",
        "cities_of_year",
        "city_months_of_year",
    ]
    results = [run_sql(awkward, load_statement(name))[1] for name in query_names]
    expected_counts = {
        (section_no,): len(rows) + 1 for section_no, rows in enumerate(results, start=1)
    }
    assert (
        row_multiset(report.city_report(spark, awkward).select("section_no"))
        == expected_counts
    )


def test_rerun_overwrites_report(spark, tmp_path):
    for num_rows in (50, 1):
        report.write_report(
            spark, [report.Section("Numbers", spark.range(num_rows))], str(tmp_path)
        )
    text = "".join(part.read_text() for part in sorted(tmp_path.glob("part-*")))
    assert text == " ==== Numbers ==== \n(0)\n"


def test_rerun_overwrites_export_and_summary(spark, awkward, sparse, tmp_path):
    for folder in (awkward, sparse):
        export_df = export.star_export(spark, folder, str(tmp_path / "export"))
        summary_df = summaries.monthly_summary(spark, folder, str(tmp_path / "summary"))
    assert (export_df.count(), summary_df.count()) == (3, 2)
    year_partitions = sorted(
        path.name.partition("=")[2] for path in tmp_path.glob("export/sale_year=*")
    )
    assert year_partitions == ["2016", "2018", "__HIVE_DEFAULT_PARTITION__"]


def test_summary_merge_is_idempotent_per_batch(spark, sparse, tmp_path):
    def merge_batches(*batch_ids):
        rows = [
            staged_row(batch_id=batch_id, sale_date="2016-01-31")
            for batch_id in batch_ids
        ]
        summary = summaries.MonthlyVolumes(spark, str(tmp_path))
        summary.merge(make_df(spark, "staged_sales", rows))
        return sorted(
            row_multiset(summary.read().drop("region_name", "sale_month")).elements()
        )

    summaries.MonthlyVolumes(spark, str(tmp_path)).rebuild(open_cube(spark, sparse))
    assert (
        merge_batches(5, 5)
        == merge_batches(5, 5)
        == [(2016, 3, 210, "updated"), (2018, 1, 20, "unchanged")]
    )
    assert merge_batches(4, 5)[0] == (2016, 4, 310, "updated")
