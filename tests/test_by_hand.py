"""Edge-case query tests using small synthetic inputs and hand-computed expected results."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from starcube.loading.job import load_staged_folder
from starcube.plans.cube import Cube
from starcube.queries import QUERIES
from tests.support import HEADER, staged_row, row_multiset, write_tables

START_DATE = date(2017, 1, 1)
RECORD_TEMPLATE = "0,2017-01-01,1.5,{},1,2,3,15,4,5,6,organic,2017,Salem"


def date_at_offset(number):
    return START_DATE + timedelta(number)


def make_fact(volume=1, price=1, on=START_DATE, region="A", kind="0", city="X"):
    return {
        "date": on,
        "region": region,
        "type": kind,
        "city": city,
        "measures": (price, volume),
    }


def exact(number):
    return None if number is None else Decimal(str(number))


def make_star_tables(facts):
    id_maps = {dim: {} for dim in ("date", "region", "type", "city")}
    fact_rows = [
        {"sale_id": sale_id, "product_id": 1, "bags_id": 1}
        | {
            f"{dim}_id": ids.setdefault(fact[dim], len(ids) + 1)
            for dim, ids in id_maps.items()
        }
        | dict(
            zip(
                ("average_price", "total_volume"),
                map(exact, fact["measures"]),
                strict=True,
            )
        )
        for sale_id, fact in enumerate(facts, start=1)
    ]
    dim_tables = {
        f"dim_{dim}": [(i, value) for value, i in ids.items()]
        for dim, ids in id_maps.items()
    }
    return dim_tables | {
        "fact_sales": fact_rows,
        "dim_product": [(1, 1, 2, 3)],
        "dim_bags": [(1, 4, 5, 6)],
    }


def make_extract_lines(*files):
    return [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files, start=1)
        for line_no, line in enumerate(lines)
    ]


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name, facts=(), **tables):
        folder = write_tables(tmp_path / "tables", **make_star_tables(facts) | tables)
        return row_multiset(QUERIES[name](spark, folder))

    return run_query


def test_reporting_gap_threshold_is_eight_days(answer):
    facts = [make_fact(on=date_at_offset(n)) for n in (0, 0, 7, 15)] + [
        make_fact(on=date_at_offset(11), city="Y")
    ]
    assert answer("reporting_gaps", facts) == {
        (1, date_at_offset(7), date_at_offset(15), 7, "X"): 1
    }


def test_moving_average_looks_back_27_days_and_weights_facts_equally(answer):
    facts = [
        make_fact(price=1),
        make_fact(price=2),
        make_fact(price=6, on=date_at_offset(27)),
        make_fact(price=9, on=date_at_offset(28)),
    ]
    assert answer(
        "moving_average_price", [*facts, make_fact(price=None, on=date_at_offset(5))]
    ) == Counter(
        [
            ("A", "0", date_at_offset(0), 1.5, 2, 1.5),
            ("A", "0", date_at_offset(27), 6, 3, 3),
            ("A", "0", date_at_offset(28), 9, 2, 7.5),
        ]
    )


@pytest.mark.parametrize(("other_volume", "n_cells"), [(1, 1), (1.01, 0)])
def test_iceberg_threshold_includes_exactly_ten_times_the_mean(
    answer, other_volume, n_cells
):
    # The 11 cells sum to 110, so the threshold (10x the mean) is 100.
    small_facts = [make_fact(on=date_at_offset(n)) for n in range(1, 10)] + [
        make_fact(other_volume, city=None)
    ]
    cells = answer(
        "iceberg_cells",
        [make_fact(60), make_fact(40), make_fact(None, region="B"), *small_facts],
    )
    assert cells == Counter([("A", "X", START_DATE, 2, 100)] * n_cells)


def test_organic_premium_requires_both_types_and_share_requires_nonzero_volume(answer):
    facts = [
        make_fact(10, 1),
        make_fact(20, 2),
        make_fact(10, 2.25, kind="1"),
        make_fact(99, 9, kind="2"),
    ]
    facts += [
        make_fact(5, 3, region="B"),
        make_fact(5, 3, region="C"),
        make_fact(-5, 1, region="C", kind="1"),
    ]
    assert answer("organic_premium", [*facts, make_fact(None, 7, kind="1")]) == Counter(
        [
            ("A", 2017, 1, 1.5, 2.25, 0.75, 0.25),
            ("B", 2017, 1, 3, None, None, 0),
            ("C", 2017, 1, 3, 1, -2, None),
        ]
    )


def test_ties_share_rank_and_previous_rank_is_null_after_missing_year(answer):
    facts = [make_fact(4), make_fact(4, region="B"), make_fact(2, region="C")]
    facts += [
        make_fact(0, on=date(2018, 5, 1), region="C"),
        make_fact(3, on=date(2019, 5, 1)),
    ]
    assert answer("region_rank_by_year", facts) == Counter(
        [
            (2017, "A", 4, 1, 0.4, None),
            (2017, "B", 4, 1, 0.4, None),
            (2017, "C", 2, 3, 0.2, None),
            (2018, "C", 0, 1, None, 3),
            (2019, "A", 3, 1, 1, None),
        ]
    )


def test_year_over_year_compares_only_consecutive_years(answer):
    volumes = {(2016, 1): 4, (2016, 3): 0, (2017, 1): 6, (2017, 3): 5, (2019, 1): 7}
    facts = [
        make_fact(volume, on=date(*year_month, 9))
        for year_month, volume in volumes.items()
    ]
    assert answer("volume_year_over_year", facts) == Counter(
        [
            ("A", 2016, 1, 4, 4, None, None),
            ("A", 2016, 3, 0, 4, None, None),
            ("A", 2017, 1, 6, 6, 4, 1.5),
            ("A", 2017, 3, 5, 11, 0, None),
            ("A", 2019, 1, 7, 7, None, None),
        ]
    )


def test_drill_path_follows_highest_volume_and_breaks_ties_by_lowest_member(answer):
    october = date(2017, 10, 2)
    december = date(2017, 12, 1)
    facts = [
        make_fact(19, on=date(2018, 1, 1)),
        make_fact(9),
        make_fact(10, on=december),
    ]
    facts += [
        make_fact(5, on=october, region="a"),
        make_fact(2, on=october, region="Z"),
    ]
    facts += [
        make_fact(1.5, on=sale_date, region="Z", kind="1")
        for sale_date in (october, date(2017, 10, 9))
    ]
    assert answer("drill_path", facts) == Counter(
        [
            (1, "year", "2017", 29, 2),
            (2, "quarter", "4", 20, 2),
            (3, "month", "10", 10, 2),
            (4, "region", "Z", 5, 2),
            (5, "type", "1", 3, 2),
            (6, "date", "2017-10-02", 1.5, 2),
        ]
    )


def test_cube_has_sixteen_grouping_sets_and_averages_at_fact_grain(answer):
    cells = answer(
        "volume_cube",
        [make_fact(1, 1), make_fact(2, 2), make_fact(None, 6, region="B")],
    )
    periods = [(None, None, None), (2017, None, None), (2017, 1, None), (2017, 1, 1)]
    totals = {"A": (2, 3, 1.5), "B": (1, None, 6), None: (3, 3, 3)}
    assert cells == Counter(
        (region, type_name, *period, *measures)
        for region, measures in totals.items()
        for type_name in ("0", None)
        for period in periods
    )


def test_outliers_lie_beyond_three_iqrs_even_when_iqr_is_zero(answer):
    # With eight prices, Q1 and Q3 are the 2nd and 6th values (10 and 11), so the bounds are [7, 14].
    facts = [make_fact(price=price) for price in (7, 10, 10, 10, 11, 11, 14, 14.01)]
    facts += [make_fact(price=price, region="B") for price in (2, 2, 2, 2.01)]
    assert answer("price_outliers", facts) == Counter(
        [
            (8, "A", "0", 2017, exact(14.01), 10, 11),
            (12, "B", "0", 2017, exact(2.01), 2, 2),
        ]
    )


def test_late_arriving_batch_restates_quarter(answer):
    rows = [staged_row(), staged_row(), staged_row(batch_id=2, sale_date="2017-04-01")]
    rows += [staged_row(batch_id=5, sale_date="2017-03-31", total_volume="-0.505")]
    rows += [staged_row(batch_id=6, small_bags="4.5")]
    assert answer("restated_quarters", staged_sales=rows) == Counter(
        [
            ("Boston", 2017, 1, 1, 200, 200, False),
            ("Boston", 2017, 1, 5, exact(-0.51), exact(199.49), True),
            ("Boston", 2017, 2, 2, 100, 100, True),
        ]
    )


def test_staged_row_is_counted_once_when_multiple_facts_match(answer):
    facts = [make_fact(100, 1.5, region="Boston", kind="1")] * 2
    facts += [make_fact(100, None, region="Salem", kind="1")]
    rows = [
        staged_row(),
        staged_row(small_bags="004"),
        staged_row(average_price="1.51"),
    ]
    rows += [
        staged_row(region_name="Salem"),
        staged_row(batch_id=2, region_name="boston"),
    ]
    rows += [staged_row(batch_id=3, sale_date="")]
    actual = answer("already_loaded_rows", facts, staged_sales=rows)
    assert actual == {(1, 2, 2, 0, 200): 1, (2, 0, 0, 1, 0): 1}


def test_type_inference_widens_integers_with_missing_values_to_double(answer):
    records = ['1,"2",NA,2017-01-01,1e3', "-07,2.5,3", "1,2,3,4,5,too long"]
    lines = make_extract_lines([",a,b,c,d", *records], ["only"], ['bro"ken', "1"])
    assert answer("csv_infer_types", extract_lines=lines) == Counter(
        [
            (1, 0, "Unnamed: 0", "bigint", 0),
            (1, 1, "a", "double", 0),
            (1, 2, "b", "double", 1),
            (1, 3, "c", "string", 1),
            (1, 4, "d", "string", 1),
            (2, 0, "only", "string", 0),
        ]
    )


def test_file_audit_counts_malformed_records_and_detects_duplicates_by_ordered_lines(
    answer,
):
    valid = RECORD_TEMPLATE.format(1)
    too_short = "0,2017-01-01"
    too_long = RECORD_TEMPLATE.format("1,2")
    lines = make_extract_lines(
        [HEADER, valid, too_short, too_long],
        ["", HEADER, valid, "", too_short, too_long],
        [HEADER, too_short, valid, too_long],
        [HEADER.replace("Date", "date") + ",note"],
        ['"' + HEADER, valid],
    )
    assert answer("extract_file_audit", extract_lines=lines) == Counter(
        [
            (1, 3, 1, 1, 0, 0, None),
            (2, 3, 1, 1, 0, 0, 1),
            (3, 3, 1, 1, 0, 0, None),
            (4, 0, 0, 0, 1, 2, None),
            (5, 1, 1, 0, 14, 0, None),
        ]
    )


def test_file_total_is_exact_when_partial_sums_exceed_int64(answer):
    max_volume = 10**15 - 1
    records = [RECORD_TEMPLATE.format(max_volume)] * 9300 + [
        RECORD_TEMPLATE.format(-max_volume)
    ] * 9299
    outcomes = answer(
        "clean_files_strict",
        extract_lines=make_extract_lines([HEADER, *records], [HEADER]),
    )
    assert outcomes == {(1, "staged", 18_599, max_volume): 1, (2, "staged", 0, 0): 1}


def test_dimension_lookups_preserve_unmatched_rows(answer):
    rows = [staged_row(), staged_row(region_name=None, plu_code_4046="1.5")]
    tables = {"staged_sales": rows, "dim_region": [(7, "Boston")]}
    assert answer("region_ids", **tables) == {(1, "Boston", 7): 1, (1, None, None): 1}
    assert answer("product_ids", **tables) == {
        (1, 1, 2, 3, 1): 1,
        (1, None, 2, 3, None): 1,
    }


def test_unload_and_load_round_trip_preserves_cities(spark, warehouse, tmp_path):
    folder = write_tables(
        tmp_path / "tables", **make_star_tables([make_fact(2), make_fact(3, city=None)])
    )
    QUERIES["unload_facts"](spark, folder, f"{tmp_path}/staged")
    load_staged_folder(spark, f"{tmp_path}/staged", warehouse)
    assert row_multiset(Cube(warehouse).by("city_name").cells("total_volume")) == {
        ("X", 2): 1
    }
    assert warehouse.facts().count() == 2


def test_revenue_bridge_effects_sum_to_revenue_change(answer):
    # Prior year: 100 units earn 150. This year's 200 units would earn 300 at the prior
    # average price, or 350 at the prior price of each type.
    current_date = date(2018, 1, 1)
    facts = [
        make_fact(50, 1),
        make_fact(50, 2, kind="1"),
        make_fact(50, 1, current_date),
        make_fact(150, 2.5, current_date, kind="1"),
    ]
    # Region B: volume drops to 1/3, the prior average price is 2/3, and a new type replaces the old.
    facts += [
        make_fact(1, 2, region="B"),
        make_fact(2, 0, region="B"),
        make_fact(1, 5, current_date, "B", kind="1"),
    ]
    facts += [make_fact(region="C"), make_fact(on=date(2019, 1, 1), region="C")]
    assert answer("revenue_bridge", facts) == Counter(
        [
            ("A", 2018, 150, 425, 275, 75, 150, 50),
            ("B", 2018, 2, 5, 3, 0, exact(-1.3333), exact(4.3333)),
        ]
    )


def test_place_lookup_ignores_case_and_accents_but_not_whitespace(answer):
    volume_by_region = {"BOSTON": 1, "Bóston": 2, "Bóston": 4, "Boston ": 8}
    facts = [
        make_fact(volume, region=name, city="Chicago")
        for name, volume in volume_by_region.items()
    ]
    assert answer("place_lookup_folded", facts) == Counter(
        [("region", "boston", 2017, 1, 3, 7), ("city", "chicago", 2017, 1, 4, 15)]
    )


def test_repair_detects_duplicate_facts_after_merging_spelling_variants(answer):
    facts = [
        make_fact(),
        make_fact(region="á"),
        make_fact(2, region="a"),
        make_fact(region="B", city="Lost"),
    ]
    assert answer("repair_star", facts, dim_city=[(1, "X")]) == Counter(
        [
            ("dim_region", 2, "merged", 1),
            ("dim_region", 3, "merged", 1),
            ("dim_region", 4, "unused", None),
            ("fact_sales", 2, "copy", 1),
            ("fact_sales", 3, "moved", 1),
            ("fact_sales", 4, "dangling", None),
        ]
    )
