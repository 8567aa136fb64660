"""Test the integrity constraints on a synthetic star schema that violates all of them."""

from datetime import date

from starcube.quality.integrity import check_constraints
from starcube.statements import load_statement
from tests.support import assert_matches_sql, write_tables


def test_detects_violations_of_every_constraint(spark, tmp_path):
    def make_invalid_rows(key, other_key):
        return [
            (1, *key),
            (1, *key),
            (None, *other_key),
            (2, None, *key[1:]),
            (3, None, *key[1:]),
        ]

    foreign_keys = (
        "date_id",
        "product_id",
        "type_id",
        "region_id",
        "bags_id",
        "city_id",
    )
    folder = write_tables(
        tmp_path,
        fact_sales=[
            {"sale_id": 1} | dict.fromkeys(foreign_keys, dim_id) for dim_id in (1, 99)
        ]
        + [{}],
        dim_date=make_invalid_rows([date(2017, 1, 1)], [date(2017, 1, 2)]),
        dim_product=make_invalid_rows([1, 2, 3], [3, 2, 1]),
        dim_bags=make_invalid_rows([1, 2, 3], [3, 2, 1]),
        dim_type=make_invalid_rows(["😀" * 20], ["t" * 21]),
        dim_region=make_invalid_rows(["😀" * 50], ["r" * 51]),
        dim_city=make_invalid_rows(["😀" * 50], ["c" * 51]),
    )
    result = check_constraints(spark, folder)
    assert_matches_sql(result, folder, load_statement("check_constraints"))

    expected_violations = {"primary_key": 3, "not_null": 2, "unique": 2}
    rows = result.collect()
    assert len(rows) == 28
    assert all(
        row.violations == expected_violations.get(row.rule_name, 1) for row in rows
    )
