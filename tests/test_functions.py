"""Tests for text parsing, CSV splitting and exact arithmetic against plain Python references.

The malformed inputs are synthetic.
"""

import itertools
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starcube.functions import numbers, text
from starcube.functions.csv import split_fields

FEW_EXAMPLES = settings(max_examples=5, deadline=None, database=None, derandomize=True)
MEASURES = st.integers(1 - 10**10, 10**10 - 1).map(
    lambda cents: Decimal(cents).scaleb(-2)
)


def apply(spark, function, values, arrow_type=pa.string()):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, arrow_type)}))
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            text.parse_int,
            {"007": 7, "-0": 0, "2147483647": 2**31 - 1, "-2147483648": -(2**31)},
            ["2147483648", "10.9", "48.0", "+1", " 1", "1\n", "", "٣", "0" * 16],
        ),
        (text.parse_bigint, {"9" * 15: 10**15 - 1}, ["9" * 16, "1L"]),
        (
            text.parse_double,
            {"-1.5": -1.5, "1234567.12345678": 1234567.12345678, "3": 3.0},
            ["1234567.123456789", ".5", "5.", "1e3", "NaN", "1.2.3", "1,5", "-"],
        ),
        (
            text.parse_measure,
            {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01"), "0.004": Decimal(0)},
            ["99999999.995", "100000000"],
        ),
        (
            text.parse_iso_date,
            {"2020-02-29": date(2020, 2, 29), "0001-01-01": date(1, 1, 1)},
            ["2019-02-29", "2019-1-01", "2019/01/01", "2019-01-01T00", "0000-01-01"],
        ),
        (
            text.parse_date,
            {
                date_str: date(2017, 3, 4)
                for date_str in ("2017-03-04", "2017/03/04", "03/04/2017")
            },
            ["13/01/2017", "3/4/2017", "03-04-2017", "2017/03-04", "02/30/2017"],
        ),
        (
            lambda name: text.parse_name(name, 2),
            {"😀😀": "😀😀", " ": " "},
            ["", "abc"],
        ),
    ],
)
def test_parsers_accept_valid_text_and_return_null_otherwise(
    spark, function, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, None])
    assert apply(spark, function, list(expected)) == list(expected.values())


def test_fold_name_normalizes_only_case_and_accents(spark):
    names = ["Vélmor", "Ve\u0301lmor", "VELMOR", "velmor ", "İz", "Straße", "ø", None]
    expected = ["velmor", "velmor", "velmor", "velmor ", "iz", "straße", "ø", None]
    assert apply(spark, text.fold_name, names) == expected


def test_doubles_are_formatted_without_scientific_notation(spark):
    formatted = apply(
        spark, text.plain_text, [1e7, 1.25e-5, 100.0, float("inf")], pa.float64()
    )
    assert formatted == ["10000000.0", "0.0000125", "100.0", "Infinity"]


@FEW_EXAMPLES
@given(st.lists(st.floats(allow_nan=False), min_size=50))
def test_formatted_doubles_round_trip(spark, values):
    assert [
        float(formatted)
        for formatted in apply(spark, text.plain_text, values, pa.float64())
    ] == values


def test_truncate_rounds_toward_zero_and_returns_null_outside_int64(spark):
    values = [2.9, -2.9, -(2.0**63), 2.0**63, float("nan"), float("-inf"), None]
    expected = [2, -2, -(2**63), None, None, None, None]
    assert apply(spark, numbers.truncate, values, pa.float64()) == expected


@FEW_EXAMPLES
@given(st.lists(st.lists(st.none() | MEASURES, min_size=1, max_size=8), min_size=20))
def test_sums_and_means_are_exact(spark, groups):
    rounding_ties = [
        [Decimal(cents) / 100, *[Decimal(0)] * 31] for cents in (1, -1, 333, -777)
    ]
    groups = groups + rounding_ties
    keys = [index for index, group in enumerate(groups) for _ in group]
    values = pa.array(itertools.chain(*groups), pa.decimal128(10, 2))
    df = spark.createDataFrame(pa.table({"key": keys, "value": values}))
    result_df = df.groupBy("key").agg(
        numbers.exact_sum("value"), numbers.exact_mean("value")
    )

    for key, total, mean in result_df.collect():
        non_null = [value for value in groups[key] if value is not None]
        if non_null:
            assert total == sum(non_null)
            assert mean == (total / len(non_null)).quantize(
                Decimal("0.000001"), ROUND_HALF_UP
            )
        else:
            assert (total, mean) == (None, None)


def reference_csv_split(line):
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char != '"' and state != "closed":
            fields[-1] += char
            state = "plain" if state == "start" else state
        elif char != '"' or state == "plain":
            return None
        else:
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars) for n in range(8) for chars in itertools.product('",a', repeat=n)
    ]
    assert apply(spark, split_fields, lines) == [
        reference_csv_split(line) for line in lines
    ]


def test_split_fields_handles_very_long_lines(spark):
    lines = ['"' + 'a""' * 100_000 + '",b', '"x",' * 50_000]
    assert apply(spark, split_fields, lines) == [
        reference_csv_split(line) for line in lines
    ]
