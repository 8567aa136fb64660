"""Helpers for building small test tables and comparing DataFrames with DuckDB query results."""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from starcube.model import BATCH_SCHEMA, RAW_SCHEMA
from starcube.sources.tables import STAR_SCHEMAS

SCHEMAS = STAR_SCHEMAS | {
    "extract_lines": "file_id bigint, line_no bigint, line_text string",
    "raw_sales": RAW_SCHEMA,
    "staged_sales": BATCH_SCHEMA,
}
HEADER = (
    ",Date,AveragePrice,Total Volume,4046,4225,4770,"
    "Total Bags,Small Bags,Large Bags,XLarge Bags,type,year,region"
)
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def raw_row(**overrides: object) -> dict:
    """Return a valid raw sales row with the given overrides applied."""
    row = {
        "row_no": 0,
        "sale_date": "2017-01-01",
        "average_price": 1.5,
        "total_volume": 100.9,
    }
    row |= {
        "plu_code_4046": 1.1,
        "plu_code_4225": 2.2,
        "plu_code_4770": 3.3,
        "total_bags": 16.5,
    }
    row |= {"small_bags": 4.4, "large_bags": 5.5, "xlarge_bags": 6.6}
    return (
        row
        | {"type_name": "organic", "sale_year": 2017, "region_name": "Boston"}
        | overrides
    )


def staged_row(**overrides: object) -> dict:
    """Return a loadable staged sales row with the given overrides applied."""
    row = {"batch_id": 1, "staged_at": datetime(2020, 1, 1), "sale_date": "2017-01-01"}
    row |= {"average_price": "1.5", "total_volume": "100", "total_bags": "15"}
    row |= {"plu_code_4046": "1", "plu_code_4225": "2", "plu_code_4770": "3"}
    row |= {"small_bags": "4", "large_bags": "5", "xlarge_bags": "6"}
    return (
        row
        | {"sale_year": "2017", "region_name": "Boston", "type_encoded": "1"}
        | overrides
    )


def arrow_table(table_name: str, rows: Sequence[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema from tuples or dicts (omitted keys are null)."""
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [
        dict(zip(schema.names, r, strict=True)) if isinstance(r, tuple) else r
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame with the named table's schema."""
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def write_tables(folder: Path, **tables: Sequence[Mapping | tuple]) -> str:
    """Write every table to `folder` as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        table = arrow_table(name, tables.get(name, []))
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=1000)
    return str(folder)


def row_multiset(df: DataFrame) -> Counter:
    """Collect the DataFrame as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def run_sql(folder: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the tables in `folder` and return its (name, type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        column_info = connection.execute(f"DESCRIBE {sql}").fetchall()
        rows = connection.execute(sql).fetchall()
    columns = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in column_info
    ]
    return columns, rows


def assert_matches_sql(
    result: DataFrame, folder: str, sql: str, ordered: bool = False
) -> None:
    """Assert that the schema and rows match the DuckDB result, with a small tolerance for doubles."""
    columns, expected = run_sql(folder, sql)
    assert result.dtypes == columns
    actual = [tuple(row) for row in result.collect()]
    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def prefetch_case_results(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[object, Future]]:
    """Submit `check(case)` to a thread pool for each selected test in the module with a `case` parameter.

    Small queries use only one core, so running several concurrently makes the suite much faster.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    cases = [
        test.callspec.params["case"] for test in tests if "case" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {case: pool.submit(check, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    non_doubles = [repr(value) for value in row if not isinstance(value, float)]
    doubles = [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
    return non_doubles, doubles, repr(row)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
