"""Data profiling of typed raw rows before cleaning."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnan,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
    year,
)
from pyspark.sql.types import FractionalType, IntegralType, StructField

from starcube.functions.text import parse_date
from starcube.model import EXCLUDED_YEAR
from starcube.operators.frames import union_all
from starcube.operators.labels import assign_codes
from starcube.plans.concurrency import run_concurrently


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's non-missing, missing and exact distinct counts, and its min and max.

    NaN counts as missing, and min and max cover only the finite values of numeric columns. All
    columns are profiled with a single scan and a single shuffle of value counts.
    """
    slot_types = {"whole": "bigint", "real": "double", "text": "string"}

    def to_value_struct(field: StructField) -> Column:
        value, target_slot = col(field.name), "text"
        if isinstance(field.dataType, IntegralType):
            target_slot = "whole"
        elif isinstance(field.dataType, FractionalType):
            value, target_slot = when(~isnan(value), value), "real"
        values = (
            lit(value if slot == target_slot else None).cast(data_type).alias(slot)
            for slot, data_type in slot_types.items()
        )
        return struct(lit(field.name).alias("column_name"), *values)

    unpivoted_df = df.select(inline(array(*map(to_value_struct, df.schema))))
    # Zero-count placeholders keep every column in the profile even when the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("count")
    )
    value_counts = union_all(
        [unpivoted_df.groupBy("column_name", *slot_types).count(), placeholders]
    )

    is_present = isnotnull("whole") | isnotnull("real") | isnotnull("text")
    numeric_value = coalesce("real", col("whole").cast("double"))
    finite_value = when(F.abs(numeric_value) < float("inf"), numeric_value)
    return value_counts.groupBy("column_name").agg(
        F.sum(when(is_present, col("count")).otherwise(0)).alias("present_values"),
        F.sum(when(is_present, 0).otherwise(col("count"))).alias("missing_values"),
        count_if(is_present).alias("distinct_values"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )


def count_year_mismatches(
    raw_df: DataFrame, excluded_year: int = EXCLUDED_YEAR
) -> DataFrame:
    """Count rows whose `sale_year` differs from the year of `sale_date`, per pair of years.

    Cleaning filters on the year column while reports use the date; `effect` shows whether the rows
    are wrongly dropped or kept as a result.
    """
    # Aggregate first to avoid parsing the same date for every row.
    date_counts = raw_df.groupBy("sale_year", "sale_date").count()
    date_counts = date_counts.withColumn("day", parse_date(col("sale_date")))
    effect = (
        when(col("sale_year") == excluded_year, "wrongly_dropped")
        .when(col("date_year") == excluded_year, "wrongly_kept")
        .otherwise("none")
    )
    return (
        date_counts.withColumn("date_year", year("day"))
        .groupBy("sale_year", "date_year")
        .agg(
            F.sum("count").alias("raw_rows"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
        .where(col("sale_year") != year("first_date"))
        .withColumn("effect", effect)
    )


def count_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct labels, with their row counts and the codes they would get."""

    def count_and_encode(column: str) -> DataFrame:
        label_counts = df.groupBy(col(column).alias("label")).agg(
            count("*").alias("label_rows")
        )
        encoded_df = assign_codes(label_counts.dropna())
        return encoded_df.select(
            lit(column).alias("column_name"), "label", "code", "label_rows"
        )

    return union_all(
        run_concurrently(
            df.sparkSession, *(partial(count_and_encode, name) for name in columns)
        )
    )


def get_first_n_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the `order_by` columns of the first `n` rows, nulls last, numbered by `place_no`."""
    sort_keys = [asc_nulls_last(name) for name in order_by]
    head_df = df.select(*order_by).orderBy(*sort_keys).limit(n)
    return head_df.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("place_no"), *order_by
    )
