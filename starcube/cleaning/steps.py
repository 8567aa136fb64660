"""Individual cleaning steps, each applied to `raw_sales` in isolation to show its effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starcube.cleaning import rules
from starcube.functions.numbers import truncate
from starcube.functions.text import parse_date
from starcube.model import EXCLUDED_YEAR, VOLUME_COLUMNS
from starcube.operators.frames import drop_columns
from starcube.sources.tables import read_table


def rows_outside_year(
    spark: SparkSession, folder: str, year: int = EXCLUDED_YEAR
) -> DataFrame:
    """Return the rows whose `sale_year` is null or differs from `year`, ignoring `sale_date`."""
    return rules.exclude_value(
        read_table(spark, folder, "raw_sales"), "sale_year", year
    )


def complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows with no null or NaN in any column."""
    return rules.drop_incomplete(read_table(spark, folder, "raw_sales"))


def rows_without_row_number(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the source's `row_no` column, which is not a meaningful key."""
    return drop_columns(read_table(spark, folder, "raw_sales"), "row_no")


def parsed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct date string with its parsed date (null if invalid) and row count."""
    by_date = read_table(spark, folder, "raw_sales").groupBy("sale_date")
    return by_date.agg(
        parse_date(col("sale_date")).alias("day"), count("*").alias("raw_rows")
    )


def truncated_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate the eight volume columns toward zero; values not fitting a bigint become null."""
    truncated_columns = (truncate(col(name)).alias(name) for name in VOLUME_COLUMNS)
    return read_table(spark, folder, "raw_sales").select("row_no", *truncated_columns)


def labels_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cast year and region to their staged string form, without trimming or changing case."""
    string_columns = (col(name).cast("string") for name in ("sale_year", "region_name"))
    return read_table(spark, folder, "raw_sales").select("row_no", *string_columns)


def distinct_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct types, including null. Each type remaining after cleaning gets a code."""
    return read_table(spark, folder, "raw_sales").select("type_name").distinct()
