"""Validation rules that determine which rows are staged.

Validation adds `reason` and `column_name` to every row: the first failed rule and the failing
column, or null if the row is valid. Rows in the excluded year and incomplete rows are simply
dropped. Rows rejected for any other reason are unparseable and are quarantined.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    expr,
    get,
    isnotnull,
    isnull,
    map_from_arrays,
    map_values,
    when,
)

from starcube.functions.columns import any_of, nested_literal, first_match
from starcube.functions.numbers import truncate
from starcube.functions.text import (
    parse_any_double,
    parse_date,
    parse_double,
    parse_int,
)
from starcube.model import (
    EXCLUDED_YEAR,
    RAW_COLUMNS,
    RAW_NUMERIC_COLUMNS,
    TYPE_CODES,
    VOLUME_COLUMNS,
)
from starcube.operators.frames import require_columns, select_without_pushdown
from starcube.sources.extracts import map_raw_columns, extra_fields_map

DROP_REASONS = ("excluded_year", "incomplete")

Rule = tuple[Column, str, str | None]


@dataclass(frozen=True)
class FormatOptions:
    """Options that relax the standard schema and strict parsing used by cleaning.

    date_formats: additional Spark datetime patterns, such as "M/d/yyyy". They are tried first.
    any_number: accept exponents, a plus sign and any number of digits in prices and volumes.
    extra_columns: also stage non-standard columns, such as `city_name`. As with standard columns,
        a row is incomplete if it has a missing value in one of its own file's extra columns.
    prices_in_cents: round prices to two decimals as the star schema does, since a double can have
        more digits than the loader accepts.
    """

    date_formats: tuple[str, ...] = ()
    any_number: bool = False
    extra_columns: bool = False
    prices_in_cents: bool = False


STRICT_FORMAT = FormatOptions()


def is_missing(name: str) -> Column:
    """Return a predicate that is true when the raw column is null or NaN."""
    return expr(
        f"{name} IS NULL OR isnan({name})"
        if name in RAW_NUMERIC_COLUMNS
        else f"{name} IS NULL"
    )


def should_quarantine() -> Column:
    """Return a predicate that is true when a validated row should be quarantined."""
    return ~col("reason").isin(*DROP_REASONS)


def exclude_value(df: DataFrame, column: str, value: object) -> DataFrame:
    """Filter out rows where `column` equals `value`, keeping nulls."""
    return df.where(~col(column).eqNullSafe(value))


def drop_incomplete(raw_df: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any raw column, including the row number."""
    return raw_df.where(~any_of(is_missing(name) for name in RAW_COLUMNS))


def get_extra_column_names(raw_df: DataFrame) -> list[str]:
    """Return the names of the columns that are not in the standard raw schema."""
    return [name for name in raw_df.columns if name not in RAW_COLUMNS]


def validate_raw_rows(
    raw_df: DataFrame,
    excluded_year: int = EXCLUDED_YEAR,
    options: FormatOptions = STRICT_FORMAT,
) -> DataFrame:
    """Validate typed raw rows, preserving their values and adding the parsed date as `day`.

    If extra columns are enabled, they are stored as strings in the `extra` map column.
    """
    require_columns(raw_df, RAW_COLUMNS)
    derived_columns = [parse_date(col("sale_date"), options.date_formats).alias("day")]
    if options.extra_columns:
        names = get_extra_column_names(raw_df)
        string_columns = (
            col(f"`{name.replace('`', '``')}`").cast("string") for name in names
        )
        values = array(*string_columns).cast("array<string>")
        derived_columns.append(
            map_from_arrays(nested_literal(names, "array<string>"), values).alias(
                "extra"
            )
        )
    parsed_df = raw_df.select(*RAW_COLUMNS, *derived_columns)
    return _with_reject_reason(
        parsed_df,
        [
            (col("sale_year") == excluded_year, "excluded_year", "sale_year"),
            *((is_missing(name), "incomplete", name) for name in RAW_COLUMNS),
            *_extra_column_rules(options),
            (isnull("day"), "bad_date", "sale_date"),
            *(
                (truncate(col(name)).isNull(), "bad_volume", name)
                for name in VOLUME_COLUMNS
            ),
        ],
    )


def validate_records(
    records: DataFrame,
    excluded_year: int = EXCLUDED_YEAR,
    options: FormatOptions = STRICT_FORMAT,
) -> DataFrame:
    """Validate extract records, adding the same columns as `validate_raw_rows`.

    All records keep `file_id` and `line_no`; only those that may be quarantined keep `line_text`.
    """
    passthrough = ("file_id", "line_no", "line_text", "malformed")
    if options.extra_columns:
        records = records.withColumn("extra", extra_fields_map())
        passthrough = (*passthrough, "extra")
    parsed_df = select_without_pushdown(
        map_raw_columns(records, *passthrough),
        *passthrough,
        first_match((isnull(name), name) for name in RAW_COLUMNS).alias(
            "first_missing"
        ),
        parse_date(col("sale_date"), options.date_formats).alias("day"),
        *(
            _parse_numeric_column(name, options).alias(name)
            for name in RAW_NUMERIC_COLUMNS
        ),
        # '2015.0' must match the excluded year even though it does not parse as an integer.
        parse_double(col("sale_year")).alias("year_number"),
        parse_int(col("sale_year")).alias("sale_year"),
        "type_name",
        "region_name",
    )
    validated_df = _with_reject_reason(
        parsed_df,
        [
            (col("malformed"), "malformed", None),
            (col("year_number") == excluded_year, "excluded_year", "sale_year"),
            *(
                (col("first_missing") == name, "incomplete", name)
                for name in RAW_COLUMNS
            ),
            *_extra_column_rules(options),
            (isnull("day"), "bad_date", "sale_date"),
            *(
                (isnull(name), "bad_number", name)
                for name in (*RAW_NUMERIC_COLUMNS, "sale_year")
            ),
        ],
    )
    needs_line_text = should_quarantine() | ~col("type_name").isin(*TYPE_CODES)
    validated_df = validated_df.withColumn(
        "line_text", when(needs_line_text, col("line_text"))
    )
    return validated_df.drop("malformed", "first_missing", "year_number")


def get_valid_rows(
    validated_df: DataFrame, options: FormatOptions = STRICT_FORMAT
) -> DataFrame:
    """Return the valid rows cast to the staging data types, with `type_name` not yet encoded."""
    price = col("average_price")
    return validated_df.where(isnull("reason")).select(
        col("day").alias("sale_date"),
        (F.round(price, 2) if options.prices_in_cents else price).alias(
            "average_price"
        ),
        *(col(name).cast("bigint") for name in VOLUME_COLUMNS),
        "sale_year",
        col("region_name").cast("string"),
        "type_name",
        *(["extra"] if options.extra_columns else []),
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows with all raw columns, the reject reason and the failing column."""
    return validated_df.where(isnotnull("reason")).select(
        "reason", "column_name", *RAW_COLUMNS
    )


def _parse_numeric_column(name: str, options: FormatOptions) -> Column:
    if not options.any_number:
        return parse_double(col(name))
    number = parse_any_double(col(name))
    return (
        when(truncate(number).isNotNull(), number) if name in VOLUME_COLUMNS else number
    )


def _extra_column_rules(options: FormatOptions) -> list[Rule]:
    if not options.extra_columns:
        return []
    return [
        (exists(map_values("extra"), lambda value: value.isNull()), "incomplete", None)
    ]


def _with_reject_reason(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    conditions, reasons, columns = zip(*rules, strict=True)
    first_failed_rule = first_match(
        (condition, index) for index, condition in enumerate(conditions)
    )
    return (
        select_without_pushdown(df, "*", first_failed_rule.alias("rule_no"))
        .withColumn("reason", get(nested_literal(reasons, "array<string>"), "rule_no"))
        .withColumn(
            "column_name", get(nested_literal(columns, "array<string>"), "rule_no")
        )
        .drop("rule_no")
    )
