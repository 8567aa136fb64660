"""Strict string parsers. Input is not trimmed, and values in any other format parse to null."""

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_replace,
    translate,
    try_to_date,
    when,
)

from starcube.model import MEASURE_TYPE

# An optional minus sign and 1 to 15 digits. Decimals allow one decimal point between two digits.
INTEGER_PATTERN = r"\A-?[0-9]{1,15}\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?+\z"
MAX_DIGITS = 15
# Allows any number of digits, either sign, a leading or trailing decimal point, and an exponent.
ANY_NUMBER_PATTERN = (
    r"\A[-+]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][-+]?+[0-9]++)?+\z"
)

# Zero-padded yyyy-MM-dd, yyyy/MM/dd and MM/dd/yyyy. Year 0000 is not a valid calendar year.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
YEAR_FIRST_DATE_PATTERN = r"\A(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
MONTH_FIRST_DATE_PATTERN = r"\A([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4})\z"


def is_number(text: Column) -> Column:
    """Check whether a string is a plain decimal number of at most `MAX_DIGITS` digits."""
    within_length_limit = octet_length(text) <= MAX_DIGITS
    within_digit_limit = octet_length(translate(text, "-.", "")) <= MAX_DIGITS
    return text.rlike(DECIMAL_PATTERN) & (within_length_limit | within_digit_limit)


def parse_bigint(text: Column) -> Column:
    """Parse an integer string as a bigint: '007' gives 7, while '48.0' and ' 7' give null."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """Parse an integer string as an int, returning null outside the signed 32-bit range."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a plain decimal string as a double."""
    return when(is_number(text), text.try_cast("double"))


def parse_any_double(text: Column) -> Column:
    """Parse a finite double, allowing spreadsheet formats such as '1e6' or '1.1000000000000001'."""
    number = text.try_cast("double")
    return when(text.rlike(ANY_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_measure(text: Column) -> Column:
    """Parse a decimal string as a measure, rounding half away from zero. Overflow gives null."""
    return when(is_number(text), text.try_cast(MEASURE_TYPE))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd, yyyy/MM/dd or MM/dd/yyyy format.

    Any additional `formats`, given as Spark datetime patterns, are tried first and in order.
    """
    iso_text = (
        when(text.rlike(ISO_DATE_PATTERN), text)
        .when(text.rlike(YEAR_FIRST_DATE_PATTERN), translate(text, "/", "-"))
        .when(
            text.rlike(MONTH_FIRST_DATE_PATTERN),
            regexp_replace(text, MONTH_FIRST_DATE_PATTERN, "$3-$1-$2"),
        )
    )
    return coalesce(
        *(try_to_date(text, fmt) for fmt in formats), iso_text.try_cast("date")
    )


def parse_name(text: Column, max_length: int) -> Column:
    """Return the string unchanged if it has 1 to `max_length` code points, otherwise null."""
    return when(length(text).between(1, max_length), text)


def plain_text(number: Column) -> Column:
    """Format a double as a string that round-trips, avoiding scientific notation where possible."""
    default_text = number.cast("string")
    fixed_point_text = regexp_replace(
        format_string("%.20f", number), r"(?<=[0-9])0+\z", ""
    )
    use_fixed_point = default_text.contains("E") & (
        fixed_point_text.try_cast("double") == number
    )
    return when(use_fixed_point, fixed_point_text).otherwise(default_text)


def fold_name(name: Column) -> Column:
    """Lowercase a name and strip its accents. Uses a UDF, so apply it to distinct names only."""

    # Spark has no Unicode normalisation, and its collations also equate 'ß' with 'ss'.
    @pandas_udf("string")
    def decompose(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFD", text), na_action="ignore"
        )

    return _fold_case_and_accents(decompose(name))


def folded_literal(name: str) -> Column:
    """Apply the same normalisation as `fold_name` to a string literal."""
    return _fold_case_and_accents(lit(unicodedata.normalize("NFD", name)))


def _fold_case_and_accents(decomposed: Column) -> Column:
    return lower(regexp_replace(decomposed, r"\p{M}", ""))
