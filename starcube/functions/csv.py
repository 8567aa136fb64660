"""Line-by-line parsing of the CSV dialect used by delivered extracts.

Spark's CSV reader silently repairs malformed quoting and applies the first file's header to every
file. Schemas vary by delivery and malformed lines must be reported, so lines are split here instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Placeholder values that data providers use for null.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = r'\G"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed.

    A valid field either contains no double quotes or is quoted, with inner quotes doubled.
    """
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN), 1
    )
    unescaped = transform(raw_fields, lambda field: replace(field, lit('""'), lit('"')))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), unescaped
    )


def nullify_missing(column: str) -> Column:
    """Replace missing-value markers in the column with null."""
    return expr(f"IF({column} IN {MISSING_MARKERS}, NULL, {column})")
