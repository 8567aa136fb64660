"""Read and parse CSV extracts as a table of lines: `file_id`, `line_no` and `line_text`.

The first non-empty line of each file is its header, and every later non-empty line is a record.
Headers are joined to the lines instead of collecting lines per file, so a large file stays
distributed across partitions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    left,
    length,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    size,
    transform,
    try_element_at,
    when,
)

from starcube.functions.columns import nested_literal
from starcube.functions.csv import MISSING_MARKERS, split_fields, nullify_missing
from starcube.functions.text import parse_bigint, parse_double, parse_int
from starcube.model import EXTRACT_HEADERS, RAW_COLUMNS, RAW_NUMERIC_COLUMNS
from starcube.operators.frames import select_without_pushdown
from starcube.operators.joins import lookup, materialize_if_large
from starcube.session import settings
from starcube.sources.files import listing_settings
from starcube.sources.scratch import materialize

_PARSERS = {
    "row_no": parse_bigint,
    "sale_year": parse_int,
    **dict.fromkeys(RAW_NUMERIC_COLUMNS, parse_double),
}


def read_lines(
    spark: SparkSession, source: str | list[str], folder: str | None = None
) -> DataFrame:
    """Read lines from a folder or list of files. `file_id` is the path and `line_no` is 1-based.

    Large files are read in splits. A line's number is its position within its split plus the line
    counts of the file's earlier splits. The scan is materialized in the scratch `folder` first so
    that the generated row IDs stay stable.
    """
    line = col("value")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    with settings(spark, listing_settings(spark, source)):
        text_df = spark.read.text(source, lineSep="\n", recursiveFileLookup=True)
    lines = text_df.select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("place"),
        stripped_line.alias("line_text"),
    )
    lines = materialize(lines, folder)

    split_keys = ["file_id", "split_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(*split_keys, (cumulative_lines - col("last_place")).alias("shift"))
    )
    return lookup(
        lines, materialize_if_large(offsets, folder), split_keys, row_id="place"
    ).select("file_id", (col("place") + col("shift")).alias("line_no"), "line_text")


def file_headers(lines: DataFrame, folder: str | None = None) -> DataFrame:
    """Return one row of header metadata per file.

    `header_line_no` is null if the file has only empty lines. `header` holds the column names and
    `width` their count; `header` is also null if its quoting is invalid. `positions` holds the
    1-based index of each raw column, or 0 if it is absent.
    """
    non_empty_line_no = when(col("line_text") != "", col("line_no"))
    header_lines = lines.groupBy("file_id").agg(
        F.min(non_empty_line_no).alias("header_line_no"),
        min_by("line_text", non_empty_line_no).alias("line_text"),
    )
    positions = transform(
        nested_literal(list(EXTRACT_HEADERS.values()), "array<string>"),
        lambda name: coalesce(array_position("header", name), lit(0)).cast("int"),
    )
    headers = header_lines.withColumn("header", split_fields(col("line_text"))).drop(
        "line_text"
    )
    headers = headers.withColumns(
        {"width": array_size("header"), "positions": positions}
    )
    return materialize_if_large(headers, folder)


def count_missing_columns() -> Column:
    """Count the raw columns missing from the header in a `file_headers` row."""
    return len(RAW_COLUMNS) - size(array_remove("positions", 0))


def split_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per record with its file's header, its `fields` and a `malformed` flag.

    A record is malformed if it or its header has invalid quoting, or if it has too many fields.
    """
    records = lookup(
        lines.where(col("line_text") != ""), headers, ["file_id"], row_id="line_no"
    )
    records = records.where(col("line_no") > col("header_line_no"))
    # explode blocks predicate pushdown, so later filters do not re-split the line for each field.
    fields = explode(array(split_fields(col("line_text"))))
    fits_header = array_size("fields") <= col("width")
    return records.withColumn("fields", fields).withColumn(
        "malformed", ~fits_header.eqNullSafe(True)
    )


def map_raw_columns(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Select `keep_cols` from `split_records` plus the raw columns as strings, null if missing."""
    field_exprs = (
        f"get(fields, positions[{i}] - 1) AS {name}"
        for i, name in enumerate(RAW_COLUMNS)
    )
    values = (nullify_missing(name).alias(name) for name in RAW_COLUMNS)
    # The pushdown barrier also splits the generated method, which would otherwise be too large for
    # the JVM to compile.
    return select_without_pushdown(
        records.selectExpr(*keep_cols, *field_exprs), *keep_cols, *values
    )


def extra_fields_map() -> Column:
    """Map each extra header name in a `split_records` row to its value, or null if missing."""

    def get_field_value(name: Column) -> Column:
        text = try_element_at("fields", array_position("header", name).cast("int"))
        return when(~text.isin(*MISSING_MARKERS), text)

    names = array_except(
        "header", nested_literal(list(EXTRACT_HEADERS.values()), "array<string>")
    )
    return map_from_arrays(names, transform(names, get_field_value))


def parse_typed_records(lines: DataFrame) -> DataFrame:
    """Parse well-formed records into the raw schema.

    Values that cannot be parsed as their column's type become null and are counted in `bad_fields`.
    """
    valid_records = split_records(lines, file_headers(lines)).where("NOT malformed")
    null_count = len(_PARSERS) - sum(isnotnull(name).cast("int") for name in _PARSERS)
    return (
        map_raw_columns(valid_records, "file_id", "line_no")
        .withColumn("missing_fields", null_count)
        .withColumns({name: parse(col(name)) for name, parse in _PARSERS.items()})
        .withColumn("bad_fields", null_count - col("missing_fields"))
        .drop("missing_fields")
    )
