"""Lossless reading and writing of the staged CSV files passed from cleaning to loading."""

import csv
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, min_by

from starcube.functions.text import plain_text
from starcube.model import STAGED_FIELDS, STAGED_HEADERS, STAGED_TYPES
from starcube.operators.frames import require_columns, union_all
from starcube.sources import files

_CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_READ_OPTIONS = _CSV_DIALECT | {"multiLine": True}
WRITE_OPTIONS = _CSV_DIALECT | {
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Values may contain line breaks, so the files are not splittable and must stay small.
    "maxRecordsPerFile": 1_000_000,
}


def to_staged_layout(
    df: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Select the staged columns under their header names, with extras before the type code."""
    require_columns(df, STAGED_FIELDS)
    formatted_doubles = {
        name: plain_text(col(name)) for name, dtype in df.dtypes if dtype == "double"
    }
    *columns, type_code = (
        col(name).alias(header) for name, header in STAGED_HEADERS.items()
    )
    aliased_extras = (
        column.alias(header) for header, column in (extra_columns or {}).items()
    )
    return df.withColumns(formatted_doubles).select(
        *columns, *aliased_extras, type_code
    )


def write_staged_csv(
    df: DataFrame, folder: str, extra_columns: Mapping[str, Column] | None = None
) -> None:
    """Write the staged and extra columns as CSV with headers, overwriting any previous output."""
    files.write_output(
        to_staged_layout(df, extra_columns), folder, "csv", **WRITE_OPTIONS
    )


def read_staged_csv(spark: SparkSession, source: str | list[str]) -> DataFrame:
    """Read the staged columns, plus `city_name` if present, as strings matched by header name.

    `source` is a directory or a list of files. Empty fields are read as empty strings. All files in
    a Spark output directory must have the same header, or the read fails. For other sources, column
    order and line endings may vary by file, and detecting them requires an extra scan.
    """
    if isinstance(source, str) and files.is_spark_output(spark, source):
        reader = spark.read.options(**_READ_OPTIONS)
        return _select_by_header_name(
            reader.csv(source, lineSep="\n", enforceSchema=False)
        )

    lines_df = spark.read.text(source, lineSep="\n").where(
        "_metadata.file_block_start = 0"
    )
    headers_df = (
        lines_df.selectExpr(
            "value", "_metadata.file_path", "monotonically_increasing_id() AS place"
        )
        .groupBy("file_path")
        .agg(min_by("value", "place").alias("header"))
    )
    # Collects only headers and file paths (already listed on the driver), not data rows.
    paths_by_header = defaultdict(list)
    for uri, header in headers_df.toLocalIterator():
        paths_by_header[header].append(files.escape_glob_path(uri))
    if not paths_by_header:
        raise FileNotFoundError(f"there are no staged files in {source}")
    return union_all(
        _select_by_header_name(_read_with_header(spark, *group))
        for group in paths_by_header.items()
    )


def read_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cleaning job's staged files and cast the columns back to their original types."""
    cast_exprs = (
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in STAGED_TYPES.items()
    )
    return read_staged_csv(spark, folder).selectExpr(*cast_exprs)


def _read_with_header(spark: SparkSession, header: str, paths: list[str]) -> DataFrame:
    column_names = next(csv.reader([header]))
    df = spark.read.options(**_READ_OPTIONS).csv(
        paths,
        schema=", ".join(f"field_{index} string" for index in range(len(column_names))),
        lineSep=None if header.endswith("\r") else "\n",
    )
    return df.toDF(*column_names)


def _select_by_header_name(df: DataFrame) -> DataFrame:
    require_columns(df, STAGED_HEADERS.values())
    city_header = {"city_name": "city_name"} if "city_name" in df.columns else {}
    return df.selectExpr(
        *(
            f"coalesce(`{header}`, '') AS {name}"
            for name, header in (STAGED_HEADERS | city_header).items()
        )
    )
