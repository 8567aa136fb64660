"""Data quality audits of extract files before cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    format_string,
    posexplode,
    sha2,
    substring,
    unhex,
    when,
    zeroifnull,
)

from starcube.functions.columns import first_match
from starcube.functions.csv import nullify_missing
from starcube.functions.text import INTEGER_PATTERN, is_number
from starcube.model import EXTRACT_HEADERS
from starcube.operators.joins import lookup, materialize_if_large
from starcube.operators.windows import running_total
from starcube.sources.extracts import count_missing_columns, file_headers, split_records
from starcube.sources.scratch import materialize

LINES_PER_BLOCK = 100_000
# Type ranks in widening order: each type can also represent the previous one.
_INTEGER, _NUMBER, _TEXT = range(3)


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the type of each column in each file, ignoring malformed records.

    A column is 'bigint' if all its values are integers, 'double' if all are numeric or missing, and
    'string' otherwise or if there are no records.
    """
    headers = file_headers(lines)
    fields = (
        split_records(lines, headers)
        .where("NOT malformed")
        .withColumn("pairs", arrays_zip("header", "fields"))
        .select("file_id", posexplode("pairs").alias("column_no", "pair"))
        .select("file_id", "column_no", nullify_missing("pair.fields").alias("value"))
    )
    value = col("value")
    type_rank = first_match(
        [
            (value.rlike(INTEGER_PATTERN), _INTEGER),
            (value.isNull() | is_number(value), _NUMBER),
        ]
    ).otherwise(_TEXT)
    column_stats = fields.groupBy("file_id", "column_no").agg(
        F.max(type_rank).alias("widest"),
        count_if(value.isNull()).alias("missing_values"),
    )

    columns = headers.select("file_id", posexplode("header").alias("column_no", "name"))
    default_name = format_string("Unnamed: %d", "column_no")
    widest_type = col("widest")
    inferred_type = when(widest_type == _INTEGER, "bigint").when(
        widest_type == _NUMBER, "double"
    )
    return columns.join(column_stats, ["file_id", "column_no"], "left").select(
        "file_id",
        "column_no",
        when(col("name") == "", default_name)
        .otherwise(col("name"))
        .alias("column_name"),
        inferred_type.otherwise("string").alias("inferred_type"),
        zeroifnull("missing_values").alias("missing_values"),
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Return each file's record counts, header mismatches and the file it duplicates, if any."""
    headers = file_headers(lines)
    is_short = ~col("malformed") & (array_size("fields") < col("width"))
    count_exprs = {
        "records": count("*"),
        "malformed_records": count_if("malformed"),
        "short_records": count_if(is_short),
    }
    record_counts = (
        split_records(lines, headers)
        .groupBy("file_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    extra_columns = F.filter(
        "header", lambda name: ~name.isin(*EXTRACT_HEADERS.values())
    )
    return (
        headers.join(record_counts, "file_id", "left")
        .join(find_duplicate_files(lines), "file_id", "left")
        .select(
            "file_id",
            *(zeroifnull(name).alias(name) for name in count_exprs),
            count_missing_columns().alias("absent_columns"),
            zeroifnull(array_size(extra_columns)).alias("extra_columns"),
            "copy_of",
        )
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with the same non-empty lines as a file with a lower id.

    `copy_of` is the lowest matching file id.
    """
    fingerprints = materialize(_compute_file_fingerprints(lines))
    originals = fingerprints.groupBy("fingerprint").agg(
        F.min("file_id").alias("copy_of")
    )
    matched = lookup(fingerprints, materialize_if_large(originals), ["fingerprint"])
    return matched.where("copy_of < file_id").select("file_id", "copy_of")


def _compute_file_fingerprints(lines: DataFrame) -> DataFrame:
    """Fingerprint each file by summing a 180-bit hash of each non-empty line and its rank.

    The rank among non-empty lines makes the fingerprint order-sensitive, and summing lets a file be
    split across any number of tasks.
    """
    is_non_empty = col("line_text") != ""
    digest = when(is_non_empty, unhex(sha2("line_text", 256)))
    digests = lines.select(
        "file_id", "line_no", is_non_empty.alias("filled"), digest.alias("digest")
    )
    rank_increment = col("filled").cast("int")
    ranked = running_total(
        digests, ["file_id"], "line_no", rank_increment, LINES_PER_BLOCK
    )

    positional_hash = sha2(
        concat("digest", col("running_total").cast("string").cast("binary")), 256
    )
    hash_chunks = (
        conv(substring("placed", start, 15), 16, 10) for start in (1, 16, 31)
    )
    chunk_sums = (
        F.sum(chunk.cast("decimal(28,0)")).cast("string") for chunk in hash_chunks
    )
    return (
        ranked.select("file_id", positional_hash.alias("placed"))
        .groupBy("file_id")
        .agg(concat_ws(":", *chunk_sums).alias("fingerprint"))
    )
