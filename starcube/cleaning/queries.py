"""Cleaning queries over a folder of tables: `extract_lines`, `raw_sales` and `staged_sales`.

These are dry runs: the jobs write to scratch folders, previewing a batch without changing any data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starcube.cleaning import audit, job, profile, rules
from starcube.model import EXCLUDED_YEAR, RAW_NUMERIC_COLUMNS
from starcube.operators.labels import encode
from starcube.sources import extracts, files, scratch, staged
from starcube.sources.tables import read_table


def csv_scan_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the extract files into one typed table by header name; missing markers become null."""
    return extracts.parse_typed_records(read_table(spark, folder, "extract_lines"))


def csv_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each extract file's column types to reveal schema drift before cleaning."""
    return audit.infer_types(read_table(spark, folder, "extract_lines"))


def extract_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the extracts for header mismatches, malformed or short records and duplicate files."""
    return audit.audit_files(read_table(spark, folder, "extract_lines"))


def clean_files_strict(
    spark: SparkSession, folder: str, excluded_year: int = EXCLUDED_YEAR
) -> DataFrame:
    """Stage each extract file on an all-or-nothing basis and return the outcome per file."""
    staging = job.StagingPaths.inside(scratch.create_scratch_folder(spark, "staging"))
    return job.clean_whole_files(
        read_table(spark, folder, "extract_lines"), staging, excluded_year
    )


def clean_sales(
    spark: SparkSession, folder: str, excluded_year: int = EXCLUDED_YEAR
) -> DataFrame:
    """Clean and stage the raw rows, then read them back from the staged files."""
    staging = job.StagingPaths.inside(scratch.create_scratch_folder(spark, "staging"))
    job.clean_raw(read_table(spark, folder, "raw_sales"), staging, excluded_year)
    return staged.read_cleaned(spark, staging.staged)


def clean_rejects(
    spark: SparkSession, folder: str, excluded_year: int = EXCLUDED_YEAR
) -> DataFrame:
    """Quarantine all rejected raw rows and return them with the reason and failing column."""
    rejected_df = rules.get_rejected_rows(
        rules.validate_raw_rows(read_table(spark, folder, "raw_sales"), excluded_year)
    )
    quarantine_folder = scratch.create_scratch_folder(spark, "quarantine")
    files.write_output(rejected_df, quarantine_folder)
    return (
        spark.read.schema(rejected_df.schema)
        .parquet(quarantine_folder)
        .drop(*RAW_NUMERIC_COLUMNS)
    )


def staged_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the staged rows through CSV. Lossless, except that nulls become empty strings."""
    output_folder = scratch.create_scratch_folder(spark, "staged")
    staged.write_staged_csv(read_table(spark, folder, "staged_sales"), output_folder)
    return staged.read_staged_csv(spark, output_folder)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the missing count, distinct count and value range of each raw column."""
    return profile.profile_columns(read_table(spark, folder, "raw_sales"))


def year_date_mismatches(
    spark: SparkSession, folder: str, excluded_year: int = EXCLUDED_YEAR
) -> DataFrame:
    """Count raw rows whose year column does not match their date, with the effect on cleaning."""
    return profile.count_year_mismatches(
        read_table(spark, folder, "raw_sales"), excluded_year
    )


def label_encode(
    spark: SparkSession, folder: str, excluded_year: int = EXCLUDED_YEAR
) -> DataFrame:
    """Return the type and region codes for the complete raw rows outside the excluded year."""
    raw_df = rules.exclude_value(
        read_table(spark, folder, "raw_sales"), "sale_year", excluded_year
    )
    return profile.count_labels(
        rules.drop_incomplete(raw_df), ["type_name", "region_name"]
    )


def label_encode_saved(
    spark: SparkSession, folder: str, codes_folder: str | None = None
) -> DataFrame:
    """Encode each raw row's type with the saved mapping, and persist new codes for unseen types.

    A `codes_folder` without a mapping is seeded with the two standard types. `is_new` flags rows
    whose type was not already in the mapping.
    """
    code_table = job.open_type_code_table(
        spark, codes_folder or scratch.create_scratch_folder(spark, "codes")
    )
    max_saved_code = code_table.read().agg(coalesce(F.max("code"), lit(-1))).scalar()

    output_columns = ("row_no", "sale_date", "region_name", "type_name")
    raw_df = read_table(spark, folder, "raw_sales").select(*output_columns)
    encoded_df = encode(
        raw_df, "type_name", job.update_type_codes(raw_df, code_table), "type_encoded"
    )
    is_new = (col("type_encoded") > max_saved_code).eqNullSafe(True)
    return encoded_df.select(*output_columns, "type_encoded", is_new.alias("is_new"))


def first_n(
    spark: SparkSession, folder: str, n: int = 5, excluded_year: int = EXCLUDED_YEAR
) -> DataFrame:
    """Return a deterministic preview of the first `n` raw rows outside the excluded year."""
    raw_df = rules.exclude_value(
        read_table(spark, folder, "raw_sales"), "sale_year", excluded_year
    )
    order_by = ("row_no", "sale_date", "region_name", "type_name", "sale_year")
    return profile.get_first_n_rows(raw_df, order_by, n)
