"""The cleaning job: validate a batch, quarantine unparseable records and stage the valid rows."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    isnull,
    map_keys,
    when,
    zeroifnull,
)

from starcube.cleaning import rules
from starcube.cleaning.rules import STRICT_FORMAT, FormatOptions
from starcube.functions.columns import first_match
from starcube.model import EXCLUDED_YEAR, TYPE_CODES
from starcube.operators.frames import create_small_df
from starcube.operators.joins import lookup
from starcube.operators.labels import CODES_SCHEMA, encode, fit_codes
from starcube.plans.concurrency import run_concurrently
from starcube.sources import extracts, files, scratch
from starcube.sources.snapshots import SnapshotTable
from starcube.sources.staged import write_staged_csv

MAX_EXTRA_COLUMNS = 1000
# Errors that cause an entire file to be rejected, most severe first.
_FILE_REJECT_REASONS = ("malformed", "bad_date", "bad_number")


@dataclass(frozen=True)
class StagingPaths:
    """Output folders of the cleaning job. A rerun overwrites `staged` and `quarantine`.

    Without `codes`, type codes are refitted on every run, so a batch with only organic rows would
    encode them as 0. With it, the mapping is persisted in that folder and is append-only.
    """

    staged: str
    quarantine: str
    codes: str | None = None

    @classmethod
    def inside(cls, folder: str, codes: str | None = None) -> Self:
        """Build the default paths under a single working folder."""
        return cls(f"{folder}/staged", f"{folder}/quarantine", codes)


def open_type_code_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Open the type code table in `folder`, seeding a new table with the two standard types."""
    code_table = SnapshotTable(spark, folder, CODES_SCHEMA)
    if not code_table.version():
        default_codes = [
            {"label": label, "code": code} for label, code in TYPE_CODES.items()
        ]
        code_table.write(create_small_df(spark, default_codes, CODES_SCHEMA))
    return code_table


def update_type_codes(df: DataFrame, code_table: SnapshotTable) -> DataFrame:
    """Assign the next codes to unseen types in `df`, then save and return the full mapping."""
    code_table.write(fit_codes(df, "type_name", code_table.read()))
    return code_table.read()


def clean_raw(
    raw_df: DataFrame,
    staging: StagingPaths,
    excluded_year: int = EXCLUDED_YEAR,
    options: FormatOptions = STRICT_FORMAT,
) -> None:
    """Clean typed raw rows. Fails before writing anything if a required column is missing."""
    validated_df = rules.validate_raw_rows(raw_df, excluded_year, options)
    with scratch.temporary_folder(raw_df.sparkSession, "clean") as folder:
        retained_df = validated_df.where(isnull("reason") | rules.should_quarantine())
        validated_df = scratch.materialize(retained_df, folder)
        quarantine_df = rules.get_rejected_rows(validated_df)
        _write_staging_outputs(
            rules.get_valid_rows(validated_df, options), quarantine_df, staging
        )


def clean_extracts(
    lines: DataFrame,
    staging: StagingPaths,
    excluded_year: int = EXCLUDED_YEAR,
    options: FormatOptions = STRICT_FORMAT,
) -> None:
    """Clean the lines of extract files, accepting or rejecting each record individually."""
    with scratch.temporary_folder(lines.sparkSession, "clean") as folder:
        validated_df = validate_lines(lines, excluded_year, options, folder)
        _write_staging_outputs(
            rules.get_valid_rows(validated_df, options),
            get_quarantine_records(validated_df),
            staging,
        )


def clean_extract_folder(
    spark: SparkSession,
    extract_folder: str,
    staging: StagingPaths,
    excluded_year: int = EXCLUDED_YEAR,
    options: FormatOptions = STRICT_FORMAT,
) -> None:
    """Clean the CSV files in `extract_folder`, accepting or rejecting each record individually."""
    with scratch.temporary_folder(spark, "lines") as folder:
        lines = extracts.read_lines(spark, extract_folder, folder)
        clean_extracts(lines, staging, excluded_year, options)


def clean_whole_files(
    lines: DataFrame,
    staging: StagingPaths,
    excluded_year: int = EXCLUDED_YEAR,
    options: FormatOptions = STRICT_FORMAT,
) -> DataFrame:
    """Clean each extract file on an all-or-nothing basis and return the outcome per file.

    A file is rejected if its header is incomplete or any record is unparseable. Invalid values in
    records that would be dropped anyway are ignored, and a rejected file does not block the others.
    A staged file's total volume is exact, or null if the total itself overflows 64 bits.
    """
    headers = extracts.file_headers(lines)
    with scratch.temporary_folder(lines.sparkSession, "clean") as folder:
        records = extracts.split_records(lines, headers)
        validated_df = scratch.materialize(
            rules.validate_records(records, excluded_year, options), folder
        )
        outcomes = scratch.materialize(_compute_file_outcomes(headers, validated_df))
        accepted_files = outcomes.where("outcome = 'staged'").select("file_id")
        accepted_df = lookup(
            validated_df, accepted_files, ["file_id"], "left_semi", row_id="line_no"
        )
        _write_staging_outputs(
            rules.get_valid_rows(accepted_df, options),
            get_quarantine_records(validated_df),
            staging,
        )
    return outcomes


def validate_lines(
    lines: DataFrame, excluded_year: int, options: FormatOptions, folder: str
) -> DataFrame:
    """Parse and validate extract lines once, materializing the result in the scratch `folder`."""
    records = extracts.split_records(lines, extracts.file_headers(lines, folder))
    return scratch.materialize(
        rules.validate_records(records, excluded_year, options), folder
    )


def get_quarantine_records(validated_df: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their source location, reject reason and raw text."""
    quarantine_df = validated_df.where(rules.should_quarantine())
    return quarantine_df.select(
        "file_id", "line_no", "reason", "column_name", "line_text"
    )


def get_extra_columns(valid_df: DataFrame) -> dict[str, Column]:
    """Return the extra columns present in any valid row, sorted by name."""
    if "extra" not in valid_df.columns:
        return {}
    names = (
        valid_df.select(explode(map_keys("extra")))
        .distinct()
        .take(MAX_EXTRA_COLUMNS + 1)
    )
    if len(names) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"the delivery has over {MAX_EXTRA_COLUMNS} different extra columns"
        )
    return {name: col("extra")[name] for (name,) in sorted(names)}


def _compute_file_outcomes(headers: DataFrame, validated_df: DataFrame) -> DataFrame:
    is_valid = isnull("reason")
    # Sum as decimal: partial sums can overflow 64 bits even when the total does not.
    volume = col("total_volume").cast("bigint").cast("decimal(28,0)")
    file_stats = validated_df.groupBy("file_id").agg(
        *(
            bool_or(col("reason") == reason).alias(reason)
            for reason in _FILE_REJECT_REASONS
        ),
        count_if(is_valid).alias("staged_rows"),
        F.sum(when(is_valid, volume).otherwise(0)).alias("total_volume"),
    )
    outcome = first_match(
        [
            (extracts.count_missing_columns() > 0, "bad_header"),
            *((col(reason), reason) for reason in _FILE_REJECT_REASONS),
        ]
    ).otherwise("staged")
    return headers.join(file_stats, "file_id", "left").select(
        "file_id",
        outcome.alias("outcome"),
        *(
            zeroifnull(when(outcome == "staged", col(name)))
            .try_cast("bigint")
            .alias(name)
            for name in ("staged_rows", "total_volume")
        ),
    )


def _write_staging_outputs(
    valid_df: DataFrame, quarantine_df: DataFrame, staging: StagingPaths
) -> None:
    spark = valid_df.sparkSession

    def write_staged() -> None:
        if staging.codes:
            codes = update_type_codes(
                valid_df, open_type_code_table(spark, staging.codes)
            )
        else:
            codes = fit_codes(valid_df, "type_name")
        encoded_df = encode(valid_df, "type_name", codes, "type_encoded")
        write_staged_csv(encoded_df, staging.staged, get_extra_columns(valid_df))

    run_concurrently(
        spark,
        write_staged,
        lambda: files.write_output(quarantine_df, staging.quarantine),
    )
