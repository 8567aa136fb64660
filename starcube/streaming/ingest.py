"""Streaming cleaning and loading jobs with exactly-once writes, including across restarts.

Type codes cannot be fitted on future data, so the cleaning jobs stage only the two standard types,
using their fixed codes. Rows of any other type are quarantined as 'unknown_type'.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from starcube.cleaning import job, rules
from starcube.cleaning.job import StagingPaths
from starcube.cleaning.rules import STRICT_FORMAT, FormatOptions
from starcube.functions.columns import first_match
from starcube.loading.job import LoadOptions, prepare_load
from starcube.model import BATCH_SCHEMA, EXCLUDED_YEAR, TYPE_CODES
from starcube.operators.frames import union_all
from starcube.sources import extracts, files, scratch
from starcube.sources.staged import WRITE_OPTIONS, read_staged_csv, to_staged_layout
from starcube.sources.warehouse import Warehouse
from starcube.streaming.arrivals import StreamConfig, collect_file_paths


def clean_stream(
    raw_df: DataFrame,
    staging: StagingPaths,
    config: StreamConfig,
    excluded_year: int = EXCLUDED_YEAR,
    format_options: FormatOptions = STRICT_FORMAT,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append valid, typed rows to the staged directory and malformed rows to the quarantine."""
    validated_df = _reject_unknown_types(
        rules.validate_raw_rows(raw_df, excluded_year, format_options)
    )
    valid_df = _with_type_codes(rules.get_valid_rows(validated_df, format_options))
    extra_names = (
        rules.get_extra_column_names(raw_df) if format_options.extra_columns else []
    )
    staged_df = to_staged_layout(
        valid_df, {name: col("extra")[name] for name in extra_names}
    )
    quarantine_df = rules.get_rejected_rows(validated_df).where(
        rules.should_quarantine()
    )
    return (
        config.writer(staged_df, "staged")
        .format("csv")
        .start(staging.staged, **WRITE_OPTIONS),
        config.writer(quarantine_df, "quarantine")
        .format("parquet")
        .start(staging.quarantine),
    )


def clean_extract_stream(
    paths_df: DataFrame,
    staging: StagingPaths,
    config: StreamConfig,
    excluded_year: int = EXCLUDED_YEAR,
    format_options: FormatOptions = STRICT_FORMAT,
) -> StreamingQuery:
    """Clean the CSV extracts from `read_file_path_stream` and append the results to `staging`.

    Each file is parsed using its own header. The stream carries only file paths, so a large file
    can still be split across tasks.
    """

    def clean_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        paths = collect_file_paths(batch_df)
        if not paths:
            return
        with scratch.temporary_folder(spark, "clean") as folder:
            lines = extracts.read_lines(spark, paths, folder)
            validated_df = _reject_unknown_types(
                job.validate_lines(lines, excluded_year, format_options, folder)
            )
            valid_df = _with_type_codes(
                rules.get_valid_rows(validated_df, format_options)
            )
            staged_df = to_staged_layout(valid_df, job.get_extra_columns(valid_df))
            idempotency_key = f"{_query_id(spark)}-{batch_id}"
            files.append_idempotent(
                job.get_quarantine_records(validated_df),
                staging.quarantine,
                idempotency_key,
            )
            files.append_idempotent(
                staged_df, staging.staged, idempotency_key, "csv", **WRITE_OPTIONS
            )

    for folder in (staging.staged, staging.quarantine):
        files.make_folder(paths_df.sparkSession, folder)
    return config.writer(paths_df, "extracts").foreachBatch(clean_batch).start()


def load_stream(
    staged_df: DataFrame, warehouse: Warehouse, config: StreamConfig
) -> StreamingQuery:
    """Load each micro-batch of staged rows into the warehouse as a separate load.

    The load name includes the query ID and batch ID, so a micro-batch replayed after a restart is
    found in the load log and skipped.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        _load_micro_batch(batch_df, warehouse, batch_id)

    return config.writer(staged_df, "load").foreachBatch(load_batch).start()


def load_file_stream(
    paths_df: DataFrame, warehouse: Warehouse, config: StreamConfig
) -> StreamingQuery:
    """Like `load_stream`, but for files from `read_file_path_stream`, such as cleaning job output.

    Files named *.csv are read as staged CSV, by header name. All others are read as Parquet.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        paths = collect_file_paths(batch_df)
        csv_paths = [path for path in paths if path.endswith(".csv")]
        parquet_paths = [path for path in paths if not path.endswith(".csv")]
        dfs = [read_staged_csv(spark, csv_paths)] if csv_paths else []
        dfs += (
            [spark.read.schema(BATCH_SCHEMA).parquet(*parquet_paths)]
            if parquet_paths
            else []
        )
        if dfs:
            _load_micro_batch(union_all(dfs), warehouse, batch_id)

    return config.writer(paths_df, "load").foreachBatch(load_batch).start()


def _load_micro_batch(batch_df: DataFrame, warehouse: Warehouse, batch_id: int) -> None:
    load_name = f"stream {_query_id(batch_df.sparkSession)}, arrival {batch_id}"
    if not warehouse.find_load(load_name):
        warehouse.commit(prepare_load(batch_df, warehouse, LoadOptions(load_name)))


def _query_id(spark: SparkSession) -> str:
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def _reject_unknown_types(validated_df: DataFrame) -> DataFrame:
    is_unknown_type = isnull("reason") & ~col("type_name").isin(*TYPE_CODES)
    return validated_df.withColumns(
        {
            "reason": when(is_unknown_type, "unknown_type").otherwise(col("reason")),
            "column_name": when(is_unknown_type, "type_name").otherwise(
                col("column_name")
            ),
        }
    )


def _with_type_codes(valid_df: DataFrame) -> DataFrame:
    type_code = first_match(
        (col("type_name") == label, code) for label, code in TYPE_CODES.items()
    )
    return valid_df.withColumn("type_encoded", type_code)
