"""Shared helpers for document operators: column selection, document keys and scratch storage."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    least,
    lit,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from starcube.operators.frames import require_columns
from starcube.session import settings, shuffle_partitions
from starcube.sources.scratch import materialize_bucketed, temporary_folder

# Document keys sort by id, with null ids last. The hash distinguishes rows that share an id.
KEY_TYPE = "struct<id: bigint, hash: bigint>"
NULL_ID = 2**63 - 1
# Duplicates of a row are distributed across tasks in blocks of this size.
COPIES_PER_BLOCK = 1024

# JSON truncates timestamps to milliseconds by default, which would merge rows that differ only in
# their microseconds.
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_SCRATCH_SETTINGS = {
    # Delete shuffle files once a step is materialized instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Let AQE use a shuffled hash join, which avoids sorting the large side when the other is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a shared scratch directory for an operator's intermediate results, removed on exit."""
    with settings(spark, _SCRATCH_SETTINGS), temporary_folder(
        spark, purpose
    ) as scratch_dir:
        yield scratch_dir


def select_by_name(df: DataFrame, *names: str) -> DataFrame:
    """Select the first column with each name, regardless of how the other columns are named."""
    return _with_placeholder_names(df, names).select(*names)


def select_id_and_text(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id` as a long, `text` as a string, and any `extra_cols`."""
    casts = {"doc_id": col("doc_id").cast("long"), "text": col("text").cast("string")}
    return select_by_name(docs, *casts, *extra_cols).withColumns(casts)


def transform_preserving_columns(
    docs: DataFrame,
    required_cols: list[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform`, which may add columns of any name, then restore the columns of `docs`.

    Columns outside `required_cols` are temporarily given placeholder names to avoid collisions.
    """
    renamed_df = _with_placeholder_names(docs, required_cols)
    return transform(renamed_df).select(*renamed_df.columns).toDF(*docs.columns)


def materialize_corpus(docs: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialize documents bucketed by a unique `doc` key, so joins on it never shuffle the text.

    Identical rows are deduplicated, with their count stored in `copies`.
    """
    metadata_json = to_json(
        struct(*(name for name in docs.columns if name != "text")),
        _LOSSLESS_TIMESTAMP_OPTIONS,
    )
    key = struct(
        coalesce(col("doc_id").cast("long"), lit(NULL_ID)).alias("id"),
        xxhash64("text", metadata_json).alias("hash"),
    )
    first_values = (first(name).alias(name) for name in docs.columns)
    deduplicated_df = docs.groupBy(key.alias("doc")).agg(
        *first_values, count("*").alias("copies")
    )
    return materialize_bucketed(deduplicated_df, "doc", scratch_dir)


def transform_and_expand_copies(
    corpus: DataFrame, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Apply `transform` to materialized rows and repeat each result `copies` times.

    This reverses the deduplication in `materialize_corpus`. `transform` must process each row
    independently. To avoid skew, heavily duplicated rows are expanded across many tasks. Only those
    rows are shuffled, once per block of copies.
    """
    block_size = lit(COPIES_PER_BLOCK)
    is_frequent = col("copies") > block_size
    if not corpus.where(is_frequent).count():
        return _explode_copies(transform(corpus))
    block_starts = sequence(lit(0).cast("long"), col("copies") - 1, block_size)
    copies_per_block = F.transform(
        block_starts, lambda start: least(col("copies") - start, block_size)
    )
    blocks = transform(corpus.where(is_frequent)).withColumn(
        "copies", explode(copies_per_block)
    )
    repartitioned_blocks = blocks.repartition(shuffle_partitions(corpus.sparkSession))
    return _explode_copies(
        transform(corpus.where(~is_frequent)).unionByName(repartitioned_blocks)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark would otherwise inline it into the lambdas in `func` and re-evaluate it for every element.
    """
    return F.transform(array(value), lambda x: func(x))[0]


def _explode_copies(df: DataFrame) -> DataFrame:
    # The identity lambda disables codegen, which would buffer all copies of a row at once.
    copy_numbers = F.transform(sequence(lit(1).cast("long"), "copies"), lambda x: x)
    return df.withColumn("_copy", explode(copy_numbers)).drop("copies", "_copy")


def _with_placeholder_names(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    require_columns(df, required_cols)
    names_by_index = {df.columns.index(name): name for name in required_cols}
    return df.toDF(
        *(names_by_index.get(i, f"other_{i}") for i in range(len(df.columns)))
    )
