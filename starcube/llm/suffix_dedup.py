"""Exact deduplication of long byte substrings, using a depth-limited radix sort of suffixes.

Suffixes are sorted by their first `threshold` bytes only, most significant digit first. The groups
that are still tied at that depth are exactly the repeated windows.

Spark's shuffle partitions on the leading digit, which is the window's minimizer: the smallest hash
of its fixed-length substrings. Identical windows therefore land in the same partition, and adjacent
windows usually share a minimizer and are shuffled together as one text fragment. Suffixes with a
unique digit are filtered out before any text is shuffled. Skewed digits are split by deriving a
further digit from longer substrings, up to a hash of the whole window. Identical fragments are
sorted once, weighted by their count. All remaining digits are the raw bytes, so hashes determine
where a suffix is sorted but never affect the result.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from starcube.llm.arrays import (
    CHUNK_BYTES,
    to_binary_array,
    sliding_uint64,
    find_minimizers,
    lengths_to_offsets,
    split_batches,
    ranges,
    find_runs,
    hash_spans,
    to_byte_buffer,
)
from starcube.llm.corpus import (
    KEY_TYPE,
    transform_and_expand_copies,
    select_id_and_text,
    materialize_corpus,
    workspace,
)
from starcube.llm.spans import SPANS_TYPE, merge_span_lists, merge_spans
from starcube.operators.frames import union_all
from starcube.operators.joins import lookup_counted
from starcube.session import shuffle_partitions
from starcube.sources.scratch import materialize

THRESHOLD_BYTES = 400
# Maximum suffixes per fragment, and the factor by which that shrinks with each further digit.
MAX_FRAGMENT_SUFFIXES = 256
NARROWING_FACTOR = 4

# The suffixes of a text whose windows lie within [start, end) and share a leading `digit`.
# `weight` exceeds 1 if the fragment by itself accounts for multiple occurrences of that digit.
_FRAGMENT_SCHEMA = (
    f"doc {KEY_TYPE}, copies bigint, start int, end int, digit bigint, weight bigint"
)


def remove_repeated_bytes(
    docs: DataFrame, threshold: int = THRESHOLD_BYTES, sort_fragments: int = 2048
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `n_removed`, removed `spans` and `kept` bytes.

    A byte of UTF-8 text is removed if it is part of a `threshold`-byte window that also occurs at
    another position, in the same row or a different one. All occurrences are removed, including
    overlapping ones, and windows are matched against the original input. A span may split a
    multibyte character, so `kept` is binary. Each sort handles about `sort_fragments` fragments,
    which bounds memory use without affecting the result.

    A null text is treated as empty, and texts are searched in full regardless of length. Ids are
    not used for matching and may be null or duplicated. Every row is returned, and duplicate rows
    count as repeats of each other. Other columns are ignored, and empty input gives empty output.
    """
    if threshold < 1:
        raise ValueError("the threshold must be one byte or more")
    width = min(MAX_FRAGMENT_SUFFIXES, math.ceil(2 * threshold / 3))
    with workspace(docs.sparkSession, "suffixes") as scratch_dir:
        corpus = materialize_corpus(select_id_and_text(docs))
        texts = corpus.select(
            "doc", "copies", col("text").cast("binary").alias("bytes")
        )
        fragments = _find_candidate_fragments(texts, threshold, width, scratch_dir)
        fragments = _split_skewed_groups(
            fragments, threshold, width, sort_fragments, scratch_dir
        )
        spans = materialize(
            _find_repeated_spans(fragments, threshold, sort_fragments, scratch_dir)
        )

    def remove_spans(df: DataFrame) -> DataFrame:
        with_spans = df.join(spans, "doc", "left").select(
            "doc_id", "copies", "text", "spans"
        )
        stats_ddl = "doc_id bigint, copies bigint, n_bytes bigint, n_removed bigint"
        return with_spans.mapInArrow(
            _remove_byte_spans, f"{stats_ddl}, spans {SPANS_TYPE}, kept binary"
        )

    return transform_and_expand_copies(corpus, remove_spans)


def find_repeated_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the `suffixes` of `data` whose `depth`-byte prefix is not unique, sorted by prefix.

    Each pass sorts the groups of tied suffixes by their next digit, which is as many bytes as fit
    in 64 bits alongside the group id. Suffixes in singleton groups are dropped from later passes.
    """
    digits = sliding_uint64(data)
    group_ids = np.zeros(len(suffixes), np.uint64)
    sorted_bytes = 0
    while sorted_bytes < depth and len(suffixes):
        step = min((63 - int(group_ids[-1]).bit_length()) // 8, depth - sorted_bytes)
        keys = group_ids << 8 * step | digits[sorted_bytes:][suffixes] >> 64 - 8 * step
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        is_duplicate = ~(is_boundary[:-1] & is_boundary[1:])
        suffixes = suffixes[order[is_duplicate]]
        group_ids = np.cumsum(is_boundary[:-1][is_duplicate], dtype=np.uint64)
        sorted_bytes += step
    return suffixes


def _find_candidate_fragments(
    texts: DataFrame, threshold: int, width: int, scratch_dir: str
) -> DataFrame:
    """Return the fragments whose leading digit occurs more than once, with their `bytes`."""
    split_fn = partial(
        _split_into_fragments, threshold=threshold, width=width, with_bytes=False
    )
    all_fragments = materialize(
        texts.withColumn("start", lit(0)).mapInArrow(split_fn, _FRAGMENT_SCHEMA),
        scratch_dir,
    )
    positions = collect_list(struct("start", "end", "digit")).alias("places")
    candidates = (
        _filter_shared_digits(all_fragments, scratch_dir).groupBy("doc").agg(positions)
    )
    fragments = texts.join(candidates, "doc").select(
        "doc", "copies", "bytes", inline("places")
    )
    fragment_bytes = substring("bytes", col("start") + 1, col("end") - col("start"))
    return materialize(fragments.withColumn("bytes", fragment_bytes), scratch_dir)


def _filter_shared_digits(fragments: DataFrame, scratch_dir: str) -> DataFrame:
    digit_counts = fragments.groupBy("digit").agg(F.sum("weight").alias("n_places"))
    shared_digits = materialize(digit_counts.where("n_places > 1"), scratch_dir)
    return lookup_counted(
        fragments, shared_digits, ["digit"], "n_places", ["doc", "start"], "left_semi"
    )


def _split_skewed_groups(
    fragments: DataFrame,
    threshold: int,
    width: int,
    max_group_size: int,
    scratch_dir: str,
) -> DataFrame:
    """Split groups of more than `max_group_size` distinct fragments by a further digit."""
    unskewed_dfs = []
    while width > 1:
        group_sizes = fragments.groupBy("digit").agg(
            count("*").alias("n_places"),
            count_distinct(xxhash64("bytes")).alias("size"),
        )
        skewed_digits = materialize(
            group_sizes.where(col("size") > max_group_size), scratch_dir
        )
        if skewed_digits.isEmpty():
            break
        join_skewed = partial(
            lookup_counted,
            fragments,
            skewed_digits,
            ["digit"],
            "n_places",
            ["doc", "start"],
        )
        unskewed_dfs.append(join_skewed("left_anti"))
        width = math.ceil(width / NARROWING_FACTOR)
        split_fn = partial(
            _split_into_fragments, threshold=threshold, width=width, with_bytes=True
        )
        subfragments = join_skewed("left_semi").mapInArrow(
            split_fn, f"{_FRAGMENT_SCHEMA}, bytes binary"
        )
        fragments = materialize(
            _filter_shared_digits(subfragments, scratch_dir).drop("weight"), scratch_dir
        )
    return union_all([*unskewed_dfs, fragments])


def _find_repeated_spans(
    fragments: DataFrame, threshold: int, bucket_size: int, scratch_dir: str
) -> DataFrame:
    """Return the byte `spans` covered by repeated windows, for each document that has any."""
    n_buckets = max(
        math.ceil(fragments.count() / bucket_size),
        shuffle_partitions(fragments.sparkSession),
    )
    digest = unhex(sha2("bytes", 256))
    distinct_fragments = fragments.groupBy("digit", "bytes").agg(
        F.sum("copies").alias("copies")
    )

    def sort_bucket(table: pa.Table) -> pa.Table:
        return _sort_fragments(table, threshold)

    repeats = materialize(
        distinct_fragments.withColumns(
            {"digest": digest, "sort": pmod("digit", lit(n_buckets))}
        )
        .groupBy("sort")
        .applyInArrow(
            sort_bucket,
            f"digit bigint, digest binary, n_places bigint, spans {SPANS_TYPE}",
        ),
        scratch_dir,
    )
    occurrences = fragments.select(
        "doc", col("start").alias("shift"), "digit", digest.alias("digest")
    )
    matches = lookup_counted(
        occurrences, repeats, ["digit", "digest"], "n_places", ["doc", "shift"]
    )
    spans = matches.select("doc", "shift", inline("spans"))
    doc_span = struct(
        *((col(bound) + col("shift")).alias(bound) for bound in ("start", "end"))
    )
    return spans.groupBy("doc").agg(collect_list(doc_span).alias("spans"))


def _split_into_fragments(
    batches: Iterable[pa.RecordBatch], threshold: int, width: int, with_bytes: bool
) -> Iterator[pa.RecordBatch]:
    """Split `bytes` into `_FRAGMENT_SCHEMA` rows of up to `width` suffixes with one leading digit."""
    for batch in split_batches(batches, "bytes"):
        data, offsets = to_byte_buffer(batch["bytes"])
        for chunk_start in range(0, len(data), CHUNK_BYTES):
            lower_bounds = np.maximum(offsets[:-1], chunk_start)
            upper_bounds = np.minimum(
                offsets[1:] - threshold + 1, chunk_start + CHUNK_BYTES
            )
            counts = np.maximum(upper_bounds - lower_bounds, 0)
            suffixes = ranges(lower_bounds, counts)
            rows = np.repeat(np.arange(len(counts)), counts)

            chunk = data[chunk_start : chunk_start + CHUNK_BYTES + threshold - 1]
            substring_starts = np.arange(len(chunk) - (threshold - width))
            hashes = hash_spans(
                chunk, substring_starts, substring_starts + (threshold - width + 1)
            )
            minimizers = find_minimizers(hashes, width)[suffixes - chunk_start]

            run_starts, run_ends = _split_long_runs(
                *find_runs(rows, hashes[minimizers]), width
            )
            rows = rows[run_starts]
            starts = suffixes[run_starts]
            ends = suffixes[run_ends - 1] + threshold
            copies = batch["copies"].to_numpy()[rows]
            shifts = batch["start"].to_numpy()[rows] - offsets[rows]
            columns = {
                "doc": batch["doc"].take(rows),
                "copies": copies,
                "start": (starts + shifts).astype(np.int32),
                "end": (ends + shifts).astype(np.int32),
                "digit": hashes[minimizers[run_starts]].view(np.int64),
                "weight": copies + (minimizers[run_starts] != minimizers[run_ends - 1]),
            }
            if with_bytes:
                lengths = ends - starts
                columns["bytes"] = to_binary_array(
                    data[ranges(starts, lengths)], lengths_to_offsets(lengths)
                )
            yield pa.record_batch(columns)


def _split_long_runs(
    starts: np.ndarray, ends: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each run into parts of up to `max_length` items. Only periodic text has longer runs."""
    n_parts = (ends - starts + max_length - 1) // max_length
    part_starts = np.repeat(starts, n_parts) + max_length * ranges(
        np.zeros_like(starts), n_parts
    )
    return part_starts, np.minimum(part_starts + max_length, np.repeat(ends, n_parts))


def _sort_fragments(fragments: pa.Table, threshold: int) -> pa.Table:
    """Return the distinct fragments that contain repeated windows, with those windows' `spans`."""
    data, offsets = to_byte_buffer(fragments["bytes"].combine_chunks())
    counts = np.diff(offsets) - threshold + 1
    suffixes = ranges(offsets[:-1], counts)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes] = np.repeat(fragments["copies"].to_numpy() > 1, counts)
    is_repeated[find_repeated_suffixes(data, suffixes, threshold)] = True

    rows = np.repeat(np.arange(len(counts)), counts)
    run_starts, run_ends = find_runs(rows, is_repeated[suffixes])
    mask = is_repeated[suffixes[run_starts]]
    rows = rows[run_starts[mask]]
    first_suffixes = suffixes[run_starts[mask]]
    last_suffixes = suffixes[run_ends[mask] - 1]
    starts = first_suffixes - offsets[rows]
    ends = last_suffixes + threshold - offsets[rows]
    spans = merge_spans(len(counts), rows, starts, ends)
    result = fragments.select(["digit", "digest", "copies"]).rename_columns(
        {"copies": "n_places"}
    )
    return result.append_column("spans", spans.to_arrow()).filter(spans.covered() > 0)


def _remove_byte_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, offsets = to_byte_buffer(batch["text"])
        spans = merge_span_lists(batch["spans"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "copies": batch["copies"],
                "n_bytes": np.diff(offsets),
                "n_removed": spans.covered(),
                "spans": spans.to_arrow(),
                "kept": spans.cut_from(data, offsets),
            }
        )
