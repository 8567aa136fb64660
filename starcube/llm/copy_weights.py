"""Sample weights that make a group of exact or near duplicates count as about one labelled text.

Each text gets a MinHash sketch: the minimum hash of its byte windows in each of a few slots. Near
duplicates agree in most slots, so the median number of texts sharing a slot value estimates the
group size. The median is robust to a boilerplate line that appears in many texts. No pairs are
generated, and only sketches are aggregated.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    lit,
    median,
    xxhash64,
)

from starcube.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    split_batches,
    hash_spans,
    to_byte_buffer,
)
from starcube.operators.joins import lookup, lookup_counted
from starcube.sources.scratch import materialize

WINDOW_BYTES = 32
SKETCH_SLOTS = 32
# Number of windows hashed at a time, regardless of text length.
BLOCK_WINDOWS = 1 << 16

_EMPTY_SLOT = np.iinfo(np.uint64).max
# Lowercase ASCII and map non-alphanumeric characters to spaces. Non-ASCII bytes are unchanged.
_BYTE_NORMALIZATION_TABLE = np.arange(256, dtype=np.uint8)
_BYTE_NORMALIZATION_TABLE[:128] = [
    ord(chr(code).lower() if chr(code).isalnum() else " ") for code in range(128)
]


def with_duplicate_weights(labelled_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Return `text`, `label` and a `weight` in (0, 1] for each row of a materialized DataFrame.

    A distinct text's weight is the inverse of its group size among the distinct texts with the same
    label, split evenly across its exact duplicates. Texts shorter than one window are only matched
    exactly.
    """
    keyed_df = labelled_df.withColumn("key", xxhash64("text", "label"))
    sketches = keyed_df.mapInArrow(
        _compute_sketches, "key bigint, label bigint, sketch array<bigint>"
    )
    distinct_sketches = sketches.groupBy("key", "label", "sketch").agg(
        count("*").alias("copies")
    )
    slots = materialize(distinct_sketches, scratch_dir).withColumn(
        "least", explode_outer("sketch")
    )
    slots = slots.drop("sketch").withColumn("least", coalesce("least", "key"))
    slot_counts = slots.groupBy("label", "least").agg(count("*").alias("n_texts"))
    slot_counts = materialize(slot_counts.where(col("n_texts") > 1), scratch_dir)
    group_sizes = (
        lookup_counted(
            slots, slot_counts, ["label", "least"], "n_texts", ["key"], "left"
        )
        .groupBy("key")
        .agg(median(coalesce("n_texts", lit(1)) * col("copies")).alias("size"))
    )
    group_sizes = materialize(group_sizes.where(col("size") > 1), scratch_dir)
    weight = coalesce(1 / col("size"), lit(1.0)).alias("weight")
    return lookup(keyed_df, group_sizes, ["key"], "left").select(
        "text", "label", weight
    )


def _compute_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, offsets = to_byte_buffer(batch["text"])
        min_hashes = np.full(len(batch) * SKETCH_SLOTS, _EMPTY_SLOT, np.uint64)
        for block_start in range(0, len(data) - WINDOW_BYTES + 1, BLOCK_WINDOWS):
            block = _BYTE_NORMALIZATION_TABLE.take(
                data[block_start : block_start + BLOCK_WINDOWS + WINDOW_BYTES - 1]
            )
            starts = np.arange(len(block) - WINDOW_BYTES + 1)
            rows = np.searchsorted(offsets, block_start + starts, side="right") - 1
            within_text = block_start + starts + WINDOW_BYTES <= offsets[rows + 1]
            starts = starts[within_text]
            rows = rows[within_text]
            hashes = hash_spans(block, starts, starts + WINDOW_BYTES)
            np.minimum.at(
                min_hashes,
                rows * SKETCH_SLOTS + (hashes % SKETCH_SLOTS).view(np.int64),
                hashes,
            )
        is_filled = min_hashes != _EMPTY_SLOT
        lengths = is_filled.reshape(-1, SKETCH_SLOTS).sum(axis=1)
        sketch = to_list_array(
            min_hashes[is_filled].view(np.int64), lengths_to_offsets(lengths)
        )
        yield pa.record_batch(
            {"key": batch["key"], "label": batch["label"], "sketch": sketch}
        )
