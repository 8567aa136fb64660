"""Passage-level deduplication against earlier documents, using a compacted De Bruijn graph.

Each n-gram of `window` words is an edge from its prefix node (all words but the last) to its suffix
node (all words but the first). A node is a junction unless all its occurrences have the same
incoming edge and the same outgoing edge. A path cannot branch between two junctions, so a text that
contains one of its edges contains all of them. Joining the junctions to their occurrences therefore
compacts every nonbranching path in one step, regardless of length. The paths are then extracted
from the texts at those positions and compared by the SHA-256 of their words: a window is a
duplicate if and only if its path is.

Junctions are rare, so candidates are prefiltered before nodes are shuffled. Adjacent nodes that
share a minimizer form a run, and only a minimizer whose runs differ can belong to a junction. A
64-bit hash collision never causes a non-duplicate word to be removed.

Every grouping is a small aggregate that Spark partially computes before the shuffle, and the joins
back are salted using its counts. No collected value is ever larger than one document.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, struct

from starcube.llm.arrays import (
    flatten_struct_lists,
    find_minimizers,
    split_batches,
    ranges,
    find_runs,
    hash_spans,
    propagate_nulls,
)
from starcube.llm.corpus import (
    KEY_TYPE,
    transform_and_expand_copies,
    select_id_and_text,
    transform_preserving_columns,
    materialize_corpus,
    workspace,
)
from starcube.llm.spans import SPANS_TYPE, Spans, merge_span_lists
from starcube.llm.words import WordBatch, split_words
from starcube.operators.joins import lookup_counted
from starcube.sources.scratch import materialize

WINDOW_WORDS = 13

# The nodes starting at word positions [start, end), with a `key` shared by identical nodes.
# `context` is a hash of their words plus one word on either side.
_OCCURRENCE_SCHEMA = f"doc {KEY_TYPE}, start int, end int, key bigint, context bigint"
# The position of a nonbranching path in a text, with the SHA-256 of its words.
_PATH_SCHEMA = f"doc {KEY_TYPE}, start bigint, end bigint, path binary"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, `n_words`, `n_removed` and `spans`.

    A word is removed if it is part of `window` consecutive words that also appear verbatim in a
    document with a smaller id. Windows are matched against the original input. `spans` holds the
    removed ranges as word offsets. Whitespace following a span is removed with it, and all other
    text is unchanged.

    A null text has no words and stays null. Texts are searched in full regardless of length. Rows
    with the same id are not deduplicated against each other, and null ids sort last. Every row is
    returned, including duplicates. Other columns are ignored, and empty input gives empty output.
    """
    return _deduplicate_passages(select_id_and_text(docs), window)


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Apply `remove_repeated_passages` to the text in `docs`, preserving all other columns.

    Rows that lose all their words are dropped. Rows that had no words to begin with are kept.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return _deduplicate_passages(df, window).where(
            "n_removed = 0 OR n_removed < n_words"
        )

    return transform_preserving_columns(docs, ["doc_id", "text"], deduplicate)


def _deduplicate_passages(docs: DataFrame, window: int) -> DataFrame:
    if window < 2:
        raise ValueError("a window must have two words or more")
    with workspace(docs.sparkSession, "substrings") as scratch_dir:
        corpus = materialize_corpus(docs)
        texts = corpus.select("doc", "text")
        with_junctions = texts.join(
            _find_junctions(texts, window - 1, scratch_dir), "doc", "left"
        )
        paths = with_junctions.mapInArrow(
            partial(_extract_paths, node_words=window - 1), _PATH_SCHEMA
        )
        spans = materialize(
            _find_duplicate_spans(materialize(paths, scratch_dir), scratch_dir)
        )

    def remove_spans(df: DataFrame) -> DataFrame:
        with_spans = df.join(spans, "doc", "left").select(
            *docs.columns, "copies", "spans"
        )
        stats_ddl = f"n_words bigint, n_removed bigint, spans {SPANS_TYPE}"
        return with_spans.mapInArrow(
            _remove_word_spans,
            f"{with_spans.drop('spans').schema.toDDL()}, {stats_ddl}",
        )

    return transform_and_expand_copies(corpus, remove_spans)


def _find_junctions(texts: DataFrame, node_words: int, scratch_dir: str) -> DataFrame:
    """Return the word positions where junctions start, for each document that has any."""
    minimizer_runs = texts.mapInArrow(
        partial(_extract_minimizer_runs, node_words=node_words), _OCCURRENCE_SCHEMA
    )
    candidates = _filter_multi_context_keys(minimizer_runs, scratch_dir).groupBy("doc")
    spans = collect_list(struct("start", "end")).alias("spans")
    with_spans = texts.join(materialize(candidates.agg(spans), scratch_dir), "doc")
    # Like the minimizer runs, the nodes are cheaper to recompute than to materialize.
    nodes = with_spans.mapInArrow(
        partial(_extract_nodes, node_words=node_words), _OCCURRENCE_SCHEMA
    )
    junctions = _filter_multi_context_keys(nodes, scratch_dir)
    return junctions.groupBy("doc").agg(collect_list("start").alias("junctions"))


def _filter_multi_context_keys(occurrences: DataFrame, scratch_dir: str) -> DataFrame:
    """Keep the occurrences whose key appears in more than one context."""
    key_stats = occurrences.groupBy("key").agg(
        count("*").alias("n_places"),
        (F.min("context") < F.max("context")).alias("differs"),
    )
    multi_context_keys = materialize(
        key_stats.where("differs").drop("differs"), scratch_dir
    )
    return lookup_counted(
        occurrences,
        multi_context_keys,
        ["key"],
        "n_places",
        ["doc", "start"],
        "left_semi",
    )


def _find_duplicate_spans(paths: DataFrame, scratch_dir: str) -> DataFrame:
    """Collect, per document, the `spans` of any paths that also occur under a smaller id."""
    path_stats = paths.groupBy("path").agg(
        count("*").alias("n_places"),
        F.min("doc.id").alias("first_id"),
        F.max("doc.id").alias("last_id"),
    )
    duplicate_paths = materialize(path_stats.where("first_id < last_id"), scratch_dir)
    occurrences = lookup_counted(
        paths, duplicate_paths, ["path"], "n_places", ["doc", "start"]
    )
    duplicates_by_doc = occurrences.where("doc.id > first_id").groupBy("doc")
    return duplicates_by_doc.agg(collect_list(struct("start", "end")).alias("spans"))


def _extract_minimizer_runs(
    batches: Iterable[pa.RecordBatch], node_words: int
) -> Iterator[pa.RecordBatch]:
    """Group all nodes into runs that share a minimizer: the smallest half-length n-gram hash."""
    ngram_size = (node_words + 1) // 2
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        hashes = words.hashes()
        n_nodes = np.where(words.counts > node_words, words.counts - node_words + 1, 0)
        nodes = ranges(words.offsets[:-1], n_nodes)
        ngram_starts = np.arange(len(hashes) - ngram_size + 1)
        ngram_hashes = hash_spans(hashes, ngram_starts, ngram_starts + ngram_size)
        minimizers = find_minimizers(ngram_hashes, node_words - ngram_size + 1)[nodes]
        run_starts, run_ends = find_runs(minimizers)
        bounds = nodes[run_starts], nodes[run_ends - 1] + 1
        yield _build_occurrence_batch(
            batch,
            words,
            hashes,
            *bounds,
            ngram_hashes[minimizers[run_starts]],
            node_words,
        )


def _extract_nodes(
    batches: Iterable[pa.RecordBatch], node_words: int
) -> Iterator[pa.RecordBatch]:
    """Expand the minimizer runs in `spans` into one row per node."""
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        hashes = words.hashes()
        rows, starts, ends = flatten_struct_lists(batch["spans"], "start", "end")
        nodes = ranges(words.offsets[rows] + starts, ends - starts)
        keys = hash_spans(hashes, nodes, nodes + node_words)
        yield _build_occurrence_batch(
            batch, words, hashes, nodes, nodes + 1, keys, node_words
        )


def _extract_paths(
    batches: Iterable[pa.RecordBatch], node_words: int
) -> Iterator[pa.RecordBatch]:
    """Split each text into paths bounded by its `junctions` and its start and end."""
    for batch in split_batches(batches):
        texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        paths = []
        for row, junctions in enumerate(batch["junctions"].to_pylist()):
            words = texts[row].split()
            boundaries = {0, *(junctions or ()), max(len(words) - node_words, 0)}
            for start, last_node in pairwise(sorted(boundaries)):
                end = last_node + node_words
                paths.append(
                    (row, start, end, sha256(b" ".join(words[start:end])).digest())
                )
        if paths:
            rows, *columns = map(pa.array, zip(*paths, strict=True))
            yield pa.record_batch(
                [batch["doc"].take(rows), *columns], "doc start end path".split()
            )


def _build_occurrence_batch(
    batch: pa.RecordBatch,
    words: WordBatch,
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    keys: np.ndarray,
    node_words: int,
) -> pa.RecordBatch:
    """Build `_OCCURRENCE_SCHEMA` rows for the batch-relative node ranges [starts, ends)."""
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    text_starts = words.offsets[rows]
    text_ends = words.offsets[rows + 1]
    at_start = starts == text_starts
    at_end = ends + node_words > text_ends
    contexts = hash_spans(
        hashes, starts - 1 + at_start, ends + node_words - at_end
    ).view(np.int64)
    return pa.record_batch(
        {
            "doc": batch["doc"].take(rows),
            "start": (starts - text_starts).astype(np.int32),
            "end": (ends - text_starts).astype(np.int32),
            "key": keys.view(np.int64),
            "context": contexts ^ (at_start + 2 * at_end),
        }
    )


def _remove_word_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words in `spans` from `text` and add the total and removed word counts."""
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        spans = merge_span_lists(batch["spans"])
        first_word = words.offsets[spans.rows]
        first_byte = words.byte_offsets[spans.rows]
        word_starts = np.append(words.starts, len(words.data))
        starts = word_starts[first_word + spans.starts]
        ends = np.minimum(
            word_starts[first_word + spans.ends], words.byte_offsets[spans.rows + 1]
        )
        byte_spans = Spans(
            spans.n_rows, spans.rows, starts - first_byte, ends - first_byte
        )
        remaining_text = byte_spans.cut_from(words.data, words.byte_offsets).view(
            pa.string()
        )
        columns = {name: batch[name] for name in batch.schema.names if name != "spans"}
        stats = {
            "n_words": words.counts,
            "n_removed": spans.covered(),
            "spans": spans.to_arrow(),
        }
        yield pa.record_batch(
            columns | {"text": propagate_nulls(batch["text"], remaining_text)} | stats
        )
