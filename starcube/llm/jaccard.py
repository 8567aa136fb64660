"""Exact Jaccard similarity self-join on word shingles, as a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, A times its transpose holds every intersection
size. Only the blocks of that product that can contain a link (a similar pair) are computed:

1. Documents with identical shingle sets are deduplicated into one row of A.
2. At most n - ceil(threshold * n) of a set's n shingles can be missing from a matching set. Rows
   with more unshared shingles than that are pruned, most of them using only a sample of the
   columns.
3. Two linked rows share one of their rarest shingles (the prefix filter). Each such shingle maps to
   a blocking key taken from one of the rows that contain it, so a group of near duplicates falls
   into very few blocks.
4. Rows of equal size that differ only in unshared shingles, such as pages from one template, have
   the same profile: their overlap with every other row is identical, so only one representative is
   compared.
5. Large blocks are split into tiles of bounded size. A task multiplies a tile, discards pairs whose
   overlap is below the minimum for their set sizes, and emits only a count and one edge per row.

Document pairs are never enumerated as Spark rows. The work within a block is quadratic in the
remaining rows, which is unavoidable when counting links, but it is balanced across tiles. Shingles
are compared by 64-bit hashes and whole sets by 128-bit digests.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starcube.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_batches,
    ranges,
    find_runs,
    hash_spans,
)
from starcube.llm.components import connected_components
from starcube.llm.corpus import (
    KEY_TYPE,
    NULL_ID,
    transform_and_expand_copies,
    select_id_and_text,
    transform_preserving_columns,
    materialize_corpus,
    workspace,
)
from starcube.llm.incidence import label_components, count_overlaps
from starcube.llm.words import split_words
from starcube.operators.joins import lookup_counted
from starcube.session import shuffle_partitions
from starcube.sources.scratch import materialize

Counts = Column | np.ndarray

# Tiles are hash-partitioned, so aim for a few per task. Tiny tiles are not worth the overhead.
TILES_PER_TASK = 2
MIN_STRIP_ROWS = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria. The per-side tile limits bound memory and do not affect results."""

    shingle_words: int = 5
    threshold: float = 0.8
    tile_rows: int = 512
    tile_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def link_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `n_links`.

    Each document is represented by its distinct shingles after ASCII lowercasing. A text with fewer
    than `shingle_words` words forms a single shingle. Two rows are linked if their Jaccard
    similarity is at or above the threshold. `component_id` is the smallest id in the row's
    connected component, including its own, and `n_links` counts the other rows directly linked to
    it.

    Null and empty texts have no shingles and never link, and long texts are not truncated. Every
    row is returned, and duplicate rows link to each other. Rows that share only an id are separate
    documents. Null ids sort last. Other columns are ignored, and empty input gives empty output.
    """
    with workspace(docs.sparkSession, "jaccard") as scratch_dir:
        members = _members(
            materialize_corpus(select_id_and_text(docs), scratch_dir),
            similarity,
            scratch_dir,
        )
        component_id = when(col("root.id") < NULL_ID, col("root.id")).otherwise(
            col("doc_id")
        )
        columns = (
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            "n_links",
            "copies",
        )
        return transform_and_expand_copies(materialize(members.select(*columns)))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per `link_near_duplicates` component, with all its columns unchanged.

    The row with the smallest id is kept, with ties broken by row hash. Rows without words are never
    treated as duplicates and are all kept.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        with workspace(df.sparkSession, "jaccard") as scratch_dir:
            corpus = materialize_corpus(df)
            roots = _members(corpus, similarity, scratch_dir).where("doc = root")
            roots = materialize(roots.select("doc", "n_shingles"))
        copies = when(col("n_shingles") == 0, col("copies")).otherwise(1)
        return transform_and_expand_copies(
            corpus,
            lambda subset: subset.join(roots, "doc").withColumn("copies", copies),
        )

    return transform_preserving_columns(docs, ["doc_id", "text"], deduplicate)


def _members(
    corpus: DataFrame, similarity: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Return each document with its `n_shingles`, `n_links` and the `root` key of its component."""
    compute_digests = partial(
        _compute_shingle_digests, shingle_words=similarity.shingle_words
    )
    schema = f"doc {KEY_TYPE}, doc_id bigint, copies bigint, n_shingles bigint, digest binary"
    digests = materialize(
        select_id_and_text(corpus, "doc", "copies").mapInArrow(compute_digests, schema),
        scratch_dir,
    )
    digest_groups = materialize(
        digests.groupBy("digest", "n_shingles").agg(
            F.min("doc").alias("node"), F.sum("copies").alias("weight")
        ),
        scratch_dir,
    )
    distinct_docs = (
        digest_groups.where("n_shingles > 0")
        .drop("digest")
        .withColumnRenamed("node", "doc")
    )
    sets = _find_candidate_sets(
        corpus.select("doc", "text"), distinct_docs, similarity, scratch_dir
    )
    linked_groups = digest_groups.drop("n_shingles").join(
        _find_similar_sets(sets, similarity, scratch_dir), "node", "left"
    )
    linked_groups = materialize(linked_groups, scratch_dir)
    members = lookup_counted(digests, linked_groups, ["digest"], "weight", ["doc"])
    has_words = col("n_shingles") > 0
    root = when(has_words, coalesce("parent", "node")).otherwise(col("doc"))
    n_links = when(has_words, col("weight") - 1 + zeroifnull("n_near")).otherwise(0)
    return members.withColumns({"root": root, "n_links": n_links})


def _find_candidate_sets(
    texts: DataFrame,
    distinct_docs: DataFrame,
    similarity: SimilarityConfig,
    scratch_dir: str,
) -> DataFrame:
    """Prune `distinct_docs` using a shingle sample and return the rest with all their `shingles`."""
    # Sample twice the fraction needed to prune a document that shares no shingles.
    sample_fraction = min(1.0, max(2 * (1 - similarity.threshold), 0.05))
    sampled_sets = _with_shingles(
        texts.join(distinct_docs, "doc", "left_semi"), similarity, sample_fraction
    )
    by_shingle = sampled_sets.select(
        "doc.*", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    shingle_stats = by_shingle.agg(
        count("*").alias("n"), *(F.min(k).alias(k) for k in ("id", "hash"))
    )
    unshared_counts = (
        shingle_stats.where("n = 1")
        .groupBy("id", "hash")
        .agg(count("*").alias("n_unshared"))
    )
    unshared_counts = unshared_counts.select(
        struct("id", "hash").alias("doc"), "n_unshared"
    )
    candidates = distinct_docs.join(unshared_counts, "doc", "left").where(
        zeroifnull("n_unshared") <= _max_missing_shingles(col("n_shingles"), similarity)
    )
    candidate_texts = texts.join(candidates.drop("n_unshared"), "doc")
    return materialize(_with_shingles(candidate_texts, similarity, 1.0), scratch_dir)


def _find_similar_sets(
    sets: DataFrame, similarity: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Return each `node` linked to another set, its link count `n_near` and its root `parent`."""
    blocked_docs = _assign_blocks(sets, similarity, scratch_dir)
    profile_aggs = (
        first(name).alias(name) for name in ("n_shingles", "n_shared", "blocks")
    )
    profiles = blocked_docs.groupBy("profile").agg(
        F.min("doc").alias("doc"),
        F.sum("weight").alias("weight"),
        count("*").alias("n"),
        *profile_aggs,
    )
    profiles = materialize(profiles, scratch_dir)
    links = materialize(
        _compare_tiles(sets, profiles, similarity, scratch_dir), scratch_dir
    )
    parents = connected_components(
        links.where("parent < node").select("node", "parent"), scratch_dir
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_others"))

    # Rows with the same profile have identical links to all other rows, and overlap each other in
    # exactly `n_shared` shingles.
    size = col("n_shingles")
    is_clique = _meets_threshold(col("n_shared"), size + size, *similarity.ratio).alias(
        "is_clique"
    )
    profile_links = (
        profiles.select("profile", "n", is_clique, "doc", "weight")
        .withColumnsRenamed({"doc": "node", "weight": "total"})
        .join(parents, "node", "left")
        .join(degrees, "node", "left")
        .withColumn("parent", coalesce("parent", "node"))
    )
    doc_links = lookup_counted(
        blocked_docs, materialize(profile_links, scratch_dir), ["profile"], "n", ["doc"]
    )
    n_near = expr("IF(is_clique, total - weight, 0) + zeroifnull(n_others) AS n_near")
    return doc_links.select(col("doc").alias("node"), "parent", n_near).where(
        "n_near > 0"
    )


def _assign_blocks(
    sets: DataFrame, similarity: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Assign blocking keys (`blocks`) to each remaining candidate from its rarest shared shingles.

    Rows have the same `profile` if they have the same size and the same shared shingles.
    """
    doc_shingles = sets.select("doc", explode("shingles").alias("shingle"))
    columns = doc_shingles.groupBy("shingle").agg(
        count("*").alias("n_rows"), F.min("doc.hash").alias("block")
    )
    shared_shingles = materialize(columns.where("n_rows > 1"), scratch_dir)
    rarest_first = sort_array(collect_list(struct("n_rows", "block", "shingle")))
    candidates = (
        lookup_counted(doc_shingles, shared_shingles, ["shingle"], "n_rows", ["doc"])
        .groupBy("doc")
        .agg(rarest_first.alias("shared"), count("*").alias("n_shared"))
        .join(sets.drop("shingles"), "doc")
    )
    # A row's unshared shingles are the rarest, so they occupy the start of its prefix.
    n_unshared = col("n_shingles") - col("n_shared")
    prefix_length = (
        _max_missing_shingles(col("n_shingles"), similarity) + 1 - n_unshared
    ).cast("int")
    blocks = array_distinct(F.slice(col("shared.block"), 1, prefix_length)).alias(
        "blocks"
    )
    profile_hashes = (
        xxhash64(lit(seed), "n_shingles", "shared.shingle") for seed in range(2)
    )
    columns = (
        "doc",
        "weight",
        "n_shingles",
        "n_shared",
        blocks,
        array(*profile_hashes).alias("profile"),
    )
    return materialize(
        candidates.where(prefix_length > 0).select(*columns), scratch_dir
    )


def _compare_tiles(
    sets: DataFrame, profiles: DataFrame, similarity: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Return each linked `node` per tile, with its `n_links` and smallest reachable `parent`."""
    block_members = profiles.withColumn("block", explode("blocks"))
    block_sizes = block_members.groupBy("block").agg(
        count("*").alias("n_rows"), F.sum("n_shingles").alias("n_entries")
    )
    block_sizes = materialize(block_sizes.where("n_rows > 1"), scratch_dir)
    n_strips = _strips_per_block(block_sizes, similarity)
    # Each block is hash-partitioned into strips, and a tile is the product of two strips.
    strip_assignments = lookup_counted(
        block_members, block_sizes, ["block"], "n_rows", ["doc"]
    ).select(
        "doc",
        "weight",
        "n_shingles",
        "block",
        F.filter("blocks", lambda other: other < col("block")).alias("earlier_blocks"),
        pmod(xxhash64("doc"), n_strips).alias("strip"),
        n_strips.alias("n_strips"),
    )
    tiles = strip_assignments.join(sets.select("doc", "shingles"), "doc").withColumn(
        "other", explode(sequence(lit(0), col("n_strips") - 1))
    )
    tile_keys = {"low": least("strip", "other"), "high": greatest("strip", "other")}

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, *similarity.ratio)

    return (
        tiles.withColumns(tile_keys)
        .groupBy("block", "low", "high")
        .applyInArrow(find_links, f"node {KEY_TYPE}, parent {KEY_TYPE}, n_links bigint")
    )


def _strips_per_block(block_sizes: DataFrame, similarity: SimilarityConfig) -> Column:
    """Return the strip count needed to respect the tile limits and balance work across tasks."""
    n_rows = col("n_rows")
    n_entries = col("n_entries")
    cost = n_rows.cast("double") * n_entries
    cost_fraction = cost / (block_sizes.agg(F.sum(cost)).first()[0] or 1)
    n_tiles = (
        cost_fraction * shuffle_partitions(block_sizes.sparkSession) * TILES_PER_TASK
    )
    strips_for_balance = least(sqrt(2 * n_tiles), n_rows / MIN_STRIP_ROWS)
    strips_for_memory = least(n_entries / similarity.tile_shingles, n_rows)
    return ceil(
        greatest(strips_for_balance, strips_for_memory, n_rows / similarity.tile_rows)
    )


def _find_tile_links(tile: pa.Table, numerator: int, denominator: int) -> pa.Table:
    keys = tile["doc"].combine_chunks()
    order = np.lexsort([keys.field("hash").to_numpy(), keys.field("id").to_numpy()])
    (batch,) = tile.take(order).combine_chunks().to_batches()
    strips, sizes, weights = (
        batch[name].to_numpy() for name in ("strip", "n_shingles", "weight")
    )
    left, right = (
        np.flatnonzero(strips == batch[side][0].as_py()) for side in ("low", "high")
    )

    overlaps = count_overlaps(batch["shingles"], left, right)
    is_linked = _meets_threshold(
        overlaps, sizes[left, None] + sizes[right], numerator, denominator
    )
    # Count each pair once: in its first common block, and on only one side of the diagonal.
    is_linked &= count_overlaps(batch["earlier_blocks"], left, right) == 0
    is_linked &= (strips[left, None] != strips[right]) | (left[:, None] < right)

    n_links = np.zeros(len(batch), np.int64)
    n_links[left] += is_linked @ weights[right]
    n_links[right] += weights[left] @ is_linked
    left_indices, right_indices = np.nonzero(is_linked)
    parents = label_components(len(batch), left[left_indices], right[right_indices])
    result = {
        "node": batch["doc"],
        "parent": batch["doc"].take(parents),
        "n_links": n_links,
    }
    return pa.table(result).filter(n_links > 0)


def _meets_threshold(
    overlap: Counts, size_sum: Counts, numerator: int, denominator: int
) -> Counts:
    """Check whether overlap / (size_sum - overlap) meets the threshold, in integer arithmetic."""
    return overlap * (numerator + denominator) >= size_sum * numerator


def _max_missing_shingles(size: Column, similarity: SimilarityConfig) -> Column:
    """Return how many of a set's `size` shingles can be missing from a matching set."""
    numerator, denominator = similarity.ratio
    return call_function("div", size * (denominator - numerator), lit(denominator))


def _with_shingles(
    texts: DataFrame, similarity: SimilarityConfig, sample_fraction: float
) -> DataFrame:
    """Replace `text` with its `shingles` in the lowest `sample_fraction` of the hash range."""
    max_hash = min(math.ceil(sample_fraction * 2**64), 2**64 - 1)

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = _compute_shingle_sets(
                batch["text"], similarity.shingle_words, max_hash
            )
            shingle_lists = to_list_array(shingles.view(np.int64), offsets)
            yield batch.drop_columns("text").append_column("shingles", shingle_lists)

    return texts.mapInArrow(
        shingle_batches, f"{texts.drop('text').schema.toDDL()}, shingles array<bigint>"
    )


def _compute_shingle_digests(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, offsets = _compute_shingle_sets(batch["text"], shingle_words)
        prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
        prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(shingles), np.cumsum(
            mix64(shingles)
        )
        digests = [sums.tobytes() for sums in np.diff(prefix_sums[offsets], axis=0)]
        columns = {name: batch[name] for name in ("doc", "doc_id", "copies")}
        yield pa.record_batch(
            columns | {"n_shingles": np.diff(offsets), "digest": digests}
        )


def _compute_shingle_sets(
    texts: pa.Array, shingle_words: int, max_hash: int = 2**64 - 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes up to `max_hash`, and the per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.counts, shingle_words), counts)
    shingles = hash_spans(words.hashes(), starts, ends)
    sampled_indices = np.flatnonzero(shingles <= max_hash)
    shingles = shingles[sampled_indices]
    offsets = np.searchsorted(sampled_indices, lengths_to_offsets(counts))
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        shingles[start:end].sort()
    run_starts, _ = find_runs(offsets_to_segment_ids(offsets), shingles)
    return shingles[run_starts], np.searchsorted(run_starts, offsets)
