"""Detect benchmark passages in training documents using spaced-seed hashing.

A document overlaps a benchmark item if `window` consecutive tokens match, with at most
`substitutions` mismatches among the inner tokens. A mask such as 1110111 hashes only the tokens at
its ones, so its seed tolerates a substitution at a zero. The masks are validated to be lossless:
wherever the substitutions fall, at least one seed avoids them all. Both sides are joined on seed,
and each candidate is verified by comparing the surrounding tokens. Only DataFrame functions are
used.

The corpus is scanned but never shuffled, so even a passage found in a third of it causes no skew.
The benchmark's seeds are broadcast in size-bounded blocks, with one corpus scan per block.
"""

import math
import warnings
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    isnotnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from starcube.functions.columns import first_match
from starcube.llm.corpus import (
    select_id_and_text,
    transform_preserving_columns,
    select_by_name,
    workspace,
)
from starcube.operators.frames import union_all
from starcube.operators.joins import lookup
from starcube.sources.scratch import materialize

_UNSPACED_SCRIPTS = (
    "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet "
    "Javanese Balinese"
).split()
# The kana length and voicing marks belong to no specific script, so they are listed explicitly.
_UNSPACED_CHAR_CLASS = (
    "".join(rf"\p{{Is{name}}}" for name in _UNSPACED_SCRIPTS)
    + r"\u30FC\uFF70\uFF9E\uFF9F"
)
# Tokens are lowercased runs of letters and digits, so matching ignores case, spacing and
# punctuation. In scripts without spaces, each character and its combining marks form one token.
# None of those scripts lies below U+0E00, so most text skips the script lookup.
TOKEN_PATTERN = (
    r"[[\p{L}\p{N}\p{M}]&&[\x00-\u0DFF[^"
    + _UNSPACED_CHAR_CLASS
    + r"]]]+|[\p{L}\p{N}\p{M}]\p{M}*"
)


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks used to find candidate matches.

    Items shorter than `window` must match exactly and in full. Items with fewer than
    `min_item_tokens` tokens are skipped as too generic. `find_short_items` lists both kinds.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")
    min_item_tokens: int = 8
    broadcast_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        mask_lengths = [len(mask) for mask in self.masks]
        if min(mask_lengths) > self.min_item_tokens or max(mask_lengths) > self.window:
            raise ValueError(
                "every mask must fit the window, and one the shortest item"
            )
        for mismatch_positions in combinations(
            range(1, self.window - 1), self.substitutions
        ):
            if not any(self._avoids(mask, mismatch_positions) for mask in self.masks):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {mismatch_positions}"
                )

    @property
    def margin(self) -> int:
        """Maximum offset, in tokens, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))

    def _avoids(self, mask: str, mismatch_positions: tuple[int, ...]) -> bool:
        shifts = range(self.window - len(mask) + 1)
        return any(
            all(shift + i not in mismatch_positions for i in _mask_positions(mask))
            for shift in shifts
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `item_ids` and `substitutions` for each document.

    `benchmark` must have `item_id` and `text`. `item_ids` lists the items the document overlaps,
    and `substitutions` is the minimum across those overlaps (null if there are none). A passage
    shared verbatim by several items matches all of them. Items too short to search for trigger a
    warning.

    Null and empty texts never match, and long texts are not truncated. An item with a null id marks
    documents as contaminated but is not listed. Every row is checked against its own text and
    returned, even with a null or duplicate id. Other columns are ignored. Empty input gives empty
    output, and an empty benchmark leaves all documents clean.
    """
    _warn_on_skipped_items(benchmark, seeds)
    keyed_docs = _with_doc_key(select_id_and_text(docs))
    with workspace(docs.sparkSession, "decontamination") as scratch_dir:
        index = materialize(_build_benchmark_index(benchmark, seeds), scratch_dir)
        item_sets = materialize(
            index.select("item_set", "item_ids").distinct(), scratch_dir
        )
        matches = lookup(
            _find_matches(keyed_docs, index, seeds, scratch_dir),
            item_sets,
            ["item_set"],
            row_id="doc",
        )
        item_ids = array_distinct(flatten(collect_set("item_ids")))
        overlaps = materialize(
            matches.groupBy("doc").agg(
                sort_array(item_ids).alias("item_ids"),
                F.min("substitutions").alias("substitutions"),
            )
        )
    return lookup(keyed_docs, overlaps, ["doc"], "left").select(
        "doc_id",
        isnotnull("substitutions").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "substitutions",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, leaving other rows and all columns intact."""
    _warn_on_skipped_items(benchmark, seeds)

    def drop_matches(df: DataFrame) -> DataFrame:
        keyed_docs = _with_doc_key(df)
        with workspace(docs.sparkSession, "decontamination") as scratch_dir:
            index = materialize(
                _build_benchmark_index(benchmark, seeds).drop("item_ids"), scratch_dir
            )
            contaminated = materialize(
                _find_matches(keyed_docs, index, seeds, scratch_dir)
                .select("doc")
                .distinct()
            )
        return lookup(keyed_docs, contaminated, ["doc"], "left_anti")

    return transform_preserving_columns(docs, ["doc_id", "text"], drop_matches)


def find_short_items(
    benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return `item_id`, `n_tokens` and `searched` for each item shorter than the window.

    Items with `searched` set only match exactly and in full. The rest are skipped, so any leakage
    of them goes undetected. A null text has zero tokens.
    """
    n_tokens = size(_tokenize(coalesce("text", lit("")))).alias("n_tokens")
    items = select_by_name(benchmark, "item_id", "text").select("item_id", n_tokens)
    is_searchable = col("n_tokens") >= seeds.min_item_tokens
    return items.where(col("n_tokens") < seeds.window).withColumn(
        "searched", is_searchable
    )


def _warn_on_skipped_items(benchmark: DataFrame, seeds: SpacedSeeds) -> None:
    if n_items := find_short_items(benchmark, seeds).where(~col("searched")).count():
        warnings.warn(
            f"{n_items} benchmark item(s) have fewer than {seeds.min_item_tokens} tokens and are "
            "not searched for; decontamination.short_items lists them",
            stacklevel=3,
        )


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def _with_doc_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc", struct("doc_id", xxhash64("text").alias("hash")))


def _find_matches(
    keyed_docs: DataFrame, index: DataFrame, seeds: SpacedSeeds, scratch_dir: str
) -> DataFrame:
    corpus_seeds = _extract_seeds(keyed_docs.select("doc", "text"), seeds)
    blocks = _split_index(index.drop("item_ids"), seeds.broadcast_bytes)
    # Materializing each block's matches releases its broadcast before the next one is built.
    return union_all(
        materialize(_verify_candidates(corpus_seeds, block, seeds), scratch_dir)
        for block in blocks
    )


def _extract_seeds(texts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Explode `text` into one `seed` per mask and token position, with its context in `around`."""
    # Tokens are never empty, so empty-string padding unambiguously marks the start of a text.
    padded_tokens = concat(array_repeat(lit(""), seeds.margin), _tokenize("text"))
    df = texts.withColumn("tokens", explode(array(padded_tokens))).drop("text")
    df = df.withColumn("n_tokens", size("tokens") - seeds.margin)
    df = df.where(col("n_tokens") >= seeds.min_item_tokens)
    df = df.withColumn("at", explode(sequence(lit(0), size("tokens") - seeds.window)))
    df = df.withColumn("mask", explode(lit(list(range(len(seeds.masks))))))

    def hash_masked_tokens(mask_index: int, mask: str) -> Column:
        positions = (col("at") + (seeds.margin + i) for i in _mask_positions(mask))
        return xxhash64(
            lit(mask_index), *(get("tokens", position) for position in positions)
        )

    seed = first_match(
        (col("mask") == i, hash_masked_tokens(i, mask))
        for i, mask in enumerate(seeds.masks)
    )
    context = F.slice("tokens", col("at") + 1, seeds.margin + seeds.window)
    # Make the seed non-nullable so Spark does not recompute the hash for a null check.
    return df.withColumns({"seed": seed.otherwise(0), "around": context}).drop("tokens")


def _build_benchmark_index(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Map each distinct seed and context to its `item_ids` and their hash key, `item_set`.

    Only the key is broadcast, so a passage is verified once no matter how many items share it.
    """
    item_seeds = _extract_seeds(select_by_name(benchmark, "item_id", "text"), seeds)
    mask_length = get(lit([len(mask) for mask in seeds.masks]), col("mask"))
    required_length = least("n_tokens", lit(seeds.window)).alias("needed")
    return (
        item_seeds.where(col("at") + mask_length <= col("n_tokens"))
        .groupBy("seed", col("around").alias("item_around"), required_length)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("item_set", xxhash64("item_ids"))
    )


def _split_index(index: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the index into blocks of up to about `max_bytes`.

    Index rows are distinct, so the blocks are evenly sized.
    """
    row_bytes = (
        64 + 16 * size("item_around") + octet_length(concat_ws("", "item_around"))
    )
    n_blocks = math.ceil((index.agg(F.sum(row_bytes)).first()[0] or 1) / max_bytes)
    block_id = pmod(xxhash64("seed", "item_around"), lit(n_blocks))
    return [index.where(block_id == i) for i in range(n_blocks)]


def _verify_candidates(
    corpus_seeds: DataFrame, index_block: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return each overlapping (`doc`, `item_set`) pair with its minimum number of substitutions.

    Higher-order functions are deliberately avoided. They would break whole-stage codegen after the
    join, making Spark buffer all of a document's hits instead of aggregating them incrementally.
    """

    def match_flag(position: int) -> Column:
        doc_token = get("around", position)
        item_token = get("item_around", position)
        return when((doc_token == item_token) & (item_token != ""), "1").otherwise("0")

    # Wrapping these strings in generators stops downstream filters from re-evaluating them.
    pattern = explode(
        array(concat(*map(match_flag, range(seeds.margin + seeds.window))))
    )
    starts = range(1, seeds.margin + 2)
    windows = array(*(substring("pattern", start, col("needed")) for start in starts))
    window = col("window")
    required_length = col("needed")
    is_full_window = (
        window.startswith("1")
        & window.endswith("1")
        & (length(window) == required_length)
    )
    max_substitutions = when(
        required_length == seeds.window, seeds.substitutions
    ).otherwise(0)
    return (
        corpus_seeds.join(broadcast(index_block), "seed")
        .withColumn("pattern", pattern)
        .withColumn("window", explode(windows))
        .withColumn("substitutions", length(replace(window, lit("1"))))
        .where(is_full_window & (col("substitutions") <= max_substitutions))
        .groupBy("doc", "item_set")
        .agg(F.min("substitutions").alias("substitutions"))
    )
