"""Whitespace tokenization, both as column expressions and on Arrow arrays inside tasks.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from starcube.llm.arrays import (
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    to_byte_buffer,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NOT_WHITESPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def extract_words(text: Column | str) -> Column:
    """Split a text into an array of words. A null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def normalize_whitespace(text: Column | str) -> Column:
    """Trim a text and collapse whitespace to single spaces. A null text gives an empty string."""
    return trim(regexp_replace(coalesce(text, lit("")), r"[\x20\x09-\x0D]+", " "))


@dataclass(frozen=True)
class WordBatch:
    """A batch of texts tokenized into words.

    Word i is `data[starts[i]:ends[i]]`. Text t covers words `offsets[t]:offsets[t + 1]` and bytes
    `byte_offsets[t]:byte_offsets[t + 1]`.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte blocks."""
        lengths = self.ends - self.starts
        n_blocks = (lengths + 7) // 8
        block_offsets = lengths_to_offsets(n_blocks)
        block_starts = np.repeat(
            self.starts - 8 * block_offsets[:-1], n_blocks
        ) + 8 * np.arange(block_offsets[-1])
        remaining_bytes = (np.repeat(self.ends, n_blocks) - block_starts).astype(
            np.uint64
        )
        blocks = sliding_uint64(self.data)[block_starts] >> 8 * (
            8 - np.minimum(remaining_bytes, 8)
        )
        return np.add.reduceat(
            mix64(mix64(blocks) + remaining_bytes), block_offsets[:-1]
        )


def split_words(
    texts: pa.Array, is_word_byte: np.ndarray = NOT_WHITESPACE
) -> WordBatch:
    """Tokenize each text into maximal runs of word bytes."""
    data, byte_offsets = to_byte_buffer(texts)
    in_word = is_word_byte.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordBatch(
        data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
    )
