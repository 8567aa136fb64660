"""Character n-gram feature hashing for batches of texts, for use on executors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starcube.llm.arrays import lengths_to_offsets

# N-grams are generated in blocks of this many characters, regardless of text length.
BLOCK_CHARS = 1 << 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")
# Maps non-alphanumeric ASCII to a space. The last entry is a placeholder for non-ASCII code points.
_ASCII_TRANSLATION_TABLE = np.array(
    [code if chr(code).isalnum() else _SPACE for code in range(128)] + [0], np.uint32
)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hash n-grams of `shortest` to `longest` characters into 2 ** `bits` buckets.

    Texts are lowercased and padded with spaces. ASCII punctuation and whitespace are mapped to
    spaces, so a word produces the same n-grams wherever it appears.
    """

    shortest: int
    longest: int
    bits: int

    def __post_init__(self) -> None:
        if not 1 <= self.shortest <= self.longest or not 1 <= self.bits <= 24:
            raise ValueError("n-grams need 1 <= shortest <= longest, and 1 to 24 bits")

    @property
    def n_buckets(self) -> int:
        """The number of hash buckets."""
        return 1 << self.bits

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all n-grams as chunks of (row indices, buckets), each sorted by row index."""
        code_points, offsets = _to_code_points(texts)
        for block_start in range(0, len(code_points), BLOCK_CHARS):
            block = code_points[
                block_start : block_start + BLOCK_CHARS + self.longest - 1
            ]
            clipped_offsets = np.clip(offsets, block_start, block_start + len(block))
            row_indices = np.repeat(np.arange(len(texts)), np.diff(clipped_offsets))
            hashes = np.zeros(min(len(block), BLOCK_CHARS), np.uint64)
            for shift in range(min(self.longest, len(block))):
                count = min(len(hashes), len(block) - shift)
                hashes = (
                    hashes[:count] + block[shift : shift + count]
                ) * _HASH_MULTIPLIER
                if shift + 1 >= self.shortest:
                    within_text = (
                        row_indices[:count] == row_indices[shift : shift + count]
                    )
                    buckets = (hashes >> 64 - self.bits).view(np.int64)
                    yield row_indices[:count][within_text], buckets[within_text]


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    padded = [
        f" {text.decode(errors='replace').lower()} " if text else ""
        for text in raw_texts
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    normalised = np.where(
        code_points < 128,
        _ASCII_TRANSLATION_TABLE.take(code_points, mode="clip"),
        code_points,
    )
    return normalised, lengths_to_offsets([len(text) for text in padded])
