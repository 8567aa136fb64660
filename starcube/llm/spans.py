"""Merging spans of a batch of texts and cutting them out, for use inside tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starcube.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_struct_lists,
    lengths_to_offsets,
)

# Positions count from 0 within a text, and a span stops just before its end.
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Spans:
    """Spans that neither overlap nor touch, in order of their row and start."""

    n_rows: int
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def covered(self) -> np.ndarray:
        """How many positions of each row lie in a span."""
        return np.diff(lengths_to_offsets(self.ends - self.starts)[self._offsets()])

    def to_arrow(self) -> pa.Array:
        """One list of `SPANS_TYPE` per row."""
        items = pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"])
        return to_list_array(items, self._offsets())

    def cut_from(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """What is left of each text, if these are spans of bytes."""
        steps = np.zeros(len(data) + 1, np.int8)
        steps[offsets[self.rows] + self.starts] += 1
        steps[offsets[self.rows] + self.ends] -= 1
        is_kept = np.cumsum(steps[:-1], dtype=np.int8) == 0
        return to_binary_array(
            data[is_kept], lengths_to_offsets(np.diff(offsets) - self.covered())
        )

    def _offsets(self) -> np.ndarray:
        return np.searchsorted(self.rows, np.arange(self.n_rows + 1))


def merge_spans(
    n_rows: int, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Spans:
    """The union, within each row, of spans in any order."""
    opened = np.sort(rows << 32 | starts)
    closed = np.sort(rows << 32 | ends)
    is_gap = np.ones(len(rows) + 1, bool)
    is_gap[1:-1] = opened[1:] > closed[:-1]
    opened = opened[is_gap[:-1]]
    closed = closed[is_gap[1:]]
    return Spans(n_rows, opened >> 32, opened & 0xFFFFFFFF, closed & 0xFFFFFFFF)


def merge_span_lists(lists: pa.Array) -> Spans:
    """`merge_spans` for a column of `SPANS_TYPE`; a null list has no spans."""
    return merge_spans(len(lists), *flatten_struct_lists(lists, "start", "end"))
