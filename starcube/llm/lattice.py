"""The lattice of all ways to spell words with pieces, and drawing paths from it inside tasks."""

from dataclasses import dataclass
from math import exp, log1p

import numpy as np

from starcube.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
)

# Working in step pays only while many sections take part, so a longer one is walked alone.
LONG_SECTION_BYTES = 4096

# The step of the SplitMix64 generator, whose n-th number needs none of those before it.
_RNG_INCREMENT = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Trie:
    """Pieces by their bytes.

    From a node, a byte leads to `children[bases[node] + byte]` if that child's parent is the node.
    `piece_ids` has the piece that a node spells, or -1. The root is node 0.
    """

    bases: np.ndarray
    children: np.ndarray
    parents: np.ndarray
    piece_ids: np.ndarray

    @classmethod
    def of(cls, pieces: dict[bytes, int]) -> "Trie":
        """The trie of pieces and their ids."""
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        numbers = {prefix: number for number, prefix in enumerate(prefixes)}
        parents = np.array([numbers[prefix[:-1]] for prefix in prefixes[1:]])
        labels = np.array([prefix[-1] for prefix in prefixes[1:]])
        lowest = np.full(len(prefixes), 255)
        highest = np.zeros(len(prefixes), np.int64)
        np.minimum.at(lowest, parents, labels)
        np.maximum.at(highest, parents, labels)
        slots = 256 + lengths_to_offsets(np.maximum(highest - lowest + 1, 0))
        bases = slots[:-1] - lowest
        children = np.zeros(slots[-1] + 256, np.int64)
        children[bases[parents] + labels] = np.arange(1, len(prefixes))
        piece_ids = np.array([pieces.get(prefix, -1) for prefix in prefixes], np.int32)
        return cls(bases, children, np.append(-1, parents), piece_ids)

    def matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For 1, 2, ... bytes: where a piece of that length starts within a word, and its id."""
        is_edge = np.zeros(len(data) + 1, bool)
        is_edge[offsets] = True
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        found = []
        while len(starts):
            children = self.children[self.bases[nodes] + data[len(found) :][starts]]
            exists = np.flatnonzero(self.parents[children] == nodes)
            starts, nodes = starts[exists], children[exists]
            ids = self.piece_ids[nodes]
            found.append((starts[ids >= 0], ids[ids >= 0]))
            goes_on = ~is_edge[len(found) :][starts]
            starts, nodes = starts[goes_on], nodes[goes_on]
        return found


class Lattice:
    """Every piece that fits anywhere in some words, as an edge between two byte positions.

    The edges into position p are those from `firsts[p]` to before `firsts[p + 1]`. No edge passes
    over one of the `cuts`, so the sections between cuts are independent, and are worked in step.
    """

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, trie: Trie, byte_ids: np.ndarray
    ):
        by_length = list(enumerate(trie.matches(data, offsets), start=1))
        unspelled = _find_fallback_bytes(data, offsets, by_length)
        by_length.insert(0, (1, (unspelled, byte_ids[data[unspelled]])))

        n_edges = np.zeros(len(data) + 1, np.int64)
        reach = np.zeros(len(data) + 1, np.int64)
        for length, (starts, _) in by_length:
            n_edges[starts + length] += 1
            reach[starts + 1] = starts + length
        self.cuts = np.flatnonzero(
            np.maximum.accumulate(reach) == np.arange(len(reach))
        )
        self.firsts = lengths_to_offsets(n_edges)
        self.ids = np.zeros(self.firsts[-1], np.int32)
        self.lengths = np.zeros(self.firsts[-1], np.int32)
        # The longest and likeliest edge comes first, where a draw finds it soonest.
        free = self.firsts[1:].copy()
        for length, (starts, ids) in by_length:
            edges = free[starts + length] - 1
            free[starts + length], self.ids[edges], self.lengths[edges] = (
                edges,
                ids,
                length,
            )

    def filter_forward(self, log_weights: np.ndarray) -> np.ndarray:
        """For each edge, the probability that a path to its end comes by it."""
        # No edge ends within a character that is a piece.
        reachable = np.flatnonzero(np.diff(self.firsts))
        section_starts = np.searchsorted(reachable, self.cuts, "right")
        is_long = np.diff(self.cuts) > LONG_SECTION_BYTES
        sizes = np.where(is_long, 0, np.diff(section_starts))
        starts = section_starts[np.argsort(-sizes)]
        n_longer = len(sizes) - np.cumsum(np.bincount(sizes))
        log_totals = np.zeros(len(self.firsts))
        chances = np.zeros(len(self.ids))
        for depth, count in enumerate(n_longer[:-1], start=1):
            ends = reachable[starts[:count] + (depth - 1)]
            n_edges = self.firsts[ends + 1] - self.firsts[ends]
            edges = ranges(self.firsts[ends], n_edges)
            heads = n_edges.cumsum() - n_edges
            scores = log_totals[ends.repeat(n_edges) - self.lengths[edges]]
            scores += log_weights[self.ids[edges]]
            best = np.maximum.reduceat(scores, heads)
            weights = np.exp(scores - best.repeat(n_edges))
            sums = np.add.reduceat(weights, heads)
            chances[edges] = weights / sums.repeat(n_edges)
            # The end of a section is the start of the next, where the total must stay 0.
            going_on = n_longer[depth]
            log_totals[ends[:going_on]] = (best + np.log(sums))[:going_on]
        for start, end in zip(
            self.cuts[:-1][is_long], self.cuts[1:][is_long], strict=True
        ):
            self._filter_alone(start, end, log_weights, chances)
        # A position's last edge takes whatever rounding has left of a draw.
        chances[self.firsts[self.firsts > 0] - 1] = np.inf
        return chances

    def sample_backward(
        self,
        chances: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        states: np.ndarray,
    ) -> np.ndarray:
        """Draw a path for each word of a text, whose bytes in the lattice are `starts` to `ends`.

        The result has, for each byte of the text, the id of the piece that ends with it or else -1.
        The draw at the n-th byte of a word is the n-th number from that word's generator state.
        """
        offsets = lengths_to_offsets(ends - starts)
        first = np.searchsorted(self.cuts, starts)
        last = np.searchsorted(self.cuts, ends)
        sections = ranges(first, last - first)
        shifts = np.repeat(offsets[:-1] - starts, last - first)
        states = np.repeat(advance_rng_states(states, -starts), last - first)
        stops, at = self.cuts[sections], self.cuts[sections + 1]

        chosen = np.full(offsets[-1], -1, np.int32)
        is_long = at - stops > LONG_SECTION_BYTES
        for long in np.flatnonzero(is_long):
            piece_ends, edges = self._walk_alone(
                chances, stops[long], at[long], states[long]
            )
            chosen[piece_ends + shifts[long] - 1] = self.ids[edges]
        going_on = np.flatnonzero(~is_long)
        while len(going_on):
            at, stops, shifts, states = (
                each[going_on] for each in (at, stops, shifts, states)
            )
            edges = self._draw(chances, at, states)
            chosen[at + shifts - 1] = self.ids[edges]
            at = at - self.lengths[edges]
            going_on = np.flatnonzero(at > stops)
        return chosen

    def _draw(
        self, chances: np.ndarray, at: np.ndarray, states: np.ndarray
    ) -> np.ndarray:
        """One of the edges into each of the positions `at`."""
        edges = self.firsts[at]
        left = (mix64(advance_rng_states(states, at)) >> 11) / 2**53 - chances[edges]
        moving = np.flatnonzero(left >= 0)
        while len(moving):
            edges[moving] += 1
            left[moving] -= chances[edges[moving]]
            moving = moving[left[moving] >= 0]
        return edges

    def _filter_alone(
        self, start: int, end: int, log_weights: np.ndarray, chances: np.ndarray
    ) -> None:
        """Fill in the `chances` of one section, adding up its paths edge by edge."""
        log_totals = np.append(0.0, np.full(end - start, -np.inf))
        # A memory view gives plain numbers, which are several times quicker than numpy's scalars.
        totals = log_totals.data
        for done in range(0, end - start, LONG_SECTION_BYTES):
            firsts = self.firsts[start + 1 : end + 2][
                done : done + LONG_SECTION_BYTES + 1
            ]
            edges = slice(firsts[0], firsts[-1])
            targets = offsets_to_segment_ids(firsts) + (done + 1)
            sources = targets - self.lengths[edges]
            weights = log_weights[self.ids[edges]]
            steps = zip(sources.data, targets.data, weights.data, strict=True)
            for source, target, weight in steps:
                old, new = totals[target], totals[source] + weight
                totals[target] = max(old, new) + log1p(exp(-abs(old - new)))
            chances[edges] = np.exp(log_totals[sources] + weights - log_totals[targets])

    def _walk_alone(
        self, chances: np.ndarray, start: int, end: int, state: np.uint64
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ends and edges of one section's path: draw at every position, then follow them."""
        reachable = np.flatnonzero(np.diff(self.firsts[start + 1 : end + 2])) + 1
        edges = np.zeros(end - start + 1, np.int64)
        edges[reachable] = self._draw(chances, start + reachable, state)
        on_path = np.zeros(len(edges), bool)
        marks = on_path.data
        lengths = self.lengths[edges].data
        at = len(edges) - 1
        while at:
            marks[at] = True
            at -= lengths[at]
        return start + np.flatnonzero(on_path), edges[on_path]


def advance_rng_states(states: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The states of random generators so many steps later."""
    return states + steps.view(np.uint64) * _RNG_INCREMENT


def _find_fallback_bytes(
    data: np.ndarray,
    offsets: np.ndarray,
    by_length: list[tuple[int, tuple[np.ndarray, np.ndarray]]],
) -> np.ndarray:
    """The positions of the bytes of every character that is not a piece by itself."""
    is_start = np.append(data & 0xC0 != 0x80, True)
    is_start[offsets] = True
    characters = offsets_to_segment_ids(np.flatnonzero(is_start))
    has_piece = np.zeros(len(data), bool)
    for length, (starts, _) in by_length[:4]:
        alone = is_start[starts + length] & (
            characters[starts] == characters[starts + length - 1]
        )
        has_piece[characters[starts[alone]]] = True
    return np.flatnonzero(~has_piece[characters])
