"""Finite-state machines compiled from a SentencePiece model. Each is vectorized over a batch of inputs."""

from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from tarnworks.llm.arrays import RaggedArray, lengths_to_offsets

_POINT_BITS = 21
_PAIR_TABLE_BITS = 22
_MEMO_BITS = 20


class Trie:
    """A deterministic transducer that maps each string in a vocabulary to its label."""

    def __init__(self, labels: Mapping[str, int]):
        arcs: dict[int, int] = {}
        final_labels = {}
        for text, label in labels.items():
            state = 0
            for character in text:
                state = arcs.setdefault(
                    state << _POINT_BITS | ord(character), len(arcs) + 1
                )
            final_labels[state] = label
        self._arcs = pd.Index(np.fromiter(arcs, np.int64))
        self._labels = np.full(len(arcs) + 1, -1, np.int32)
        self._labels[list(final_labels)] = list(final_labels.values())

    def matches(
        self, texts: RaggedArray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find all vocabulary matches in the texts, yielding ``(length, starts, labels)`` for each length from 1."""
        starts = np.arange(len(texts.values), dtype=np.int32)
        remaining = (
            np.repeat(texts.offsets[1:].astype(np.int32), texts.lengths) - starts
        )
        states = np.zeros(len(starts), np.int64)
        length = 0
        while len(starts):
            states = (
                self._arcs.get_indexer(
                    states << _POINT_BITS | texts.values[starts + length]
                )
                + 1
            )
            length += 1
            labels = self._labels[states]
            accepted = np.flatnonzero(labels >= 0)
            yield length, starts[accepted], labels[accepted]
            active = np.flatnonzero((states > 0) & (remaining > length))
            starts = starts[active]
            states = states[active]
            remaining = remaining[active]


class MergeFilter:
    """An acceptor of exactly the piece sequences that byte-pair encoding can produce. Its state is the last piece.

    A sequence is a valid encoding if and only if every adjacent pair, concatenated, encodes back to the same pair
    (Berglund and van der Merwe, 2023). There are too many arcs to precompute, so they are computed lazily.
    """

    def __init__(self, labels: Mapping[str, int], ranks: np.ndarray):
        self._size = len(ranks)
        self._steps = max(map(len, labels))
        # For each piece and each step of its own encoding: its first and last part, and the next merge's rank.
        self._first = np.repeat(np.arange(self._size, dtype=np.int32), self._steps)
        self._last = self._first.copy()
        self._next_rank = np.full(len(self._first), np.inf, np.float32)
        self.reachable = np.ones(self._size, bool)
        piece_ranks = {text: float(ranks[label]) for text, label in labels.items()}
        pair_ranks = {}
        for text, label in labels.items():
            self._record_merges(text, labels, piece_ranks)
            for left, right in (
                (text[:split], text[split:]) for split in range(1, len(text))
            ):
                if left in labels and right in labels:
                    pair_ranks[labels[left] * self._size + labels[right]] = ranks[label]
        self._joins = pd.Index(np.fromiter(pair_ranks, np.int64))
        self._join_ranks = np.array([*pair_ranks.values(), np.inf], np.float32)

    def _record_merges(
        self, text: str, labels: Mapping[str, int], piece_ranks: Mapping[str, float]
    ) -> None:
        parts = list(text)
        start = labels[text] * self._steps
        for step in range(start, start + len(text)):
            self._first[step], self._last[step] = labels[parts[0]], labels[parts[-1]]
            merges = [
                (piece_ranks[a + b], pos)
                for pos, (a, b) in enumerate(pairwise(parts))
                if a + b in piece_ranks
            ]
            if not merges:
                break
            self._next_rank[step], pos = min(merges)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        self.reachable[labels[text]] = len(parts) == 1

    @cached_property
    def _memo(self) -> np.ndarray:
        return np.full(1 << _MEMO_BITS, -1, np.int64)

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each right piece may follow its left piece."""
        pairs = left.astype(np.int64) * self._size + right
        slots = pairs * 0x1E3779B97F4A7C15 >> (64 - _MEMO_BITS)
        cached = self._memo[slots]
        miss = np.flatnonzero(cached >> 1 != pairs)
        if len(miss):
            cached[miss] = self._memo[slots[miss]] = pairs[
                miss
            ] << 1 | self._stay_apart(left[miss], right[miss])
        return (cached & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by rank, leftmost first, and return True where no merge crosses the boundary."""
        unmerged = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        left = left * self._steps
        right = right * self._steps
        while len(pairs):
            boundary = (
                self._last[left].astype(np.int64) * self._size + self._first[right]
            )
            boundary_rank = self._join_ranks[self._joins.get_indexer(boundary)]
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            unmerged[pairs[merged]] = False
            active = ~merged & (np.minimum(left_rank, right_rank) < np.inf)
            left_first = left_rank <= right_rank
            pairs = pairs[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return unmerged


class Lexicon:
    """A weighted transducer from characters to pieces: the Kleene closure of a trie, plus a fallback arc.

    ``weights`` has one entry per label and a final entry for the fallback, which consumes any single character
    that has no label. If ``merge_filter`` is given, the lexicon is composed with it.
    """

    def __init__(
        self,
        labels: Mapping[str, int],
        weights: np.ndarray,
        merge_filter: MergeFilter | None = None,
    ):
        self._trie = Trie(labels)
        self._weights = weights
        self._merges = merge_filter
        self._fallback = len(weights) - 1
        self._lengths = np.ones(len(weights), np.int32)
        self._lengths[list(labels.values())] = list(map(len, labels))
        bigrams = np.array(
            [(ord(a), ord(b)) for text in labels for a, b in pairwise(text)], np.uint32
        ).reshape(-1, 2)
        self._inner_pairs = np.zeros(1 << _PAIR_TABLE_BITS, bool)
        self._inner_pairs[_pair_slots(bigrams[:, 0], bigrams[:, 1])] = True

    def cut(self, texts: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Split texts at character bigrams that occur in no piece, since every path has a boundary there.

        Returns each text as a row of segment ids, and the distinct segments, which need only one search each.
        """
        code_points = texts.values
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._inner_pairs[
            _pair_slots(code_points[:-1], code_points[1:])
        ]
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary)
        segments = RaggedArray(code_points, starts).to_binary().dictionary_encode()
        segment_ids = RaggedArray(
            segments.indices.to_numpy(), np.searchsorted(starts, texts.offsets)
        )
        return segment_ids, RaggedArray.from_binary(segments.dictionary, np.uint32)

    def shortest_paths(self, texts: RaggedArray) -> np.ndarray:
        """Return, for each character, the label of the arc ending there on its text's minimum-weight path, or -1.

        This is the forward pass in the tropical semiring (Viterbi). Ties go to the path with the longer last arc.
        """
        depths = RaggedArray.ranges(0, texts.lengths).values.astype(
            np.min_scalar_type(texts.lengths.max(initial=0))
        )
        # State i is the position after character i; the extra last state is the start state of every text.
        distance = np.append(np.full(len(depths), np.inf), 0)
        best_labels = np.full(len(distance), self._fallback, np.int32)
        for sources, targets, labels in self._arcs_by_depth(texts, depths):
            costs = distance[sources] + self._weights[labels]
            if self._merges:
                costs = np.where(
                    self._merges.allows(best_labels[sources], labels), costs, np.inf
                )
            np.minimum.at(distance, targets, costs)
            best_arcs = np.flatnonzero(costs == distance[targets])
            best_labels[targets[best_arcs]] = labels[best_arcs]

        path = np.full(len(depths), -1, np.int32)
        states = texts.offsets[1:][texts.lengths > 0] - 1
        while len(states):
            path[states] = best_labels[states]
            lengths = self._lengths[best_labels[states]]
            states = (states - lengths)[depths[states] >= lengths]
        return path

    def _arcs_by_depth(
        self, texts: RaggedArray, depths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the lattice arcs as ``(sources, targets, labels)``, grouped by end position within their text."""
        ends = [np.arange(len(depths), dtype=np.int32)]
        labels = [np.full(len(depths), self._fallback, np.int32)]
        for length, starts, matched_labels in self._trie.matches(texts):
            if length == 1:
                labels[0][starts] = matched_labels
            else:
                ends.append(starts + (length - 1))
                labels.append(matched_labels)
        ends = np.concatenate(ends)
        labels = np.concatenate(labels)
        order = np.argsort(depths[ends], kind="stable")
        for depth, (start, end) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(depths[ends])))
        ):
            targets = ends[order[start:end]].astype(np.int64)
            arc_labels = labels[order[start:end]]
            lengths = self._lengths[arc_labels]
            yield np.where(lengths > depth, -1, targets - lengths), targets, arc_labels


def _pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * np.uint32(0x9E3779B1) + second) & np.uint32(
        (1 << _PAIR_TABLE_BITS) - 1
    )
