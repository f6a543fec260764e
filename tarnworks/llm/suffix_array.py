"""Suffix array for finding long token sequences duplicated across pages."""

import numpy as np
import pandas as pd

from tarnworks.llm.arrays import RaggedArray, split_into_runs, splitmix64


def sort_suffixes(tokens: np.ndarray, depth: int) -> RaggedArray:
    """Return the offsets of all suffixes, sorted by their first ``depth`` tokens, with one row per distinct prefix.

    Uses prefix doubling (Manber and Myers, 1993). Offsets within a row are in ascending order.
    """
    ranks, sorted_depth = tokens.astype(np.int64), 1
    while True:
        step = min(sorted_depth, depth - sorted_depth)
        sorted_depth += step
        keys = ranks << 32
        keys[: max(len(keys) - step, 0)] |= ranks[step:] + 1
        order = np.argsort(keys, kind="stable")
        runs = split_into_runs(keys[order])
        if sorted_depth == depth:
            return runs.holding(order)
        ranks[order] = runs.owners()


class SuffixArray:
    """Suffix array over pages of hashed tokens, with suffixes grouped by their leading n-gram.

    The array is sparse (Grabowski and Raniszewski, 2015). From every ``window`` consecutive suffixes it samples the
    minimizer (the one with the smallest n-gram hash), plus any n-gram that starts or ends at one of the ``breaks``.
    Sampling depends only on content, so pages that share ``ngram_size + window - 1`` tokens always share an entry,
    even across different arrays. When ``window <= ngram_size``, entries cover a duplicate span exactly up to a break,
    and otherwise to within ``window - 1`` tokens of its ends. A window of 1 produces the full suffix array.

    ``hashes`` identifies each distinct n-gram, and ``page_counts`` is the number of input pages it was sampled from.
    """

    def __init__(
        self, pages: RaggedArray, ngram_size: int, window: int, breaks: np.ndarray
    ):
        self._length = ngram_size
        self._size = len(pages.values)
        hashes = np.zeros(self._size, np.uint64)
        for offset in range(ngram_size):
            hashes = splitmix64(hashes + np.roll(pages.values, -offset))
        remaining = np.repeat(pages.offsets[1:], pages.lengths) - np.arange(self._size)
        is_sampled = np.zeros(self._size + 1, bool)
        is_sampled[breaks] = is_sampled[breaks[breaks >= ngram_size] - ngram_size] = (
            True
        )
        is_sampled[
            _window_minima(
                hashes, np.flatnonzero(remaining >= ngram_size + window - 1), window
            )
        ] = True

        suffixes = sort_suffixes(pd.factorize(pages.values)[0], ngram_size)
        suffixes = suffixes.keep(
            (is_sampled[:-1] & (remaining >= ngram_size))[suffixes.values]
        )
        self._runs = suffixes.take(np.flatnonzero(suffixes.lengths))
        page_ids = self._runs.holding(pages.owners()[self._runs.values])
        self.hashes = hashes[self._runs.values[self._runs.firsts]]
        self.page_counts = self._runs.sums(page_ids.values != page_ids.previous(-1))

    def pages_sharing(self, page_counts: np.ndarray) -> np.ndarray:
        """Given a page count per n-gram, return the maximum count among the n-grams covering each token."""
        counts_by_start = np.ones(self._size, np.int64)
        counts_by_start[self._runs.values] = np.repeat(page_counts, self._runs.lengths)
        max_counts = counts_by_start.copy()
        for lag in range(1, self._length):
            np.maximum(max_counts[lag:], counts_by_start[:-lag], out=max_counts[lag:])
        return max_counts


def _window_minima(hashes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    min_indices = starts
    for offset in range(1, window):
        min_indices = np.where(
            hashes[starts + offset] < hashes[min_indices], starts + offset, min_indices
        )
    return min_indices
