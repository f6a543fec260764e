"""Suffix automata, which accept every substring of a text, and greedy parsing of other texts against them."""

from collections import Counter
from collections.abc import Sequence

import numpy as np

from tarnworks.llm.arrays import RaggedArray, lengths_to_offsets
from tarnworks.llm.text import translate

# Symbol 0 represents any character missing from a sample. It and the 63 most frequent characters each get a column
# in the dense transition table. Transitions for rarer characters are stored sparsely and found by binary search.
DENSE_SYMBOLS = 64
# A table has at most two states per character, each a row of 32-bit transitions. Sparse transitions add under 10%.
BYTES_PER_CHARACTER = 2 * DENSE_SYMBOLS * 4
# Consecutive windows of this length are parsed in lockstep, so the cost per character does not grow with text length.
WINDOW = 512


def suffix_automaton(symbols: Sequence[int]) -> list[dict[int, int]]:
    """Build a suffix automaton (Blumer et al., 1985) and return each state's transitions. The initial state is 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, depths, last = [-1], [0], 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if depths[target] > depths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            depths.append(depths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def _build_transition_tables(symbols: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense transition table for frequent symbols and sparse (state, symbol, target) rows for the rest.

    The table begins with one restart state per symbol, used as the target of missing transitions. A restart state
    marks the start of a new phrase and behaves like the state reached from the initial state on that symbol.
    """
    transitions, n_symbols = suffix_automaton(symbols), max(symbols) + 1
    transitions = [
        {},
        *(transitions[transitions[0][symbol]] for symbol in range(1, n_symbols)),
        *transitions,
    ]
    table = np.tile(
        np.arange(min(n_symbols, DENSE_SYMBOLS), dtype=np.int32), (len(transitions), 1)
    )
    edges = np.array(
        [
            (state, *edge)
            for state, targets in enumerate(transitions)
            for edge in sorted(targets.items())
        ]
    )
    edges[:, 2] += n_symbols
    is_dense = edges[:, 1] < DENSE_SYMBOLS
    table[edges[is_dense, 0], edges[is_dense, 1]] = edges[is_dense, 2]
    return table, edges[~is_dense]


class CrossParser:
    """Greedily splits texts into the longest phrases found in a sample, for several non-empty samples at once."""

    def __init__(self, samples: Sequence[str]):
        self._numbers = {
            character: char_id
            for char_id, character in enumerate(sorted(set("".join(samples))), 1)
        }
        self._symbols = np.zeros((len(self._numbers) + 1, len(samples)), np.int64)
        automata = []
        for sample_id, sample in enumerate(samples):
            symbol_map = {
                character: rank
                for rank, (character, _) in enumerate(Counter(sample).most_common(), 1)
            }
            self._symbols[
                [self._numbers[character] for character in symbol_map], sample_id
            ] = list(symbol_map.values())
            automata.append(
                _build_transition_tables(
                    [symbol_map[character] for character in sample]
                )
            )
        dense, sparse = zip(*automata, strict=True)
        # The dense tables are flattened into one array, and each state is identified by the offset of its row.
        self._bases = lengths_to_offsets([table.size for table in dense])[:-1].astype(
            np.int32
        )
        self._widths = widths = np.array([table.shape[1] for table in dense], np.int32)
        self._arcs = np.concatenate(
            [dense[n].ravel() * widths[n] + self._bases[n] for n in range(len(dense))]
        )
        self._restarts_end = self._bases + widths * (
            self._symbols.max(axis=0).astype(np.int32) + 1
        )
        edges = np.concatenate(sparse)
        sample_ids = np.repeat(np.arange(len(sparse)), list(map(len, sparse)))
        sources, targets = (
            edges[:, ::2].T * widths[sample_ids] + self._bases[sample_ids]
        )
        self._listed_keys = sources << 32 | edges[:, 1]
        self._listed_targets = targets.astype(np.int32)

    def _follow(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, symbol) pair. Each column corresponds to one sample."""
        next_states = self._arcs.take(states + symbols, mode="clip")
        if len(self._listed_keys) and len(
            rare := np.flatnonzero(symbols >= DENSE_SYMBOLS)
        ):
            sample_ids = rare % len(self._bases)
            symbols = symbols.take(rare)
            keys = states.take(rare).astype(np.int64) << 32 | symbols
            indices = np.searchsorted(self._listed_keys, keys, side="right") - 1
            restarts = self._bases[sample_ids] + symbols * self._widths[sample_ids]
            next_states.put(
                rare,
                np.where(
                    self._listed_keys[indices] == keys,
                    self._listed_targets[indices],
                    restarts,
                ),
            )
        return next_states

    def count_phrases(self, texts: RaggedArray) -> np.ndarray:
        """Count phrases per text (row) and sample (column). A character not in the sample counts as one phrase."""
        char_ids = translate(
            texts.values, lambda character: self._numbers.get(character, 0), np.int32
        )
        windows = RaggedArray.ranges(0, -(-texts.lengths // WINDOW))
        row_ids = windows.owners()
        starts = texts.offsets[row_ids] + windows.values * WINDOW
        lengths = np.minimum(texts.offsets[row_ids + 1] - starts, WINDOW)
        longest_first = np.argsort(-lengths)
        row_ids = row_ids[longest_first]
        starts = starts[longest_first]

        states = np.tile(self._bases, (len(starts), 1))
        restart_ends = np.tile(self._restarts_end, (len(starts), 1))
        phrase_counts = np.zeros(states.shape, np.int16)
        for step, n_active in enumerate(
            len(starts) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            symbols = self._symbols.take(
                char_ids[step:].take(starts[:n_active]), axis=0
            )
            states = self._follow(states[:n_active], symbols)
            phrase_counts[:n_active] += states < restart_ends[:n_active]
        totals = np.zeros((len(texts), len(self._bases)), np.int64)
        np.add.at(totals, row_ids, phrase_counts)
        return totals
