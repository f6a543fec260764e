"""Boilerplate detection for a shard of a host's pages, using host-wide counts.

A block covered by long token runs that also appear on other pages is boilerplate, and unique runs are content.
Repetition alone causes two kinds of error, which are corrected using markup:

- False negatives: ads and comments are often unique, and a host may have only one page. Blocks are therefore also
  removed if they are marked up as such, listed after the main text, or outside the page's declared article.
- False positives: articles quote each other. A repeated block is kept if it is in the same container as the page's
  lead paragraph, unless it is a notice that appears on most pages.
"""

from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tarnworks.llm.arrays import RaggedArray, splitmix64
from tarnworks.llm.host_totals import ShardCounts
from tarnworks.llm.html_blocks import FURNITURE, IN_ARTICLE, unpack_page
from tarnworks.llm.suffix_array import SuffixArray
from tarnworks.llm.text import word_hashes


@dataclass(frozen=True)
class RepeatSettings:
    """Repeat detection settings: minimum run length in tokens, block coverage threshold and shard size.

    Every repeat of at least ``run_tokens`` tokens is matched in full. A ``window`` above 1 reduces shuffle volume, but
    within a block it can miss repeats of fewer than ``run_tokens + window - 1`` tokens, and ``window - 1`` tokens at
    each end of longer ones; see ``SuffixArray``. Shard size only bounds per-task memory.
    """

    run_tokens: int = 6
    window: int = 1
    covered_share: float = 0.8
    shard_pages: int = 400
    shard_bytes: int = 8 << 20

    def __post_init__(self):
        if not 1 <= self.window <= self.run_tokens:
            raise ValueError(
                "Use a window from 1 to run_tokens, so that runs cover a repeat without gaps."
            )


class BlockFlags(NamedTuple):
    """Per-block masks: repeated, boilerplate, eligible as content based on markup, and associated with the lead block."""

    repeated: np.ndarray
    boilerplate: np.ndarray
    eligible: np.ndarray
    with_lead: np.ndarray


class Shard:
    """Pages from one host. Each row has a packed ``page``, plus ``host_pages`` and ``shards`` counts if the host is split."""

    def __init__(self, rows: pa.Table, settings: RepeatSettings):
        self._covered_share = settings.covered_share
        self._host_pages = rows["host_pages"][0].as_py() or len(rows)
        self._buckets = rows["shards"][0].as_py() or 1
        self._texts, layouts = zip(
            *map(unpack_page, rows["page"].to_pylist()), strict=True
        )
        self.pages = RaggedArray.of(np.concatenate(layouts), list(map(len, layouts)))
        self._blocks = self.pages.values
        self._slot_names, self._slots = np.unique(
            self._blocks["slot"].astype(np.int64), return_inverse=True
        )

        # Append a markup token to each block's word tokens, so that consecutive short blocks form a long run.
        words = word_hashes(
            pa.array([text for page in self._texts for text in page], pa.large_string())
        )
        self._tokens = words.append_to_each(splitmix64(self._blocks["slot"]))
        self._n_words = words.lengths
        page_tokens = RaggedArray(
            self._tokens.values, self._tokens.offsets[self.pages.offsets]
        )
        self._suffixes = SuffixArray(
            page_tokens, settings.run_tokens, settings.window, self._tokens.offsets
        )
        self.runs = ShardCounts(
            self._suffixes.hashes, self._suffixes.page_counts, self._buckets
        )

    def judge(self, run_totals: pa.Table) -> BlockFlags:
        """Classify each block, given the host-wide page count for each of the ``runs``."""
        tokens = self._tokens
        pages = self.pages
        page_indices = self.pages.owners()
        token_doc_freq = self._suffixes.pages_sharing(self.runs.totals(run_totals))
        is_repeated = (
            tokens.sums(token_doc_freq > 1) >= self._covered_share * tokens.lengths
        )
        block_doc_freq = np.where(
            is_repeated,
            tokens.reduce(
                np.minimum,
                np.where(token_doc_freq > 1, token_doc_freq, self._host_pages),
            ),
            1,
        )
        containers = self._blocks["box"]
        markup_roles = self._blocks["declared"]
        is_eligible = (markup_roles != FURNITURE) & (
            markup_roles == pages.reduce(np.maximum, markup_roles)[page_indices]
        )

        # A page's lead block is its longest rare block. Its document frequency shows how often the article was copied.
        weight_order = np.lexsort(
            (-(is_eligible * self._n_words / block_doc_freq**2.0), page_indices)
        )
        lead_indices = weight_order[pages.offsets[page_indices]]
        is_lead_slot_or_title = (
            self._slots == self._slots[lead_indices]
        ) | self._blocks["title"]
        on_most_pages = block_doc_freq > max(self._host_pages / 2, 2)
        is_protected = (
            (containers == containers[lead_indices])
            & (containers != 0)
            & (is_lead_slot_or_title | ~on_most_pages)
        )
        is_boilerplate = (block_doc_freq > block_doc_freq[lead_indices]) & ~is_protected
        is_boilerplate |= (markup_roles != IN_ARTICLE) & self._trailing_entries(
            lead_indices
        )
        return BlockFlags(
            is_repeated,
            is_boilerplate,
            is_eligible,
            is_protected | is_lead_slot_or_title,
        )

    def _trailing_entries(self, lead_indices: np.ndarray) -> np.ndarray:
        """Flag likely comments: blocks in repeated containers that follow the lead container and total fewer words."""
        page_indices = self.pages.owners()
        block_indices = np.arange(len(self._blocks))
        depths = self._blocks["depth"]
        shared_depths = self._blocks["shared_depth"]
        exit_indices = np.where(
            (block_indices > lead_indices) & (shared_depths < depths[lead_indices]),
            block_indices,
            len(block_indices),
        )
        _, group_ids = np.unique(
            page_indices << 32 | self._blocks["box"], return_inverse=True
        )
        container_counts = np.bincount(group_ids, shared_depths < depths)[group_ids]
        word_counts = np.bincount(group_ids, self._n_words)[group_ids]
        return (
            (block_indices >= self.pages.reduce(np.minimum, exit_indices)[page_indices])
            & (container_counts > 1)
            & (word_counts < word_counts[lead_indices])
        )

    def slot_uses(self, flags: BlockFlags) -> ShardCounts:
        """Count the non-boilerplate and boilerplate blocks in each slot, in that order."""
        count_keys = splitmix64(np.add.outer(2 * self._slot_names, [0, 1]).ravel())
        return ShardCounts(
            count_keys,
            np.bincount(2 * self._slots + flags.boilerplate, minlength=len(count_keys)),
            self._buckets,
        )

    def main_texts(self, flags: BlockFlags, slot_totals: pa.Table) -> list[str]:
        """Extract each page's main content. Slots that are mostly boilerplate count as template even if their text varies."""
        non_boilerplate_counts, boilerplate_counts = (
            self.slot_uses(flags).totals(slot_totals).reshape(-1, 2).T
        )
        is_template = (boilerplate_counts > non_boilerplate_counts)[
            self._slots
        ] & ~flags.with_lead
        content_masks = self.pages.holding(
            flags.eligible & ~flags.boilerplate & ~is_template
        )
        return [
            "\n".join(compress(texts, content_masks[page_index]))
            for page_index, texts in enumerate(self._texts)
        ]
