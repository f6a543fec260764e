"""Word shingling and MinHash signatures."""

import numpy as np
import pyarrow as pa

from tarnworks.llm.arrays import RaggedArray, splitmix64
from tarnworks.llm.text import word_hashes

# Number of 16-bit MinHash values per signature.
SIGNATURE_LENGTH = 128

_PERMUTATIONS = splitmix64(np.arange(SIGNATURE_LENGTH)).astype(np.uint32) | np.uint32(1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's distinct shingles as sorted 64-bit hashes. A text under ``shingle_size`` words yields one."""
    words = word_hashes(texts)
    rolling_hashes = words.values.copy()
    lagged = words
    for _ in range(shingle_size - 1):
        lagged = words.holding(lagged.previous(0) * _HASH_MULTIPLIER)
        rolling_hashes += lagged.values
    n_partial = np.clip(words.lengths - 1, 0, shingle_size - 1)
    ends = RaggedArray.ranges(words.offsets[:-1] + n_partial, words.lengths - n_partial)
    shingles = ends.holding(splitmix64(rolling_hashes[ends.values]))
    for row in range(len(shingles)):
        shingles[row].sort()
    is_distinct = shingles.values != np.roll(shingles.values, 1)
    is_distinct[shingles.firsts] = True
    return shingles.keep(is_distinct)


def minhash_signatures(sets: RaggedArray) -> pa.Array:
    """Compute each set's MinHash signature. The fraction of matching values estimates Jaccard similarity."""
    hashes = sets.values.astype(np.uint32)
    permuted = np.empty(len(sets.values), np.uint32)
    signatures = np.empty((len(sets), SIGNATURE_LENGTH), "<u2")
    for i, multiplier in enumerate(_PERMUTATIONS):
        signatures[:, i] = sets.reduce(
            np.minimum, np.multiply(hashes, multiplier, out=permuted)
        )
    return RaggedArray.of(
        signatures.ravel(), np.full(len(sets), SIGNATURE_LENGTH)
    ).to_binary()


def minhash_tokens_64(sets: RaggedArray, n_hashes: int) -> pa.Array:
    """Compute additional 64-bit MinHash values, wide enough to avoid collisions among billions of unrelated sets."""
    minhashes = np.empty((len(sets), n_hashes), "<u8")
    permuted = np.empty_like(sets.values)
    for i, multiplier in enumerate(
        splitmix64(np.arange(n_hashes) + SIGNATURE_LENGTH) | np.uint64(1)
    ):
        minhashes[:, i] = sets.reduce(
            np.minimum, np.multiply(sets.values, multiplier, out=permuted)
        )
    return RaggedArray.of(minhashes.ravel(), np.full(len(sets), n_hashes)).to_binary()


def set_digests(sets: RaggedArray) -> pa.Array:
    """Compute a 128-bit digest of each set."""
    halves = np.stack(
        [sets.sums(sets.values), sets.sums(splitmix64(sets.values))], axis=1
    )
    return RaggedArray.of(halves.ravel(), np.full(len(sets), 2)).to_binary()
