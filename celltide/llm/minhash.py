"""Shingling and tensored MinHash keys for locality-sensitive hashing (LSH)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

from celltide.errors import ConfigError
from celltide.llm.frames import require_positive

# The golden ratio as a 64-bit fraction: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TensoredMinHash:
    """Similarity threshold and LSH candidate generation for near-duplicate detection.

    Each shingle set gets `half_keys` half keys of `minhashes_per_half` minhashes, and each pair of half keys forms the
    key of one LSH table. The defaults produce 276 tables with six-minhash keys from 72 minhashes, where independent
    bands would need 1,656. Their false negative rate is 1 in 28,000 at exactly 75% similarity and 1 in a million at 80%.
    """

    min_percent: int = 75
    shingle_words: int = 5
    half_keys: int = 24
    minhashes_per_half: int = 3
    seed: int = 0

    def __post_init__(self):
        require_positive(
            shingle_words=self.shingle_words, minhashes_per_half=self.minhashes_per_half
        )
        if self.half_keys < 2 or not 0 < self.min_percent <= 100:
            raise ConfigError(
                "A table needs two half keys, and min_percent must be from 1 to 100"
            )

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity do not collide in any LSH table."""
        p_match = similarity**self.minhashes_per_half
        return (1 - p_match) ** (self.half_keys - 1) * (
            1 - p_match + self.half_keys * p_match
        )

    def similar(self, intersection_size, size, other_size):
        """Check whether two sets meet the Jaccard similarity threshold. Accepts numbers, arrays or columns."""
        return 100 * intersection_size >= self.min_percent * (
            size + other_size - intersection_size
        )

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a UTF-8 text's shingles of `shingle_words` words.

        Only ASCII letters are lowercased. A text with fewer words yields one shingle, and one with no words yields none.
        """
        words = (text or b"").lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return word_hashes.view(np.int64)
        width = min(self.shingle_words, len(words))
        shingle_hashes = _combine_hashes(
            [word_hashes[i : len(words) - width + 1 + i] for i in range(width)]
        )
        shingle_hashes.sort()
        return shingle_hashes[
            np.concatenate([[True], shingle_hashes[1:] != shingle_hashes[:-1]])
        ]

    def halves(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the half keys of a non-empty shingle set.

        Each key's position is included in its hash, so equal values imply a match at the same position.
        """
        high_bits = (shingles >> 32).astype(np.uint32)
        multipliers, offsets = self._permutations
        chunks = (
            high_bits[start : start + 2048] for start in range(0, len(high_bits), 2048)
        )
        minhashes = np.min(
            [(multipliers * chunk + offsets).min(axis=1) for chunk in chunks], axis=0
        )
        positions = np.arange(1, self.half_keys + 1, dtype=np.uint64)
        return _combine_hashes(
            [positions, *minhashes.reshape(self.minhashes_per_half, self.half_keys)]
        )

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        shape = (2, self.half_keys * self.minhashes_per_half, 1)
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            2**32, size=shape, dtype=np.uint32
        )
        return multipliers | 1, offsets


def _combine_hashes(arrays: list[np.ndarray]) -> np.ndarray:
    """Combine arrays element-wise into one array of hashes. The result depends on the order of the arrays."""
    combined = np.zeros(len(arrays[0]), np.uint64)
    for values in arrays:
        combined += values
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> 29
    return combined.view(np.int64)
