"""Word shingles, MinHash signatures, and LSH parameters derived from a Jaccard similarity threshold."""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest

SIGNATURE_DTYPE = np.dtype("<u2")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_SHIFT = np.uint64(32)
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash settings. Texts are near duplicates if the Jaccard similarity of their shingles is at least `percent`.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is `shingle_words` consecutive words, or all the
    words of a shorter text. LSH banding and the signature check each have a false negative rate below `miss_rate`
    for pairs exactly at the threshold, and a much lower rate for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes: int = 192
    miss_rate: float = 1e-6
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self._band_miss(1) > self.miss_rate
        ):
            raise ValueError(
                "needs at least one word, a percent from 1 to 100, and enough hashes for the miss rate"
            )

    def _band_miss(self, width: int) -> float:
        return (1 - (self.percent / 100) ** width) ** (self.hashes // width)

    def band_width(self) -> int:
        """Return the largest band width that satisfies `miss_rate`, which minimizes false positive candidates."""
        return max(
            width
            for width in range(1, self.hashes + 1)
            if self._band_miss(width) <= self.miss_rate
        )

    def min_agreement(self) -> int:
        """Return how many signature values must match, keeping the false negative rate within `miss_rate`."""
        p, n = self.percent / 100, self.hashes
        binomial_pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            cumulative_prob <= self.miss_rate
            for cumulative_prob in accumulate(binomial_pmf)
        )

    def hash_functions(self) -> np.ndarray:
        """Generate coefficients `a` and `b` for each hash in the universal family `(a * x + b) mod 2**64 div 2**32`."""
        return np.random.default_rng(self.seed).integers(
            1 << 64, size=(2, self.hashes), dtype=np.uint64
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles of `text` as sorted 64-bit hashes."""
        words = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
        width = min(self.shingle_words, len(words))
        hashes = words[: len(words) - width + 1]
        for position in range(1, width):
            hashes = (hashes ^ hashes >> _HASH_SHIFT) * _HASH_MULTIPLIER + words[
                position : position + len(hashes)
            ]
        hashes.sort()
        return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        intersection_size = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )


def signature(shingles: np.ndarray, hash_functions: np.ndarray) -> bytes:
    """Compute the MinHash signature of `shingles`. Each minimum is truncated to 16 bits, enough for comparison."""
    multipliers, increments = hash_functions
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        hashes = (
            shingles[start : start + _SHINGLE_BATCH_SIZE, None] >> _HASH_SHIFT
        ) * multipliers
        hashes += increments
        np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
    return (min_hashes >> _HASH_SHIFT).astype(SIGNATURE_DTYPE).tobytes()
