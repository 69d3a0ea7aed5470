"""Compare two blocks of texts within a task using LSH banding, Bayesian pruning and exact verification.

The pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search" (2012).
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

# Tuples of (text index, indices of the texts paired with it).
Pairs = Iterator[tuple[int, np.ndarray]]

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and recall settings for near-duplicate detection.

    A pair is a candidate if all its MinHash values match in at least one of ``bands`` bands. The values are then
    compared ``step`` at a time, until the probability of reaching ``threshold`` drops below ``tolerance`` or all
    have been compared. With the defaults, fewer than 2 in 100,000 pairs exactly at the threshold are missed.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    step: int = 32
    tolerance: float = 1e-6

    @property
    def values(self) -> int:
        """The number of MinHash values in a signature. Each is stored as two bytes."""
        return self.bands * self.band_rows

    def least_agreements(self) -> dict[int, int]:
        """Map the number of values compared after each step to the minimum matches needed to avoid pruning."""
        compared_counts = [*range(self.step, self.values, self.step), self.values]
        return {
            count: sum(
                posterior < self.tolerance for posterior in self.posteriors(count)
            )
            for count in compared_counts
        }

    def posteriors(self, n_compared: int) -> list[float]:
        """Return the probability of reaching the threshold given 0, 1, ... matches, under a uniform prior.

        The posterior is a beta distribution with integer parameters, so its tail is a binomial sum.
        """
        trials, p = n_compared + 1, self.threshold
        return list(
            accumulate(
                math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
                for k in range(trials)
            )
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit hashes of a text's word n-grams. A text with fewer than n words is one shingle."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = max(1, min(self.shingle_words, len(word_hashes)))
        shingle_hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            shingle_hashes = (
                shingle_hashes * _HASH_MULTIPLIER
                + word_hashes[offset : offset + len(shingle_hashes)]
            )
        return np.unique_counts(shingle_hashes).values

    def signatures(self, texts: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
        """Yield the shingle count and MinHash signature of each text."""
        multipliers = np.array(
            [xxh3_64_intdigest(b"", seed) >> 32 | 1 for seed in range(self.values)],
            np.uint32,
        )
        for text in texts:
            shingle_hashes = (self.shingles(text) >> np.uint64(32)).astype(np.uint32)
            min_hashes = np.full(self.values, np.iinfo(np.uint32).max, np.uint32)
            for start in range(0, len(shingle_hashes), _SHINGLE_BATCH_SIZE):
                permuted = (
                    multipliers[:, None]
                    * shingle_hashes[start : start + _SHINGLE_BATCH_SIZE]
                )
                np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            yield len(shingle_hashes), min_hashes.astype("<u2").tobytes()

    def survivors(
        self,
        signatures: Sequence[bytes],
        sides: np.ndarray,
        pruning_steps: Mapping[int, int],
    ) -> Pairs:
        """Yield each text index with the LSH candidates that pass all ``pruning_steps`` from ``least_agreements``.

        Texts on side -1 are paired with those on side 1. Texts on side 0 are paired among themselves.
        """
        min_hashes = np.frombuffer(b"".join(signatures), "<u2").reshape(-1, self.values)
        band_keys = min_hashes.reshape(
            -1, self.bands, self.band_rows
        ) @ _HASH_MULTIPLIER ** np.arange(self.band_rows, dtype=np.uint64)
        right_indices = np.flatnonzero(sides >= 0)
        for text_idx in np.flatnonzero(sides <= 0):
            candidates = (
                right_indices
                if sides[text_idx]
                else right_indices[right_indices > text_idx]
            )
            candidates = candidates[
                (band_keys[candidates] == band_keys[text_idx]).any(axis=1)
            ]
            n_matches = np.zeros(len(candidates), int)
            start = 0
            for end, min_matches in pruning_steps.items():
                if not len(candidates):
                    break
                n_matches += (
                    min_hashes[candidates, start:end] == min_hashes[text_idx, start:end]
                ).sum(axis=1)
                candidates = candidates[n_matches >= min_matches]
                n_matches = n_matches[n_matches >= min_matches]
                start = end
            if len(candidates):
                yield text_idx, candidates

    def links(self, texts: Sequence[bytes], pairs: Pairs) -> Pairs:
        """Keep the ``pairs`` whose exact Jaccard similarity reaches the threshold."""
        shingle_sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        distinct_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
        in_text = np.zeros(len(distinct_shingles), np.int32)
        for text_idx, candidates in pairs:
            in_text[shingle_sets[text_idx]] = 1
            is_shared = in_text[
                np.concatenate([shingle_sets[candidate] for candidate in candidates])
            ]
            in_text[shingle_sets[text_idx]] = 0
            n_shared = np.add.reduceat(
                is_shared, np.cumsum(sizes[candidates]) - sizes[candidates]
            )
            yield text_idx, candidates[
                n_shared / (sizes[text_idx] + sizes[candidates] - n_shared)
                >= self.threshold
            ]
