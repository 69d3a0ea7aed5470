"""Approximate passage matching within a task, using a q-gram filter followed by banded alignment.

An edit changes at most q of a passage's m - q + 1 character q-grams, and shifts the rest by at most one
diagonal. A match with k edits therefore has at least m - q + 1 - kq shared q-grams within k + 1 adjacent
diagonals, and only bands of diagonals that reach this count need aligning. The filter has no false negatives.
See Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding All Epsilon-Matches" (2006).
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from malthouse.llm.corpus import slice_by_size

_SPACE, _BORDER = ord(" "), 0
_ODD = np.uint32(0x9E3779B1)
# Chunk sizes within a task, for characters, q-gram hits and alignments.
_CHARACTERS = 1 << 16
_HITS = 1 << 19
_ALIGNMENTS = 1 << 12


@dataclass(frozen=True)
class MatchOptions:
    """Criteria for matching an item. Lengths are in characters of normalized text.

    Items are split into windows of ``passage`` characters that start every ``stride``, so partial matches are
    found too. Shorter items are matched whole, except those below ``shortest``, which are skipped because they
    could match by chance. Up to ``error_rate`` of a passage's characters may be substituted, inserted or deleted.
    """

    error_rate: float = 0.08
    passage: int = 100
    stride: int = 25
    shortest: int = 20
    q: int = 10

    def __post_init__(self):
        if not (
            0 < self.stride <= self.passage
            and 0 < self.q <= self.shortest <= self.passage
        ):
            raise ValueError(
                "Passages must cover an item, and the shortest item must have a q-gram."
            )

    def edits(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed by ``error_rate``, capped so at least one q-gram stays intact."""
        return np.minimum(
            np.floor(np.multiply(length, self.error_rate) + 1e-9), length // self.q - 1
        ).astype(int)

    def least_shared(self, length: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams that a passage shares with any match."""
        return length - self.q + 1 - self.edits(length) * self.q


class PassageMatch(NamedTuple):
    """A passage from the item at index ``item``, found at code points [``start``, ``end``) of text index ``text``."""

    text: int
    item: int
    start: int
    end: int
    edits: int


def build_normalization_table() -> np.ndarray:
    """Build a code point lookup table that lowercases alphanumerics and maps everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [
            ord(character.lower()[0]) if character.isalnum() else _SPACE
            for character in characters
        ],
        "u4",
    )


class NormalizedTexts:
    """Texts concatenated into one array of normalized code points (``codes``), with spaces collapsed and trimmed."""

    def __init__(self, texts: Sequence[str], normalization_table: np.ndarray):
        codes = normalization_table[
            np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
        ]
        self._raw_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self._kept = codes != _SPACE
        self._kept[1:] |= codes[:-1] != _SPACE
        codes[self._raw_starts - 1] = _BORDER
        self._kept[self._raw_starts - 1] = True
        self.codes = codes[self._kept]
        boundaries = np.flatnonzero(self.codes == _BORDER)
        self.starts, self.ends = boundaries[:-1] + 1, boundaries[1:] - (
            self.codes[boundaries[1:] - 1] == _SPACE
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position in ``codes``."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def unfolded(self, text_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions in ``codes`` back to offsets in the original texts."""
        return np.flatnonzero(self._kept)[positions] - self._raw_starts[text_indices]


class PassageIndex:
    """Inverted index of item q-grams, keyed by hash. Collisions can only add false positives to the filter."""

    def __init__(self, items: Sequence[str], options: MatchOptions):
        self.budget = options
        self.fold = build_normalization_table()
        self.items = NormalizedTexts(items, self.fold)
        self.lengths = self.items.ends - self.items.starts
        # Bands are two steps wide and start at every step, so any k + 1 adjacent diagonals fit in one band.
        self.step = int(options.edits(options.passage)) + 1

        eligible_items = np.flatnonzero(self.lengths >= options.shortest)
        eligible_idx, offset = _expand_counts(
            self.lengths[eligible_items] - options.q + 1
        )
        hashes = _hash_qgrams(self.items.codes, options.q)[
            self.items.starts[eligible_items[eligible_idx]] + offset
        ]
        order = np.argsort(hashes)
        self.gram_item = eligible_items[eligible_idx][order].astype(np.int32)
        self.gram_offset = offset[order].astype(np.int32)
        self.hashes, self.firsts, self.counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        # Most q-grams in a text match no item, so a hash prefix table rejects them without a binary search.
        self.spare_bits = max(8, 27 - len(self.hashes).bit_length())
        self.maybe_held = np.zeros(1 << (32 - self.spare_bits), bool)
        self.maybe_held[self.hashes >> self.spare_bits] = True

    def search(self, texts: Sequence[str]) -> Iterator[PassageMatch]:
        """Yield the passage matches in ``texts``. A match that falls in two bands is yielded twice."""
        normalized = NormalizedTexts(texts, self.fold)
        positions, gram_ids = self._shared_grams(normalized)
        overlap = self.budget.passage + self.step
        for chunk in slice_by_size(self.counts[gram_ids], _HITS):
            chunk = slice(
                chunk.start,
                np.searchsorted(positions, positions[chunk.stop - 1] + overlap),
            )
            regions = self._regions(normalized, positions[chunk], gram_ids[chunk])
            for start in range(0, len(regions), _ALIGNMENTS):
                yield from self._aligned(
                    normalized, *regions[start : start + _ALIGNMENTS].T
                )

    def _shared_grams(
        self, normalized: NormalizedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of indexed q-grams in the texts, and their indices in ``hashes``."""
        positions, gram_ids = [], []
        for start in range(1, len(normalized.codes) + 1, _CHARACTERS):
            hashes = _hash_qgrams(
                normalized.codes[start : start + _CHARACTERS + self.budget.q - 1],
                self.budget.q,
            )
            candidates = np.flatnonzero(self.maybe_held.take(hashes >> self.spare_bits))
            hash_indices = np.searchsorted(self.hashes, hashes[candidates]) % max(
                len(self.hashes), 1
            )
            is_indexed = self.hashes[hash_indices] == hashes[candidates]
            positions.append(start + candidates[is_indexed])
            gram_ids.append(hash_indices[is_indexed])
        return np.concatenate(positions), np.concatenate(gram_ids)

    def _regions(
        self, normalized: NormalizedTexts, positions: np.ndarray, gram_ids: np.ndarray
    ) -> np.ndarray:
        """Return candidate (text, item, band, passage offset) rows with enough shared q-grams to need alignment."""
        hit_idx, posting_offset = _expand_counts(self.counts[gram_ids])
        posting_idx = self.firsts[gram_ids][hit_idx] + posting_offset
        position, item, offset = (
            positions[hit_idx],
            self.gram_item[posting_idx],
            self.gram_offset[posting_idx],
        )
        diagonal_bin = (position - offset) // self.step

        # Prefilter on per-item counts so that few q-grams remain to be counted per passage.
        length = np.minimum(self.lengths, self.budget.passage)
        min_shared = self.budget.least_shared(length)
        keep = (
            _count_band_hits((item.astype(np.int64) << 40) + diagonal_bin)
            >= min_shared[item]
        )
        position, item, offset, diagonal_bin = (
            position[keep],
            item[keep],
            offset[keep],
            diagonal_bin[keep],
        )

        stride = self.budget.stride
        last_start = (self.lengths - length)[item]
        first_passage = np.maximum(
            -((length[item] - self.budget.q - offset) // stride), 0
        )
        last_passage = np.where(
            offset >= last_start, -(-last_start // stride), offset // stride
        )
        hit_idx, passage_delta = _expand_counts(last_passage - first_passage + 1)
        start = np.minimum(
            (first_passage[hit_idx] + passage_delta) * stride, last_start[hit_idx]
        )
        text = normalized.text_at(position)
        region_hits = np.concatenate(
            [
                np.column_stack(
                    [text[hit_idx], item[hit_idx], diagonal_bin[hit_idx] - shift, start]
                )
                for shift in (0, 1)
            ]
        )
        regions, n_shared = _unique_rows_with_counts(region_hits)
        return regions[n_shared >= min_shared[regions[:, 1]]]

    def _aligned(
        self,
        normalized: NormalizedTexts,
        text: np.ndarray,
        item: np.ndarray,
        band: np.ndarray,
        offset: np.ndarray,
    ) -> Iterator[PassageMatch]:
        """Run banded alignment on all passages at once. An alignment may start and end on any diagonal of its band."""
        length = np.minimum(self.lengths[item], self.budget.passage)
        diagonals = np.arange(2 * self.step)
        origin = (band * self.step + offset)[:, None] + diagonals
        lower_bound = normalized.starts[text, None] - 1
        upper_bound = normalized.ends[text, None]
        costs = np.zeros(origin.shape, int)
        for row in range(length.max()):
            expected_codes = self.items.codes[
                self.items.starts[item] + offset + np.minimum(row, length - 1)
            ]
            in_bounds = (origin + row > lower_bound) & (origin + row < upper_bound)
            next_costs = costs + ~(
                in_bounds
                & (
                    normalized.codes.take(origin + row, mode="clip")
                    == expected_codes[:, None]
                )
            )
            np.minimum(next_costs[:, :-1], costs[:, 1:] + 1, out=next_costs[:, :-1])
            next_costs = (
                np.minimum.accumulate(next_costs - diagonals, axis=1) + diagonals
            )
            costs = np.where((row < length)[:, None], next_costs, costs)

        edits = costs.min(axis=1)
        best_start = origin[:, 0] + costs.argmin(axis=1)
        spans = np.clip(
            [best_start, best_start + length - 1],
            normalized.starts[text],
            normalized.ends[text] - 1,
        )
        if (is_match := edits <= self.budget.edits(length)).any():
            start, last = normalized.unfolded(text[is_match], spans[:, is_match])
            matches = np.column_stack(
                [text[is_match], item[is_match], start, last + 1, edits[is_match]]
            )
            yield from map(PassageMatch._make, matches.tolist())


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= _ODD
    return hashes


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the 0-based offset of each repetition."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - (np.cumsum(counts) - counts)[index]


def _count_band_hits(bins: np.ndarray) -> np.ndarray:
    """For each hit, return the hit count of its diagonal bin plus the larger count of the two adjacent bins."""
    distinct_bins, bin_indices, counts = np.unique(
        bins, return_inverse=True, return_counts=True
    )
    is_adjacent = np.diff(distinct_bins) == 1
    adjacent_counts = np.zeros_like(counts)
    adjacent_counts[1:] = counts[:-1] * is_adjacent
    np.maximum(adjacent_counts[:-1], counts[1:] * is_adjacent, out=adjacent_counts[:-1])
    return (counts + adjacent_counts)[bin_indices]


def _unique_rows_with_counts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = rows[np.lexsort(rows.T)]
    group_starts = np.flatnonzero(
        np.diff(rows, axis=0, prepend=rows[:1] - 1).any(axis=1)
    )
    return rows[group_starts], np.diff(group_starts, append=len(rows))
