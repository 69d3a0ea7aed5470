"""Subword lattice that sums over all segmentations of each word in log space."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

# The SentencePiece symbol for a word's leading space.
_WORD_BOUNDARY_MARKER = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """A trie of UTF-8 subword pieces. ``steps[i]`` encodes the edge into node ``i + 1`` as ``parent * 256 + byte``.

    ``piece_at`` holds each node's piece id or -1, and ``scores`` holds each piece's natural log probability.
    """

    steps: np.ndarray
    piece_at: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, scores: Mapping[bytes, float]) -> "Vocabulary":
        """Build a vocabulary from log weights. Missing bytes get the lowest score, so any word can be segmented."""
        min_score = min(scores.values(), default=0.0)
        word_pieces = {
            piece: score
            for piece, score in scores.items()
            if piece and b" " not in piece[1:]
        }
        pieces = {bytes([byte]): min_score for byte in range(256)} | word_pieces

        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        node_ids = {
            prefix: i
            for i, prefix in enumerate(
                sorted(prefixes, key=lambda key: (len(key), key))
            )
        }
        piece_at = np.full(len(node_ids), -1, np.int32)
        piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))
        transitions = np.array(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in node_ids if prefix]
        )
        log_weights = np.array(list(pieces.values()))
        return cls(
            transitions, piece_at, log_weights - np.logaddexp.reduce(log_weights)
        )

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load the pieces and scores of a SentencePiece model.

        Unigram scores are log probabilities. BPE scores are only integer ranks, so they are converted to
        probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(i)
            .replace(_WORD_BOUNDARY_MARKER, " ")
            .encode(): model.get_score(i)
            for i in regular_ids
        }
        if all(score.is_integer() for score in scores.values()):
            ranked_pieces = sorted(scores, key=scores.get, reverse=True)
            scores = dict(zip(ranked_pieces, -np.log1p(np.arange(len(ranked_pieces)))))
        return cls.of(scores)


class Lattice:
    """A lattice with one arc per occurrence of a piece in ``words``. Each word is prefixed with a space."""

    def __init__(self, vocabulary: Vocabulary, words: Sequence[bytes]):
        data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        starts, ends, self.pieces = _build_arcs(vocabulary, data)
        self.scores = vocabulary.scores[self.pieces]
        self.n_pieces = len(vocabulary.scores)

        # Offset positions by the word index so that adjacent words do not share a boundary node.
        spaces = np.flatnonzero(data == ord(" "))
        self.word = np.cumsum(data == ord(" "))[starts] - 1
        self.starts, self.ends = starts + self.word, ends + self.word
        self.word_starts = spaces[:-1] + np.arange(len(words))
        self.word_ends = spaces[1:] + np.arange(len(words))

    def log_probabilities(self) -> np.ndarray:
        """Return each word's natural log probability, marginalized over all its segmentations."""
        return self._forward()[self.word_ends]

    def expected_counts(self, frequencies: np.ndarray) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm, weighted by word frequency."""
        forward = self._forward()
        backward = self._sweep(self.word_ends, self.ends, self.starts)
        posteriors = np.exp(
            forward[self.starts]
            + self.scores
            + backward[self.ends]
            - forward[self.word_ends][self.word]
        )
        return np.bincount(
            self.pieces, posteriors * frequencies[self.word], self.n_pieces
        )

    def _forward(self) -> np.ndarray:
        return self._sweep(self.word_starts, self.starts, self.ends)

    def _sweep(
        self, origins: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Sum path weights in log space from each word's origin to each position, vectorized across words."""
        log_weights = np.full(self.word_ends[-1] + 1, -np.inf)
        log_weights[origins] = 0.0
        depth = np.abs(sources - origins[self.word])
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        sources = sources[order]
        targets = targets[order]
        scores = self.scores[order]
        for start, stop in pairwise([0, *np.cumsum(np.bincount(depth)).tolist()]):
            nodes = targets[start:stop]
            log_weights[nodes] = np.logaddexp(
                log_weights[nodes],
                log_weights[sources[start:stop]] + scores[start:stop],
            )
        return log_weights


def _build_arcs(vocabulary: Vocabulary, data: np.ndarray) -> list[np.ndarray]:
    """Return the start, end and piece id of every arc by traversing the trie from all byte offsets at once."""
    starts = np.arange(len(data) - 1)
    nodes, length, arcs = np.zeros_like(starts), 0, []
    while len(starts):
        transitions = nodes * 256 + data[starts + length]
        indices = np.searchsorted(vocabulary.steps, transitions) % len(vocabulary.steps)
        has_transition = vocabulary.steps[indices] == transitions
        starts = starts[has_transition]
        nodes = indices[has_transition] + 1
        length = length + 1
        pieces = vocabulary.piece_at[nodes]
        is_terminal = pieces >= 0
        arcs.append(
            (starts[is_terminal], starts[is_terminal] + length, pieces[is_terminal])
        )
    return [np.concatenate(arrays) for arrays in zip(*arcs)]
