"""Unigram language model over an existing subword vocabulary, marginalized over all segmentations (Kudo, 2018).

A text is modelled as space-prefixed words followed by an end-of-text symbol. Pieces never span words, so the text's
lattice is the concatenation of its word lattices and its probability is their product. Words are processed in batches.
"""

import re
from dataclasses import dataclass, replace
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from stationflow.llm.arrays import lookup_indices, slice_by_bytes

_CHUNK_BYTES = 2**17
_VALID_PIECE_PATTERN = re.compile(rb" ?[^\sA-Z]*")
# Vocabulary scores have no end-of-text probability, so it is initialized from this assumed average text length.
_PIECES_PER_TEXT = 1000


class _Lattice(NamedTuple):
    """Lattice edges sorted by end offset within their word. Each ``steps`` range can be processed as one batch."""

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    steps: np.ndarray
    first_nodes: np.ndarray
    last_nodes: np.ndarray

    def path_sums(self, weights: np.ndarray, backward: bool = False) -> np.ndarray:
        """Return each node's log total path weight from the start of its word, or to the end if ``backward``."""
        from_nodes, to_nodes = (
            (self.targets, self.sources) if backward else (self.sources, self.targets)
        )
        log_sums = np.full(self.last_nodes[-1] + 1, -np.inf)
        log_sums[self.last_nodes if backward else self.first_nodes] = 0
        for bounds in pairwise(self.steps[::-1] if backward else self.steps):
            edges = slice(*sorted(bounds))
            np.logaddexp.at(
                log_sums, to_nodes[edges], log_sums[from_nodes[edges]] + weights[edges]
            )
        return log_sums


@dataclass(frozen=True)
class PieceModel:
    """Unigram model whose ``log_weights`` hold the natural log-probability of each piece, with end-of-text last.

    Pieces are stored in a trie. Branch ``i`` is encoded as ``256 * node + byte``, leads to node ``i + 1``, and
    completes piece ``completed[i]``, which is -1 for non-terminal nodes.
    """

    branches: pa.Array
    completed: np.ndarray
    log_weights: np.ndarray

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> "PieceModel":
        """Build a model from UTF-8 pieces and their log-probabilities. Missing single bytes get the minimum score."""
        scores = (
            dict.fromkeys((bytes([byte]) for byte in range(256)), min(scores.values()))
            | scores
        )
        branches: dict[int, int] = {}
        terminal_branches = []
        for piece in scores:
            node = 0
            for byte in piece:
                node = branches.setdefault(256 * node + byte, len(branches) + 1)
            terminal_branches.append(node - 1)
        completed = np.full(len(branches), -1)
        completed[terminal_branches] = np.arange(len(scores))
        weights = np.array(list(scores.values()))
        weights = np.append(
            weights, np.logaddexp.reduce(weights) - np.log(_PIECES_PER_TEXT)
        )
        return cls(
            pa.array(list(branches), pa.int64()),
            completed,
            weights - np.logaddexp.reduce(weights),
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "PieceModel":
        """Load a SentencePiece model, dropping pieces that cannot occur in lowercased words.

        Unigram models store log-probabilities as scores. BPE models store negated ranks instead, which are converted
        to probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = (
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        )
        scores = {
            processor.id_to_piece(i).replace("▁", " ").encode(): processor.get_score(i)
            for i in regular_ids
        }
        if all(score.is_integer() for score in scores.values()):
            ranked_pieces = sorted(scores, key=scores.get, reverse=True)
            scores = {
                piece: -np.log(rank) for rank, piece in enumerate(ranked_pieces, 1)
            }
        return cls.from_scores(
            {
                piece: score
                for piece, score in scores.items()
                if _VALID_PIECE_PATTERN.fullmatch(piece)
            }
        )

    def _lattice(self, words: pa.Array) -> _Lattice:
        data = np.frombuffer(
            " ".join(["", *words.to_numpy(zero_copy_only=False), ""]).encode(), np.uint8
        )
        spaces = np.flatnonzero(data == ord(" "))
        starts, nodes, length, matches = np.arange(len(data) - 1), np.int64(0), 0, []
        while len(starts):
            branches = lookup_indices(
                self.branches, 256 * nodes + data[starts + length]
            )
            starts, branches, length = (
                starts[branches >= 0],
                branches[branches >= 0],
                length + 1,
            )
            nodes, pieces = branches.astype(np.int64) + 1, self.completed[branches]
            matches.append(
                (starts[pieces >= 0], starts[pieces >= 0] + length, pieces[pieces >= 0])
            )
        starts, stops, pieces = map(np.concatenate, zip(*matches))
        # A word of n bytes has n + 1 nodes, so its node ids are byte offsets shifted by the word index.
        word_indices = np.repeat(np.arange(len(words)), np.diff(spaces))[starts]
        depths = stops - spaces[word_indices]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        boundary_nodes = (
            spaces[:-1] + np.arange(len(words)),
            spaces[1:] + np.arange(len(words)),
        )
        edges = (
            column[order]
            for column in (starts + word_indices, stops + word_indices, pieces)
        )
        return _Lattice(*edges, np.bincount(depths).cumsum(), *boundary_nodes)

    def log_marginals(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural log-probability over all segmentations, using the forward algorithm."""
        marginals = np.empty(len(words))
        for chunk in slice_by_bytes(words, _CHUNK_BYTES) if len(words) else ():
            lattice = self._lattice(words[chunk])
            marginals[chunk] = lattice.path_sums(self.log_weights[lattice.pieces])[
                lattice.last_nodes
            ]
        return marginals

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece given word ``counts``, using the forward-backward algorithm."""
        expected_counts = np.zeros(len(self.log_weights))
        for chunk in slice_by_bytes(words, _CHUNK_BYTES) if len(words) else ():
            lattice = self._lattice(words[chunk])
            weights = self.log_weights[lattice.pieces]
            log_alpha = lattice.path_sums(weights)
            log_beta = lattice.path_sums(weights, backward=True)
            n_nodes = lattice.last_nodes - lattice.first_nodes + 1
            log_alpha += np.repeat(
                np.log(counts[chunk]) - log_alpha[lattice.last_nodes], n_nodes
            )
            posteriors = np.exp(
                log_alpha[lattice.sources] + weights + log_beta[lattice.targets]
            )
            expected_counts += np.bincount(
                lattice.pieces, posteriors, len(expected_counts)
            )
        return expected_counts

    def updated(self, expected_counts: np.ndarray, prior_count: float) -> "PieceModel":
        """Return a copy re-estimated from ``expected_counts``, smoothed with a prior.

        The prior distributes ``prior_count`` pseudo-counts according to the current probabilities.
        """
        counts = expected_counts + prior_count * np.exp(self.log_weights)
        return replace(self, log_weights=np.log(counts / counts.sum()))
