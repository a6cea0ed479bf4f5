"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tastemap.llm.words import sizes_to_offsets, flatten_bytes, offsets_to_segment_ids


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece."""

    first: np.ndarray
    last: np.ndarray
    word: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood under each model (one per column), using the forward algorithm."""
        return self._sweep(self.first, self.source, self.target, log_probabilities)[
            self.last
        ]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under one model, weighting segmentations by posterior probability."""
        forward = self._sweep(self.first, self.source, self.target, log_probabilities)
        backward = self._sweep(self.last, self.target, self.source, log_probabilities)
        edge_log_probs = (
            forward[self.source] + log_probabilities[self.piece] + backward[self.target]
        )
        edge_posteriors = np.exp(edge_log_probs - forward[self.last][self.word])
        return np.bincount(
            self.piece, edge_posteriors * word_counts[self.word], len(log_probabilities)
        )

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total weight of all paths from a word's origin to each of its nodes."""
        log_sums = np.full((self.last[-1] + 1, *weights.shape[1:]), -np.inf)
        log_sums[origins] = 0
        positions = np.abs(sources - origins[self.word]).astype(np.uint16)
        # Edges that start at the same position in their words never share a target, so the update can be vectorised.
        for edges in np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))[:-1]
        ):
            nodes = targets.take(edges)
            incoming = log_sums.take(sources.take(edges), axis=0) + weights.take(
                self.piece.take(edges), axis=0
            )
            current = log_sums.take(nodes, axis=0)
            log_sums[nodes] = np.maximum(current, incoming) + np.log1p(
                np.exp(-np.abs(current - incoming))
            )
        return log_sums


class PieceTrie:
    """Trie over a vocabulary that includes every single-byte piece. A piece's ID is its index in the vocabulary."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        arcs: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = arcs.setdefault(256 * node + byte, len(arcs) + 1)
            terminal_nodes.append(node)
        self._arcs = pd.Index(np.fromiter(arcs, np.int64))
        self._piece_at = np.full(len(arcs) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))
        self.size = len(pieces)

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the lattice for one or more short words, prefixing each with a space."""
        data, offsets = flatten_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = sizes_to_offsets(np.diff(offsets) + 1)
        word_ids = offsets_to_segment_ids(offsets)
        remaining_bytes = offsets[1:][word_ids] - np.arange(len(data))
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        edges = []
        while len(starts):
            nodes = self._arcs.get_indexer(256 * nodes + data[starts + depth]) + 1
            depth += 1
            pieces = self._piece_at[nodes]
            matched = np.flatnonzero((nodes > 0) & (pieces >= 0))
            edges.append((starts[matched], starts[matched] + depth, pieces[matched]))
            active = np.flatnonzero((nodes > 0) & (remaining_bytes[starts] > depth))
            starts, nodes = starts[active], nodes[active]
        source, target, piece = map(np.concatenate, zip(*edges))
        # Each word has one more node than it has bytes, so shift byte offsets by the word index.
        word = word_ids[source]
        shifts = np.arange(len(words))
        return Lattice(
            offsets[:-1] + shifts,
            offsets[1:] + shifts,
            word,
            source + word,
            target + word,
            piece,
        )
