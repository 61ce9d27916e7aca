"""Subword segmentation lattice with forward-backward inference over a vocabulary of pieces."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from changeflow.llm.batches import Strings, lengths_to_offsets

MAX_WORD_BYTES = 255


@dataclass(frozen=True)
class PieceTrie:
    """A bitmap-encoded byte trie with nodes numbered in breadth-first order.

    Each node has 256 bits in ``edges``, one per possible child, so a child's id is the number of
    set bits up to and including its own. ``piece_at`` maps a node to the piece ending there, or -1.
    """

    edges: np.ndarray
    edges_before: np.ndarray
    piece_at: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> "PieceTrie":
        """Build a trie, adding all single bytes as fallback pieces so any word can be segmented."""
        pieces = {*pieces, *(bytes([byte]) for byte in range(256))} - {b""}
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        keys = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        )
        edges = np.zeros(4 * len(nodes), np.uint64)
        np.bitwise_or.at(edges, keys >> 6, 1 << (keys & 63).astype(np.uint64))
        is_piece = np.array([prefix in pieces for prefix in nodes])
        piece_at = np.where(is_piece, is_piece.cumsum() - 1, -1).astype(np.int32)
        edges_before = lengths_to_offsets(np.bitwise_count(edges)).astype(np.int32)
        return cls(edges, edges_before, piece_at, len(pieces))

    def children(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding byte, or 0 if there is none."""
        edge_idx = 4 * nodes + (next_bytes >> 6)
        rank_bits = self.edges[edge_idx] << 63 - (next_bytes & 63)
        return (self.edges_before[edge_idx] + np.bitwise_count(rank_bits)) * (
            rank_bits >= 1 << 63
        )


class Lattice:
    """A segmentation lattice with one state per byte boundary and one arc per matching piece.

    Words must be between 1 and ``MAX_WORD_BYTES`` bytes long.
    """

    def __init__(self, words: Strings, trie: PieceTrie):
        word_ids = np.repeat(np.arange(len(words)), words.lengths)
        starts = np.arange(len(words.data))
        depths = starts - words.offsets[word_ids]
        remaining = words.offsets[word_ids + 1] - starts
        nodes = np.zeros(len(starts), np.int32)
        length = 0
        arcs = []
        while len(starts):
            nodes = trie.children(nodes, words.data[starts + length])
            length = length + 1
            pieces = trie.piece_at[nodes]
            matches = np.flatnonzero(pieces >= 0)
            arcs.append(
                (
                    starts[matches],
                    np.full(len(matches), length, np.uint8),
                    pieces[matches],
                )
            )
            active = np.flatnonzero((nodes > 0) & (remaining[starts] > length))
            starts, nodes = starts[active], nodes[active]
        starts, self._lengths, self._pieces = map(np.concatenate, zip(*arcs))
        self._words = word_ids[starts]
        self._depths = depths[starts].astype(np.uint8)
        self._tails = starts + self._words
        self._heads = self._tails + self._lengths
        self._firsts = words.offsets[:-1] + np.arange(len(words))
        self._lasts = self._firsts + words.lengths

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood over all segmentations, per column of ``log_probs``."""
        return self._forward(log_probs)[self._lasts]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by their probability."""
        forward = self._forward(log_probs)
        steps = MAX_WORD_BYTES - self._depths - self._lengths
        backward = self._sweep(log_probs, self._lasts, self._heads, self._tails, steps)
        arc_scores = (
            forward[self._tails] + log_probs[self._pieces] + backward[self._heads]
        )
        counts = (
            np.exp(arc_scores - forward[self._lasts][self._words])
            * word_counts[self._words]
        )
        return np.bincount(self._pieces, counts, len(log_probs))

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        return self._sweep(
            log_probs, self._firsts, self._tails, self._heads, self._depths
        )

    def _sweep(
        self,
        log_probs: np.ndarray,
        initial_states: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        """Compute each state's log probability mass. Arcs in the same step never share a target."""
        shape = (self._lasts[-1] + 1, *log_probs.shape[1:])
        log_mass = np.full(shape, -np.inf, log_probs.dtype)
        log_mass[initial_states] = 0
        sizes = np.bincount(steps)
        for arcs in np.split(
            np.argsort(steps, kind="stable"), sizes[sizes > 0].cumsum()[:-1]
        ):
            incoming = log_mass.take(sources[arcs], 0) + log_probs.take(
                self._pieces[arcs], 0
            )
            current = log_mass.take(targets[arcs], 0)
            abs_diff = np.abs(incoming - current)
            log_mass[targets[arcs]] = np.maximum(incoming, current) + np.log(
                1 + np.exp(-abs_diff)
            )
        return log_mass
