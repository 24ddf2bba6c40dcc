"""Subword segmentation lattices for computing word likelihoods and expected piece counts."""

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from sideline.llm.text import lengths_to_offsets

MAX_PIECES = 1 << 18


def read_pieces(path: str) -> list[bytes]:
    """Read vocabulary pieces from a rank file with one base64-encoded piece and its rank per line."""
    with open(path, "rb") as rank_file:
        return [base64.b64decode(line.split()[0]) for line in rank_file if line.strip()]


@dataclass(frozen=True)
class PieceTrie:
    """A byte trie. ``edges[i]`` is the edge into node ``i + 1``, encoded as ``256 * parent_node + byte``."""

    edges: pd.Index
    piece_at: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "PieceTrie":
        """Build a trie with piece ids in byte order. All single bytes are added so that any word can be segmented."""
        piece_ids = {
            piece: i
            for i, piece in enumerate(
                sorted({*pieces, *(bytes([b]) for b in range(256))} - {b""})
            )
        }
        if len(piece_ids) > MAX_PIECES:
            raise ValueError(
                f"a vocabulary of {len(piece_ids)} pieces is larger than the {MAX_PIECES} supported"
            )
        prefixes = sorted(
            {piece[:end] for piece in piece_ids for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: i for i, prefix in enumerate(prefixes)}
        edges = pd.Index(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        )
        return cls(
            edges,
            np.array([piece_ids.get(prefix, -1) for prefix in prefixes], np.int32),
        )

    @property
    def n_pieces(self) -> int:
        """The size of the vocabulary."""
        return int(self.piece_at.max()) + 1


class Lattice:
    """Segmentation graphs for a batch of words, each prefixed with a space.

    A word of n bytes has n + 1 states, and an arc for every piece that matches between two of them. Arcs are sorted
    by their end offset within the word, so one vectorised step advances all words by one byte.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        lengths = pc.binary_length(words).to_numpy() + 1
        state_offsets = lengths_to_offsets(lengths + 1)
        self.first = state_offsets[:-1]
        self.last = state_offsets[1:] - 1
        self.n_states = state_offsets[-1]
        # Pad each word with one trailing byte so that byte and state indices align.
        data = np.frombuffer(
            b"".join(b" %b " % word for word in words.cast(pa.binary()).to_pylist()),
            np.uint8,
        )
        state_to_word = np.repeat(np.arange(len(words), dtype=np.int32), lengths + 1)

        sources, targets, pieces = self._match(trie, data, self.last[state_to_word])
        depths = targets - self.first[state_to_word[targets]]
        order = np.argsort(depths * self.n_states + targets)
        self.sources = sources[order]
        self.targets = targets[order]
        self.pieces = pieces[order]
        self.arc_words = state_to_word[self.targets]
        self.steps = [
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets(np.bincount(depths)[1:]))
        ]
        self.opens_target = np.diff(self.targets, prepend=-1) != 0

    @staticmethod
    def _match(trie: PieceTrie, data: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """Traverse the trie from every byte offset at once and return the arcs' sources, targets and piece ids."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int64)
        length = 0
        arcs = [np.empty((3, 0), np.int32)]
        is_active = starts < word_ends
        while is_active.any():
            starts = starts[is_active]
            nodes = (
                trie.edges.get_indexer(256 * nodes[is_active] + data[starts + length])
                + 1
            )
            length += 1
            pieces = trie.piece_at[nodes]
            match_starts = starts[pieces >= 0]
            arcs.append(
                np.stack([match_starts, match_starts + length, pieces[pieces >= 0]])
            )
            is_active = (nodes > 0) & (starts + length < word_ends[starts])
        return np.concatenate(arcs, axis=1)

    def _forward(self, arc_log_probs: np.ndarray) -> np.ndarray:
        log_alpha = np.zeros(self.n_states)
        for step in self.steps:
            group_starts = np.flatnonzero(self.opens_target[step])
            incoming_log_probs = log_alpha[self.sources[step]] + arc_log_probs[step]
            log_alpha[self.targets[step][group_starts]] = np.logaddexp.reduceat(
                incoming_log_probs, group_starts
            )
        return log_alpha

    def log_likelihoods(self, arc_log_probs: np.ndarray) -> np.ndarray:
        """Compute each word's log likelihood, marginalised over all segmentations, using the forward algorithm."""
        return self._forward(arc_log_probs)[self.last]

    def expected_uses(
        self, arc_log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each arc by propagating word counts backwards through the lattice."""
        log_alpha = self._forward(arc_log_probs)
        arc_counts = np.exp(
            log_alpha[self.sources] + arc_log_probs - log_alpha[self.targets]
        )
        state_counts = np.zeros(self.n_states)
        state_counts[self.last] = word_counts
        for step in reversed(self.steps):
            arc_counts[step] *= state_counts[self.targets[step]]
            state_counts[self.sources[step]] += arc_counts[step]
        return arc_counts
