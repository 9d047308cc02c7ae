"""Subword segmentation lattices, with a vectorised forward algorithm that sums over all segmentations of each word."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.arrays import to_byte_buffer, segment_sum

WORD_START = b" "


class PieceTrie:
    """A byte trie that finds the matching pieces at every position of a text.

    Every single byte must be a piece, and a space may only appear at the start of a piece.
    """

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        parents, labels = zip(
            *((nodes[prefix[:-1]], prefix[-1]) for prefix in prefixes[1:])
        )
        self._children = np.zeros((len(nodes), 256), np.min_scalar_type(len(nodes)))
        self._children[parents, labels] = np.arange(1, len(nodes))
        self._pieces = np.full(len(nodes), -1)
        self._pieces[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start offset, end offset and piece id of every match."""
        padded = np.append(data, np.frombuffer(WORD_START, np.uint8))
        starts = ends = np.arange(len(data))
        nodes = np.zeros(len(data), self._children.dtype)
        results = []
        while len(starts):
            nodes = self._children[nodes, padded[ends]]
            active = np.flatnonzero(nodes)
            starts = starts[active]
            ends = ends[active] + 1
            nodes = nodes[active]
            pieces = self._pieces[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            results.append((starts[terminal], ends[terminal], pieces[terminal]))
        return tuple(map(np.concatenate, zip(*results)))


class Lattice:
    """A segmentation lattice for one or more words, with a state at each byte boundary and an edge per matching piece.

    The sum over segmentations factorises at any position that no piece spans. Words are split at these cut points into
    independent segments that are processed together, so even text without spaces needs few steps.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, word_offsets = to_byte_buffer(
            pc.binary_join_element_wise(WORD_START.decode(), words, "")
        )
        starts, ends, self._pieces = trie.matches(data)
        max_ends = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(max_ends, starts + 1, ends)
        is_cut = np.maximum.accumulate(max_ends) <= np.arange(len(max_ends))
        cuts = np.flatnonzero(is_cut)
        self._stretches = (np.cumsum(is_cut) - 1)[starts]
        self._word_offsets = np.searchsorted(cuts, word_offsets)
        # Offset by the segment index (_stretches) so that each segment has its own initial and final state.
        self._sources, self._targets = starts + self._stretches, ends + self._stretches
        self._last_states = cuts[1:] + np.arange(len(cuts) - 1)
        self._from_start, self._from_end = (
            ends - cuts[self._stretches],
            cuts[self._stretches + 1] - starts,
        )

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood over all segmentations, for each column of piece log probabilities."""
        forward = self._sweep(
            self._sources, self._targets, self._from_start, log_probabilities
        )
        return segment_sum(forward[self._last_states], self._word_offsets)

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighted by ``word_counts``, under one vector of log probabilities."""
        forward = self._sweep(
            self._sources, self._targets, self._from_start, log_probabilities
        )
        backward = self._sweep(
            self._targets, self._sources, self._from_end, log_probabilities
        )
        edge_scores = (
            forward[self._sources]
            + log_probabilities[self._pieces]
            + backward[self._targets]
        )
        edge_posteriors = np.exp(
            edge_scores - forward[self._last_states][self._stretches]
        )
        weights = np.repeat(word_counts, np.diff(self._word_offsets))[self._stretches]
        return np.bincount(
            self._pieces, edge_posteriors * weights, len(log_probabilities)
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        log_weights: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total weight of all paths into each state.

        ``depths`` is the offset of each edge's target within its segment, measured in the direction of the pass.
        """
        num_states = self._last_states[-1] + 1
        order = np.argsort(depths * num_states + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        depths = depths[order]
        pieces = self._pieces[order]
        group_offsets = np.append(
            np.flatnonzero(np.diff(targets, prepend=-1)), len(targets)
        )
        log_totals = np.zeros((num_states, *log_weights.shape[1:]))
        for low, high in pairwise(
            np.searchsorted(depths[group_offsets[:-1]], np.arange(1, depths[-1] + 2))
        ):
            edges = slice(group_offsets[low], group_offsets[high])
            group_starts = group_offsets[low:high]
            path_scores = log_totals[sources[edges]] + log_weights[pieces[edges]]
            log_totals[targets[group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts - edges.start
            )
        return log_totals
