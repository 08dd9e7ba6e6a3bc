"""Segment a batch of text into vocabulary pieces using a suffix array.

The batch is indexed once. Two binary searches then find all occurrences of a piece, each of which is a lattice edge
from its start to its end. Relaxing edges in order of end position determines the last piece of every prefix. Positions
that no edge spans split the text into independent segments, which are relaxed together in vectorized steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clickloom.llm.arrays import GOLDEN_RATIO, is_run_start, concat_ranges

# Sentinel for a character that no piece covers.
NO_PIECE = -1
_MEMO_BITS = 21


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorting suffixes by at least their first `depth` symbols."""
    keys = (np.cumsum(np.bincount(symbols, minlength=1) > 0))[symbols]
    prefix_len = 1
    while prefix_len < depth:
        if keys.max() >= 2**31:
            keys = np.unique(keys, return_inverse=True)[1] + 1
        next_keys = keys[prefix_len:]
        keys = keys * (keys.max() + 1)
        keys[: len(next_keys)] += next_keys
        prefix_len *= 2
    return np.argsort(keys)


class Lattice:
    """Lattice of all occurrences of `pieces` in a NUL-terminated array of code points. Pieces must not contain NUL."""

    def __init__(self, text: np.ndarray, pieces: np.ndarray):
        code_points = pieces.view(np.uint32).reshape(len(pieces), -1)
        depth = code_points.shape[1]
        suffix_starts = suffix_array(text, depth)
        suffixes = (
            sliding_window_view(np.pad(text, (0, depth - 1)), depth)[suffix_starts]
            .view(pieces.dtype)
            .ravel()
        )
        upper_bounds = (
            np.where(code_points > 0, code_points, np.uint32(0x10FFFF))
            .view(pieces.dtype)
            .ravel()
        )
        low = np.searchsorted(suffixes, pieces, "left")
        counts = np.searchsorted(suffixes, upper_bounds, "right") - low

        self.size = len(text)
        self.lengths = np.append(np.count_nonzero(code_points, axis=1), 1)
        edges = np.repeat(np.arange(len(pieces)), counts)
        starts = suffix_starts[concat_ranges(low, counts)]
        ends = starts + self.lengths[edges]
        n_opened, n_closed = (
            np.bincount(positions, minlength=self.size + 1)
            for positions in (starts + 1, ends)
        )
        self.is_cut = np.cumsum(n_opened - n_closed) == 0
        segment_starts = np.maximum.accumulate(
            np.where(self.is_cut, np.arange(self.size + 1), 0)
        )
        end_offsets = ends - segment_starts[starts]
        edge_order = np.argsort(
            end_offsets.astype(np.min_scalar_type(end_offsets.max(initial=0))),
            kind="stable",
        )
        self._edges = edges[edge_order]
        self._starts = starts[edge_order]
        self._steps = [
            *np.flatnonzero(is_run_start(end_offsets[edge_order])),
            len(end_offsets),
        ]

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the piece ids, starts and ends of edges, grouped by ascending end offset within their segment."""
        for low, high in pairwise(self._steps):
            piece_ids = self._edges[low:high]
            starts = self._starts[low:high]
            yield piece_ids, starts, starts + self.lengths[piece_ids]

    def path(self, last_pieces: np.ndarray) -> np.ndarray:
        """Return the end positions of the selected pieces by backtracking from the end of each segment."""
        is_boundary = self.is_cut.copy()
        ends = np.flatnonzero(self.is_cut)[1:]
        while len(ends):
            ends = ends - self.lengths[last_pieces[ends]]
            ends = ends[~self.is_cut[ends]]
            is_boundary[ends] = True
        return np.flatnonzero(is_boundary)[1:]


class UnigramSegmenter:
    """Viterbi segmentation for unigram models: finds the highest-scoring path. Pieces must be sorted by length."""

    def __init__(self, scores: Sequence[float]):
        self._scores = np.array(scores)

    def relax(self, lattice: Lattice) -> np.ndarray:
        """Return the last piece of the best path to each position, breaking ties in favour of the longer piece."""
        last_pieces = np.full(lattice.size + 1, NO_PIECE)
        best_scores = np.full(lattice.size + 1, -np.inf)
        for piece_ids, starts, ends in lattice.steps():
            path_scores = (
                np.where(lattice.is_cut[starts], 0.0, best_scores[starts])
                + self._scores[piece_ids]
            )
            np.maximum.at(best_scores, ends, path_scores)
            is_best = path_scores == best_scores[ends]
            np.maximum.at(last_pieces, ends[is_best], piece_ids[is_best])
        return last_pieces


class BpeSegmenter:
    """BPE segmentation: finds the result of repeatedly merging the highest-scoring adjacent pair.

    A sequence of pieces is that result if and only if every adjacent pair is compatible: BPE on the pair's text yields
    the same two pieces (Berglund and van der Merwe, 2023). Only one edge into a position can thus extend the path.
    """

    def __init__(self, pieces: Sequence[str], scores: Sequence[float]):
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        piece_to_score = dict(zip(pieces, scores))
        self._radix = len(pieces) + 1
        # Per piece and merge step: the score of the next merge, and the first and last parts before that merge.
        self._next_score = np.full(
            (self._radix, max(map(len, pieces))), -np.inf, np.float32
        )
        self._first, self._last = np.full(
            (2, *self._next_score.shape), len(pieces), np.int32
        )
        self._reachable = np.zeros(self._radix, bool)
        merge_scores = {self._radix**2: -np.inf}
        for piece_id, piece in enumerate(pieces):
            parts = list(piece)
            for step in range(len(piece)):
                self._first[piece_id, step], self._last[piece_id, step] = (
                    piece_to_id[parts[0]],
                    piece_to_id[parts[-1]],
                )
                pair_scores = [
                    piece_to_score.get(left + right, -np.inf)
                    for left, right in pairwise(parts)
                ]
                if (best_score := max(pair_scores, default=-np.inf)) == -np.inf:
                    break
                merge_idx = pair_scores.index(best_score)
                parts[merge_idx : merge_idx + 2] = [
                    parts[merge_idx] + parts[merge_idx + 1]
                ]
                self._next_score[piece_id, step] = best_score
            self._reachable[piece_id] = len(parts) == 1
            for left, right in (
                (piece[:split_idx], piece[split_idx:])
                for split_idx in range(1, len(piece))
            ):
                if left in piece_to_id and right in piece_to_id:
                    merge_scores[
                        piece_to_id[left] * self._radix + piece_to_id[right]
                    ] = scores[piece_id]
        self._join_keys = np.array(sorted(merge_scores))
        self._join_scores = np.array(
            [merge_scores[key] for key in sorted(merge_scores)], np.float32
        )
        self._memo = None

    def relax(self, lattice: Lattice) -> np.ndarray:
        """Return the last piece in the BPE segmentation of each prefix of the text."""
        last_pieces = np.full(lattice.size + 1, NO_PIECE)
        for piece_ids, starts, ends in lattice.steps():
            is_compatible = self._fit(
                np.where(lattice.is_cut[starts], self._radix - 1, last_pieces[starts]),
                piece_ids,
            )
            last_pieces[ends[is_compatible]] = piece_ids[is_compatible]
        return last_pieces

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Memoize `_stay_apart` in a fixed-size cache that holds the latest pair and result for each hash slot."""
        if self._memo is None:
            self._memo = np.full(2**_MEMO_BITS, -1)
        keys = left * self._radix + right
        slots = (keys.view(np.uint64) * GOLDEN_RATIO >> 64 - _MEMO_BITS).view(np.int64)
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            entries[misses] = (
                unique_keys << 1
                | self._stay_apart(*np.divmod(unique_keys, self._radix))
            )[inverse]
            self._memo[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in score order and check that no merge across their boundary takes priority."""
        is_compatible = self._reachable[right]
        active = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(active):
            left_idx = (left[active], left_step[active])
            right_idx = (right[active], right_step[active])
            keys = (
                self._last[left_idx].astype(np.int64) * self._radix
                + self._first[right_idx]
            )
            indices = np.searchsorted(self._join_keys, keys)
            boundary_scores = np.where(
                self._join_keys[indices] == keys, self._join_scores[indices], -np.inf
            )
            left_scores = self._next_score[left_idx]
            right_scores = self._next_score[right_idx]
            # Break score ties in favour of the leftmost merge.
            is_merged = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_compatible[active[is_merged]] = False
            left_step[active] += left_scores >= right_scores
            right_step[active] += left_scores < right_scores
            active = active[
                ~is_merged & (np.maximum(left_scores, right_scores) > -np.inf)
            ]
        return is_compatible
