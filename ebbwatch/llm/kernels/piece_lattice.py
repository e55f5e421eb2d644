"""Segment text into subword pieces using a suffix array.

The suffix array is built over a batch's concatenated text. Two binary searches per piece find the
range of suffixes that start with it, which gives all of its occurrences. These form the edges of a
lattice, which are sorted by end position and relaxed from left to right.

For a unigram model, each position takes the edge with the best total score (Viterbi). A BPE model
has no such score, but its output is the only path on which every adjacent pair is *compatible*:
running BPE on the pair's concatenated text yields the same two pieces. Each position therefore
takes the one edge compatible with the piece selected at that edge's start, which gives the same
result as merging pair by pair.
"""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ebbwatch.llm.kernels import arrays
from ebbwatch.llm.piece_model import BPE, NORMAL, SPACE_MARK, PieceModel

# Symbol 0 is padding; 1 marks the end of a word or an out-of-vocabulary character.
BREAK = 1

_ID_BITS = 24
_LENGTH_BITS = 10
_MAX_CACHED_PAIRS = 500_000


class _MergeHistory(NamedTuple):
    """A piece's merge scores, with its first and last symbols before each merge and at the end."""

    scores: list[float]
    firsts: list[str]
    lasts: list[str]


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` symbols."""
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        bits = int(ranks.max()).bit_length()
        ranks_per_key = 63 // bits
        keys = ranks << bits * (ranks_per_key - 1)
        for slot in range(1, ranks_per_key):
            next_ranks = ranks[slot * prefix_length :]
            keys[: len(next_ranks)] |= next_ranks << bits * (ranks_per_key - 1 - slot)
        order = np.argsort(keys)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(arrays.is_run_start(keys[order]))


class Lattice:
    """A model's vocabulary, indexed for segmentation. ``no_piece`` is the id of a ``BREAK``."""

    def __init__(self, model: PieceModel) -> None:
        self.no_piece = len(model.pieces)
        self._is_bpe = model.algorithm == BPE
        self._texts = [piece.replace(SPACE_MARK, " ") for piece in model.pieces]
        self._scores = [*model.scores, 0.0]
        self._lengths = [*map(len, self._texts), 1]
        normal_ids = [index for index, kind in enumerate(model.kinds) if kind == NORMAL]
        normal_ids.sort(key=self._texts.__getitem__)
        self._score_of = {
            self._texts[index]: model.scores[index] for index in normal_ids
        }
        self._histories: dict[int, _MergeHistory | None] = {}
        self._fitting: dict[int, bool] = {}

        alphabet = sorted(ord(text) for text in self._score_of if len(text) == 1)
        self.symbol_of = np.full(0x110000, BREAK, np.uint16)
        self.symbol_of[alphabet] = np.arange(len(alphabet)) + BREAK + 1
        texts = np.array([self._texts[index] for index in normal_ids])
        lengths = np.array(self._lengths)[normal_ids]
        self._depth = int(lengths.max())
        symbols = self.symbol_of[texts.view(np.uint32).reshape(len(texts), -1)]
        is_padding = np.arange(self._depth) >= lengths[:, None]
        self._lowest = self._as_keys(np.where(is_padding, 0, symbols))
        self._highest = self._as_keys(np.where(is_padding, 0xFFFF, symbols))
        # Pack each edge into one integer that sorts by end position, descending length, then id.
        sort_keys = (lengths << _LENGTH_BITS | self._depth - lengths) << _ID_BITS
        self._edge_from_zero = sort_keys | np.array(normal_ids)

    def segment(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids and start positions along the best path through the lattice."""
        ids, offsets = self._edges(symbols)
        relax = self._relax_by_fit if self._is_bpe else self._relax_by_score
        best_ids = relax(memoryview(ids), memoryview(offsets))
        lengths = self._lengths
        ends, end = [], len(symbols)
        while end:
            ends.append(end)
            end -= lengths[best_ids[end]]
        bounds = np.array([0, *reversed(ends)])
        return np.array(best_ids)[bounds[1:]], bounds[:-1]

    def _as_keys(self, rows: np.ndarray) -> np.ndarray:
        """Encode rows of symbols as byte strings that preserve their sort order."""
        return np.ascontiguousarray(rows, ">u2").view(f"S{2 * self._depth}").ravel()

    def _edges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the id of every piece occurrence, and offsets grouping them by end position."""
        suffix_array = build_suffix_array(symbols, self._depth)
        padded = np.append(symbols, np.zeros(self._depth, np.uint16)).astype(">u2")
        suffixes = np.ndarray(len(symbols), self._lowest.dtype, padded, strides=2)[
            suffix_array
        ]
        range_starts = np.searchsorted(suffixes, self._lowest, "left")
        counts = np.searchsorted(suffixes, self._highest, "right") - range_starts
        edges = (
            suffix_array[arrays.ranges(range_starts, counts)] << _LENGTH_BITS + _ID_BITS
        )
        edges += np.repeat(self._edge_from_zero, counts)
        edges.sort()
        counts_by_end = np.bincount(
            edges >> _LENGTH_BITS + _ID_BITS, minlength=len(symbols) + 1
        )
        return edges & (1 << _ID_BITS) - 1, np.cumsum(counts_by_end)

    def _relax_by_score(self, ids: Sequence[int], offsets: Sequence[int]) -> list[int]:
        best_ids, path_scores = [self.no_piece], [0.0]
        for start, stop in pairwise(offsets):
            best_id = self.no_piece
            best_score = -math.inf if start < stop else 0.0
            for piece in ids[start:stop]:
                if (
                    score := path_scores[-self._lengths[piece]] + self._scores[piece]
                ) > best_score:
                    best_id, best_score = piece, score
            best_ids.append(best_id)
            path_scores.append(best_score)
        return best_ids

    def _relax_by_fit(self, ids: Sequence[int], offsets: Sequence[int]) -> list[int]:
        if len(self._fitting) > _MAX_CACHED_PAIRS:
            self._fitting.clear()
        no_piece = self.no_piece
        lengths = self._lengths
        cache = self._fitting
        best_ids, id_count = [no_piece], no_piece + 1
        for edge, stop in pairwise(offsets):
            # Exactly one edge is compatible, so the last one does not need to be checked.
            stop -= 1
            while edge < stop:
                piece = ids[edge]
                pair_key = best_ids[-lengths[piece]] * id_count + piece
                try:
                    is_compatible = cache[pair_key]
                except KeyError:
                    is_compatible = cache[pair_key] = self._fit(
                        *divmod(pair_key, id_count)
                    )
                if is_compatible:
                    break
                edge += 1
            best_ids.append(ids[edge] if edge <= stop else no_piece)
        return best_ids

    def _fit(self, left_id: int, right_id: int) -> bool:
        """Replay both pieces' merges by priority and check no cross-boundary merge comes first."""
        right = self._history(right_id)
        if right is None or left_id == self.no_piece:
            return right is not None
        left = self._history(left_id)
        i = j = 0
        while True:
            left_score = left.scores[i]
            right_score = right.scores[j]
            boundary_score = self._score_of.get(
                left.lasts[i] + right.firsts[j], -math.inf
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    def _history(self, piece: int) -> _MergeHistory | None:
        """Return a piece's merge history, or None if BPE on its characters does not produce it."""
        if piece not in self._histories:
            parts = list(self._texts[piece])
            history = _MergeHistory([], [], [])
            while True:
                scores = [
                    self._score_of.get(a + b, -math.inf) for a, b in pairwise(parts)
                ]
                best_score = max(scores, default=-math.inf)
                history.scores.append(best_score)
                history.firsts.append(parts[0])
                history.lasts.append(parts[-1])
                if best_score == -math.inf:
                    break
                index = scores.index(best_score)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._histories[piece] = history if len(parts) == 1 else None
        return self._histories[piece]
