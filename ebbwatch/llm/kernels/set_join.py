"""Shingle sets, join key generation, and a size-aware set similarity join within one tile.

The join uses prefix filtering. Shingles are ordered by ascending frequency, and two sets with
sufficient overlap share ``subset_size`` shingles within short prefixes of that order. A *light*
set uses every ``subset_size``-subset of its prefix as a join key, so one matching key yields a
candidate pair. A *heavy* set would have too many subsets, so its keys are single shingles whose
posting lists are scanned to count matches. Light sets that are large enough to match a heavy set
have both kinds of keys.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ebbwatch.llm.kernels import arrays
from ebbwatch.llm.kernels.words import LOWER_CASE_TABLE, Words, hash_windows


def build_shingle_sets(texts: pa.ChunkedArray, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with at least one but fewer than ``shingle_size`` words yields a single shingle.
    """
    words = Words.of(texts, LOWER_CASE_TABLE)
    hashes = words.hashes()
    shingles = hash_windows(hashes, shingle_size)
    shingle_sets = []
    for start, count in zip(
        words.offsets[:-1].tolist(), words.counts.tolist(), strict=True
    ):
        if count >= shingle_size:
            text_shingles = np.sort(shingles[start : start + count - shingle_size + 1])
            shingle_sets.append(text_shingles[arrays.is_run_start(text_shingles)])
        else:
            shingle_sets.append(
                hash_windows(hashes[start : start + count], max(count, 1))
            )
    return shingle_sets


class ShingleSet(NamedTuple):
    """A set of ``size`` shingles. ``shared`` holds those other sets may contain, rarest first."""

    size: int
    shared: np.ndarray


class JoinKeys(NamedTuple):
    """A set's join key hashes, with the shingle count and overlap upper bound of each key."""

    hashes: np.ndarray
    weights: np.ndarray
    most_overlap: np.ndarray


@dataclass(frozen=True)
class SizeAwareJoin:
    """Similarity join parameters. ``boundary`` is the maximum size of a light set."""

    threshold: Fraction
    subset_size: int
    boundary: int = 0

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size must share with any match."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def prefix_length(self, size: int, shared_count: int) -> int:
        """Return the number of shared shingles in a set's prefix, or 0 if no match is possible."""
        slack = shared_count - self.least_overlap(size)
        return 0 if slack < 0 else min(slack + self.subset_size, shared_count)

    def keys(self, shingle_set: ShingleSet) -> JoinKeys:
        """Build subset keys for a light set, and single-shingle keys if a heavy set may match."""
        size, shared = shingle_set
        length = self.prefix_length(size, len(shared))
        key_positions = []
        if size <= self.boundary:
            subsets = np.array(
                list(combinations(range(length), self.subset_size)), np.int64
            )
            key_positions.append(subsets.reshape(-1, self.subset_size))
        can_match_heavy = size >= self.least_overlap(self.boundary + 1)
        if can_match_heavy or self.least_overlap(size) < self.subset_size:
            key_positions.append(np.arange(length).reshape(-1, 1))
        parts = [
            (
                shared[positions].sum(axis=1, dtype=np.uint64),
                np.full(len(positions), positions.shape[1]),
                len(shared) - positions[:, -1] + positions.shape[1] - 1,
            )
            for positions in key_positions
        ]
        return JoinKeys(*map(np.concatenate, zip(*parts, strict=True)))


class Tile:
    """A bounded batch of shingle sets with an inverted index on their join keys."""

    def __init__(self, join: SizeAwareJoin, members: Sequence[ShingleSet]) -> None:
        self._join = join
        self._sizes = np.array([member.size for member in members])
        self._shared_counts = np.array([len(member.shared) for member in members])
        distinct_shingles, codes = np.unique(
            np.concatenate([member.shared for member in members]), return_inverse=True
        )
        self._sets = np.split(codes, np.cumsum(self._shared_counts)[:-1])
        self._marked = np.zeros(len(distinct_shingles), bool)

        member_keys = [join.keys(member) for member in members]
        key_counts = np.array([len(keys.hashes) for keys in member_keys])
        hashes = np.concatenate([keys.hashes for keys in member_keys])
        order = np.argsort(hashes, kind="stable")
        self._key_offsets = arrays.lengths_to_offsets(key_counts)
        self._weights = np.concatenate([keys.weights for keys in member_keys])
        self._lists = arrays.lengths_to_segment_ids(key_counts)[order]
        self._list_starts = np.searchsorted(hashes[order], hashes)
        self._earlier_entries = np.argsort(order) - self._list_starts

    def links(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each member's index, the earlier members it matches, and their overlap counts."""
        for probe in range(1, len(self._sets)):
            yield probe, *self._verified(probe, self._candidates(probe))

    def merged_labels(self, labels: np.ndarray) -> np.ndarray:
        """Assign each member the smallest label in its connected component.

        Pairs that already share a label are skipped, so a cluster of near-duplicates costs about
        one comparison per member.
        """
        labels = labels.copy()
        for probe in range(1, len(labels)):
            if (labels[:probe] == labels[probe]).all():
                continue
            pending, batch_size = self._candidates(probe), 1
            while (pending := pending[labels[pending] != labels[probe]]).size:
                for neighbour in self._verified(probe, pending[:batch_size])[0]:
                    min_label, max_label = sorted(labels[[probe, neighbour]])
                    labels[labels == max_label] = min_label
                pending = pending[batch_size:]
                batch_size = 4 * batch_size
        return labels

    def _needed(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the overlap each candidate needs to reach the Jaccard similarity threshold."""
        num, denom = self._join.threshold.as_integer_ratio()
        return -(-num * (self._sizes[probe] + self._sizes[candidates]) // (num + denom))

    def _candidates(self, probe: int) -> np.ndarray:
        key_slice = slice(*self._key_offsets[probe : probe + 2])
        lengths = self._earlier_entries[key_slice]
        postings = self._lists[arrays.ranges(self._list_starts[key_slice], lengths)]
        hits = np.bincount(postings, np.repeat(self._weights[key_slice], lengths))
        set_ids = np.flatnonzero(hits)
        required = self._needed(probe, set_ids)
        feasible = (
            np.minimum(self._shared_counts[probe], self._shared_counts[set_ids])
            >= required
        )
        return set_ids[
            feasible & (hits[set_ids] >= np.minimum(required, self._join.subset_size))
        ]

    def _verified(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        self._marked[self._sets[probe]] = True
        overlaps = [
            np.count_nonzero(self._marked[self._sets[set_id]]) for set_id in candidates
        ]
        self._marked[self._sets[probe]] = False
        overlaps = np.array(overlaps, np.int64)
        is_match = overlaps >= self._needed(probe, candidates)
        return candidates[is_match], overlaps[is_match]
