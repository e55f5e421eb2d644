"""Exact deduplication of candidate windows, and removal of the duplicate spans.

A block emits one *claim* per distinct candidate window, recording its lowest-ranked document that
contains the window. The lowest-ranked claim for each window is retained, and only retained claims
are sent back to their blocks. The exact pass is therefore a running minimum, so a passage shared
by every block needs no more memory than any other.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ebbwatch.llm.kernels import arrays
from ebbwatch.llm.kernels.words import Words, hash_windows

RANK = "rank"

# Two independent hashes. The second supplies 32 bits for comparison and 32 for shard assignment.
_FINGERPRINT = np.dtype([("key", "<u8"), ("check", "<u4")])
_CLAIMS_PER_REDUCTION = 1 << 19
_NEWLINE = ord("\n")


class DuplicateCandidates(NamedTuple):
    """A block's possible duplicate windows, each with the candidate index of its first copy."""

    places: np.ndarray
    second_hashes: np.ndarray
    first_copy: np.ndarray


class WindowBlock:
    """The sliding word windows of a block's documents, indexed by ascending document rank."""

    def __init__(self, rows: pa.Table, size: int) -> None:
        self._rows = rows.sort_by([(RANK, "ascending"), ("text", "ascending")])
        self._size = size
        self._words = Words.of(self._rows["text"])
        self._first_words, doc_ids = self._words.windows(size)
        self._ranks = self._rows[RANK].to_numpy()[doc_ids]
        self.keys = hash_windows(self._words.hashes(), size)[self._first_words]

    def suspects(self, is_candidate: np.ndarray) -> DuplicateCandidates:
        """Group the windows flagged by the sketch by their two hashes."""
        positions = np.flatnonzero(is_candidate)
        keys = self.keys[positions]
        checks = hash_windows(self._words.hashes(seed=1), self._size)[
            self._first_words[positions]
        ]
        order = np.lexsort((checks, keys))
        offsets = np.flatnonzero(arrays.is_run_start(keys[order], checks[order]))
        first_copy = np.empty(len(order), np.int64)
        first_copy[order] = np.repeat(
            order[offsets], np.diff(offsets, append=len(order))
        )
        return DuplicateCandidates(positions, checks, first_copy)

    def claims(self, candidates: DuplicateCandidates, shard_count: int) -> pa.Table:
        """Return one row per shard with the fingerprints, ranks and positions of first copies."""
        first = np.flatnonzero(
            candidates.first_copy == np.arange(len(candidates.places))
        )
        shards = (candidates.second_hashes[first] >> np.uint64(32)).view(
            np.int64
        ) % shard_count
        order = np.argsort(shards, kind="stable")
        first, shards = first[order], shards[order]
        positions = candidates.places[first]
        offsets = arrays.run_offsets(shards)
        fingerprints = np.empty(len(first), _FINGERPRINT)
        fingerprints["key"] = self.keys[positions]
        fingerprints["check"] = candidates.second_hashes[first].astype(np.uint32)
        return pa.table(
            {
                "block": np.full(len(offsets) - 1, self._rows["block"][0].as_py()),
                "shard": shards[offsets[:-1]],
                "fingerprints": arrays.to_binary_column(fingerprints, offsets),
                "ranks": arrays.to_binary_column(self._ranks[positions], offsets),
                "places": arrays.delta_encode(positions, offsets),
            }
        )

    def without_lost_windows(
        self, candidates: DuplicateCandidates, retained_positions: pa.ChunkedArray
    ) -> pa.Table:
        """Return the block's rows, keeping candidate windows only in their earliest documents."""
        is_retained = np.zeros(len(self.keys), bool)
        is_retained[arrays.delta_decode(retained_positions)[0]] = True
        claimed = candidates.places[candidates.first_copy]
        keep_mask = is_retained[claimed] & (
            self._ranks[claimed] == self._ranks[candidates.places]
        )
        starts, stops, doc_ids = self._spans(
            self._first_words[candidates.places[~keep_mask]]
        )
        spans = pa.StructArray.from_arrays(
            [starts - self._words.offsets[doc_ids], stops - starts],
            ["first_word", "n_words"],
        )
        span_offsets = np.searchsorted(doc_ids, np.arange(len(self._rows) + 1))
        return pa.table(
            {
                "input_row": self._rows["input_row"],
                "text": self._texts_without(starts, stops, doc_ids),
                "n_words": self._words.counts,
                "n_removed": np.diff(
                    arrays.lengths_to_offsets(stops - starts)[span_offsets]
                ),
                "removed_spans": pa.ListArray.from_arrays(span_offsets, spans),
            }
        )

    def _spans(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge sorted overlapping or adjacent windows into (start, stop, document) word spans."""
        doc_ids = np.searchsorted(self._words.offsets, starts, "right") - 1
        is_first = arrays.is_run_start(doc_ids) | (
            np.diff(starts, prepend=0) > self._size
        )
        return (
            starts[is_first],
            starts[np.roll(is_first, -1)] + self._size,
            doc_ids[is_first],
        )

    def _texts_without(
        self, starts: np.ndarray, stops: np.ndarray, doc_ids: np.ndarray
    ) -> pa.Array:
        """Return the texts with each span and its trailing whitespace removed.

        If that would drop a line break, the leading whitespace is removed instead.
        """
        words, texts = self._words, self._rows["text"]
        data, offsets = arrays.column_bytes(texts)
        starts_text = starts == words.offsets[doc_ids]
        ends_text = stops == words.offsets[doc_ids + 1]
        span_ends = words.ends[stops - 1]
        ends_line = ~starts_text & (
            ends_text | (data.take(span_ends, mode="clip") == _NEWLINE)
        )
        byte_starts = np.where(ends_line, words.ends[starts - 1], words.starts[starts])
        byte_stops = np.where(
            ends_line, span_ends, words.starts.take(stops, mode="clip")
        )
        byte_starts = np.where(starts_text, offsets[doc_ids], byte_starts)
        byte_stops = np.where(ends_text, offsets[doc_ids + 1], byte_stops)

        run_lengths = np.diff(
            np.column_stack([byte_starts, byte_stops]).ravel(),
            prepend=0,
            append=len(data),
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        span_offsets = np.searchsorted(doc_ids, np.arange(len(offsets)))
        offsets = (
            offsets - arrays.lengths_to_offsets(byte_stops - byte_starts)[span_offsets]
        )
        cleaned = arrays.to_binary_column(data[keep_mask], offsets).view(pa.string())
        return cleaned.take(
            pa.array(np.arange(len(cleaned)), mask=texts.is_null().to_numpy())
        )


def select_earliest_claims(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Reduce a shard's claims to one row per block with the positions of its retained windows."""
    pending: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        positions, offsets = arrays.delta_decode(batch["places"])
        fingerprints = arrays.column_bytes(batch["fingerprints"])[0].view(_FINGERPRINT)
        ranks = arrays.column_bytes(batch["ranks"])[0].view(np.int64)
        blocks = np.repeat(batch["block"].to_numpy(), np.diff(offsets))
        pending.append(
            (fingerprints["key"], fingerprints["check"], ranks, blocks, positions)
        )
        if sum(len(part[0]) for part in pending[1:]) > _CLAIMS_PER_REDUCTION:
            pending = [_filter_min_rank(pending)]
    *_, blocks, positions = _filter_min_rank(pending)
    order = np.lexsort((positions, blocks))
    offsets = arrays.run_offsets(blocks[order])
    encoded_positions = arrays.delta_encode(positions[order], offsets)
    return pa.record_batch(
        {"block": blocks[order][offsets[:-1]], "places": encoded_positions}
    )


def _filter_min_rank(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Return the claims with the minimum rank for each fingerprint."""
    columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
    keys, checks, ranks = columns[:3]
    order = np.lexsort((checks, keys))
    is_group_start = arrays.is_run_start(keys[order], checks[order])
    min_ranks = np.minimum.reduceat(ranks[order], np.flatnonzero(is_group_start))
    retained_indices = order[ranks[order] == min_ranks[np.cumsum(is_group_start) - 1]]
    return tuple(column[retained_indices] for column in columns)
