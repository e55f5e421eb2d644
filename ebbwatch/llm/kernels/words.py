"""Word tokenisation and hashing for batches of texts, working directly on Arrow buffers."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    column_bytes,
    odd_constant,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    mix64,
)

SLICE_BYTES = 1 << 20
SPACE = ord(" ")

# Byte translation tables that map word delimiters to spaces.
KEEP_CASE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE_TABLE = KEEP_CASE_TABLE.lower()

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1, start + 1
        )
        yield texts[start:stop]
        start = stop


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenised into words.

    Attributes:
        data: Translated bytes of all texts, followed by eight bytes of padding.
        text_offsets: Start offset of each text in ``data``.
        starts: Start offset of each word in ``data``.
        ends: Exclusive end offset of each word in ``data``.
        offsets: Index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, translation: bytes = KEEP_CASE_TABLE
    ) -> Self:
        """Apply the byte translation table and split the texts on spaces."""
        raw, text_offsets = column_bytes(texts)
        data = np.frombuffer(raw.tobytes().translate(translation) + b" " * 8, np.uint8)
        in_word = data[: len(raw) + 1] != SPACE
        continues_word = np.zeros(len(in_word), bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:])
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word > continues_word)
        ends = np.flatnonzero(in_word[:-1] > continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each full word. Different seeds give independent hashes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        salt = odd_constant(seed)

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(chunks + remaining.view(np.uint64) * salt)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        if (long_words := np.flatnonzero(lengths > 8)).size:
            extra_chunks = (lengths[long_words] - 1) // 8
            positions = np.repeat(self.starts[long_words], extra_chunks) + 8 * ranges(
                np.ones_like(long_words), extra_chunks
            )
            parts = hash_chunks(
                positions, np.repeat(self.ends[long_words], extra_chunks) - positions
            )
            hashes[long_words] += np.add.reduceat(
                parts, lengths_to_offsets(extra_chunks)[:-1]
            )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each ``size``-word n-gram within a text."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        return ranges(self.offsets[:-1], window_counts), lengths_to_segment_ids(
            window_counts
        )


def hash_windows(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of ``size`` words."""
    count = max(len(word_hashes) - size + 1, 0)
    window_hashes = word_hashes[:count].copy()
    for shift in range(1, size):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += word_hashes[shift : shift + count]
    return mix64(window_hashes)


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Hash the given words with ``Words.hashes``."""
    return Words.of(pa.array(list(words), pa.string())).hashes()


def lookup_indices(known_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``known_hashes``, or -1 if it is not found."""
    return pc.index_in(hashes, pa.array(known_hashes)).fill_null(-1).to_numpy()
