"""Document statistics used as features by the quality classifier."""

import string

import numpy as np
import pyarrow as pa

from ebbwatch.llm.kernels import arrays
from ebbwatch.llm.kernels.words import (
    LOWER_CASE_TABLE,
    Words,
    hash_words,
    lookup_indices,
    hash_windows,
)
from ebbwatch.llm.stop_words import STOP_WORDS

# UTF-8 leading bytes for each character class.
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "punctuation": b".,;:?'\"()-",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
}
_WORD_RATIOS = (
    "stop_words",
    "one_letter_words",
    "stutters",
    "top_word",
    "repeated_words",
)
STATISTICS = (
    "log_words",
    "log_word_length",
    *_CHARACTER_CLASSES,
    *_WORD_RATIOS,
    "repeated_trigrams",
)

_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHARACTER_CLASSES.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_STOP_WORD_HASHES = hash_words(sorted(STOP_WORDS))


def text_statistics(texts: pa.Array) -> pa.Array:
    """Compute the ``STATISTICS`` feature vector of each text, or null if it has no words.

    Ratios are square-root transformed to stabilise variance across rare and common features.
    """
    words = Words.of(texts, LOWER_CASE_TABLE)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    word_text_ids = arrays.lengths_to_segment_ids(words.counts)
    counts = np.maximum(words.counts, 1)

    def mean_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_text_ids, values, len(texts)) / counts

    trigram_starts, trigram_text_ids = words.windows(3)
    word_repeats, top_word_repeats = _count_repeats(hashes, word_text_ids, len(texts))
    trigram_repeats, _ = _count_repeats(
        hash_windows(hashes, 3)[trigram_starts], trigram_text_ids, len(texts)
    )
    ratios = [
        *_character_class_ratios(texts).T,
        mean_by_text(lookup_indices(_STOP_WORD_HASHES, hashes) >= 0),
        mean_by_text(lengths == 1),
        mean_by_text(~arrays.is_run_start(hashes, word_text_ids)),
        top_word_repeats / counts,
        word_repeats / counts,
        trigram_repeats / counts,
    ]
    features = np.column_stack(
        [np.log(counts), np.log1p(mean_by_text(lengths)), *np.sqrt(ratios)]
    )
    rows = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(STATISTICS), features.ravel()
    )
    return rows.take(pa.array(np.arange(len(texts)), mask=words.counts == 0))


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.column_bytes(texts)
    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    num_classes = len(_CHARACTER_CLASSES) + 1
    bins = np.repeat(np.arange(len(texts)) * num_classes, np.diff(offsets))
    bins += class_ids
    counts = np.bincount(bins, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )[:, 1:]
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _count_repeats(
    hashes: np.ndarray, text_ids: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicate occurrences per text, both in total and for its most frequent hash."""
    text_bits = np.uint64(texts.bit_length())
    hash_bits = np.uint64(64) - text_bits
    keys = np.sort(text_ids.view(np.uint64) << hash_bits | hashes >> text_bits)
    offsets = arrays.run_offsets(keys)
    repeats = np.diff(offsets) - 1
    run_text_ids = (keys[offsets[:-1]] >> hash_bits).view(np.int64)
    max_repeats = np.zeros(texts, np.int64)
    np.maximum.at(max_repeats, run_text_ids, repeats)
    return np.bincount(run_text_ids, repeats, texts), max_repeats
