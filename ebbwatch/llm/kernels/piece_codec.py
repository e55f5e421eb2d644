"""Encode Arrow batches of text as piece ids and decode them back to text."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm.kernels import arrays
from ebbwatch.llm.kernels.piece_lattice import BREAK, Lattice
from ebbwatch.llm.kernels.words import SPACE, slices
from ebbwatch.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)

_LATTICE_BYTES = 1 << 18
_UNKNOWN_TEXT = " ⁇ "
# Surrogates that the "surrogateescape" error handler produces for invalid UTF-8 bytes.
_INVALID_UTF8_BYTE = re.compile("[\udc80-\udcff]")


class Encoder:
    """Encodes text as piece ids.

    Pieces never cross word boundaries, so each distinct word in a batch is segmented only once.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._lattice = Lattice(model)
        self._unknown = list(model.kinds).index(UNKNOWN)
        self._byte_ids = np.array(
            [index for _, index in sorted(_byte_pieces(model))], np.int64
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the piece ids for each text, preserving nulls."""
        words, word_offsets = self._words(texts)
        distinct = words.dictionary_encode()
        parts = [
            self._encode_words(chunk)
            for chunk in slices(distinct.dictionary, _LATTICE_BYTES)
        ]
        ids_by_word = pa.chunked_array(parts, pa.list_(pa.int32())).combine_chunks()
        ids_by_word = ids_by_word.take(distinct.indices)
        offsets = ids_by_word.offsets.to_numpy()[word_offsets]
        return pa.ListArray.from_arrays(
            offsets, ids_by_word.values, mask=texts.is_null()
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split before each run of spaces; return the words and per-text offsets."""
        texts = pc.replace_substring(texts.cast(pa.binary()), SPACE_MARK, " ")
        if self._model.squeeze_spaces:
            texts = pc.replace_substring_regex(texts, " +", " ")
            texts = pc.ascii_trim(texts.view(pa.string()), " ").view(pa.binary())
        if self._model.dummy_prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, b""), texts, prefixed)
        data, offsets = arrays.column_bytes(texts)
        is_space = data == SPACE
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return arrays.to_binary_column(data, bounds), np.searchsorted(bounds, offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        decoded = [_decode_utf8(word) for word in words.to_numpy(zero_copy_only=False)]
        code_points = np.frombuffer(
            ("\n".join(decoded) + "\n").encode("utf-32-le"), np.uint32
        )
        bounds = arrays.lengths_to_offsets(np.fromiter(map(len, decoded), np.int64) + 1)
        is_word_end = np.zeros(len(code_points), bool)
        is_word_end[bounds[1:] - 1] = True
        symbols = np.where(is_word_end, BREAK, self._lattice.symbol_of[code_points])
        ids, starts = self._lattice.segment(symbols)
        ids = ids[~is_word_end[starts]]
        starts = starts[~is_word_end[starts]]
        ids, starts = self._with_fallback(ids, starts, code_points)
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, bounds), ids.astype(np.int32)
        )

    def _with_fallback(
        self, ids: np.ndarray, starts: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to out-of-vocabulary characters, or emit one unknown id per run."""
        is_oov = ids == self._lattice.no_piece
        if not len(self._byte_ids):
            continues_run = (
                is_oov & np.roll(is_oov, 1) & (np.diff(starts, prepend=-2) == 1)
            )
            return (
                np.where(is_oov, self._unknown, ids)[~continues_run],
                starts[~continues_run],
            )
        oov_chars = code_points[starts[is_oov]]
        widths = np.ones(len(ids), np.int64)
        widths[is_oov] += np.searchsorted([0x80, 0x800, 0x10000], oov_chars, "right")
        ids = np.repeat(ids, widths)
        utf8_bytes = np.frombuffer(
            oov_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[np.repeat(is_oov, widths)] = self._byte_ids[utf8_bytes]
        return ids, np.repeat(starts, widths)


class Decoder:
    """Decodes piece ids to text by concatenating the bytes of each piece."""

    def __init__(self, model: PieceModel) -> None:
        self._unknown = list(model.kinds).index(UNKNOWN)
        surfaces = [
            b"" if kind == CONTROL else piece.replace(SPACE_MARK, " ").encode()
            for piece, kind in zip(model.pieces, model.kinds, strict=True)
        ]
        surfaces[self._unknown] = _UNKNOWN_TEXT.encode()
        for byte, index in _byte_pieces(model):
            surfaces[index] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._has_dummy_prefix = [
            model.dummy_prefix and kind == NORMAL and piece.startswith(SPACE_MARK)
            for piece, kind in zip(model.pieces, model.kinds, strict=True)
        ]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Return the text for each list of piece ids, preserving nulls."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, piece_offsets = arrays.column_bytes(self._surfaces.take(ids))
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        bounds = piece_offsets[arrays.lengths_to_offsets(lengths)]
        first_nonempty = np.searchsorted(piece_offsets, bounds[:-1], "right") - 1
        texts = []
        for start, end, first in zip(
            bounds[:-1], bounds[1:], first_nonempty, strict=True
        ):
            skip_prefix = start < end and self._has_dummy_prefix[ids[first]]
            texts.append(_decode_utf8(data[start + skip_prefix : end].tobytes()))
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _byte_pieces(model: PieceModel) -> list[tuple[int, int]]:
    """Return (byte value, piece id) for each byte piece, such as ``<0x0A>``."""
    ids = (index for index, kind in enumerate(model.kinds) if kind == BYTE)
    return [(int(model.pieces[index][1:-1], 16), index) for index in ids]


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_UTF8_BYTE.sub("�", data.decode(errors="surrogateescape"))
