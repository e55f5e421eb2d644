"""Tests for encoding and decoding against ``sentencepiece`` and brute-force segmentation."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm.kernels.piece_codec import Decoder, Encoder
from ebbwatch.llm.kernels.piece_lattice import build_suffix_array
from ebbwatch.llm.piece_model import NORMAL, UNIGRAM, UNKNOWN, PieceModel
from ebbwatch.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm import corpus
from tests.llm.corpus import documents


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel.read(model_path)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@given(st.lists(st.sampled_from([1, 2, 60_000]), min_size=1, max_size=60))
@settings(deadline=None, database=None)
def test_suffix_array_is_sorted_up_to_max_depth(symbols):
    prefixes = [
        symbols[i : i + 16]
        for i in build_suffix_array(np.array(symbols, np.uint16), 16)
    ]
    assert prefixes == sorted(symbols[i : i + 16] for i in range(len(symbols)))


def test_encoding_matches_sentencepiece_on_random_pieces(model, library):
    rng = random.Random(1)
    pieces = [piece.replace("▁", " ") for piece in model.pieces]
    edge_cases = [
        " ",
        "  ",
        " " * 37,
        "\n",
        "\r",
        "\t",
        "▁",
        "\x00",
        "🫠",
        "a" * 9,
        "=" * 40,
        ".",
        "e",
    ]
    texts = [
        "".join(
            rng.choice(pieces if rng.random() < 0.7 else edge_cases)
            for _ in range(length)
        )
        for length in rng.choices(range(12), k=20_000)
    ]
    texts += [*pieces, *(" " * num_spaces + "x" for num_spaces in range(70))]
    assert Encoder(model).encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_decoding_matches_sentencepiece_on_random_ids(model, library):
    rng = random.Random(2)
    id_lists = [
        rng.choices(range(rng.choice([300, 32_000])), k=n % 6) for n in range(3000)
    ]
    assert Decoder(model).decode(pa.array(id_lists)).to_pylist() == list(
        map(library.decode, id_lists)
    )
    assert Decoder(model).decode(pa.array([[-1, None, 32_000]])).to_pylist() == [
        " ⁇ " * 3
    ]


def test_unigram_model_selects_highest_scoring_segmentation():
    # The vocabulary and its scores are synthetic test data.
    rng = random.Random(3)
    pieces = ["<unk>", "▁", "a", "b", "ab", "ba", "aa", "▁a", "▁ab", "bab", "abba"]
    scores = [-rng.uniform(1, 5) for _ in pieces]
    model = PieceModel(
        pieces, scores, [UNKNOWN, *[NORMAL] * 10], UNIGRAM, squeeze_spaces=True
    )

    def best_score(text):
        matches = [
            (piece, score)
            for piece, score in zip(pieces, scores)
            if text.startswith(piece)
        ]
        return max(
            (score + best_score(text[len(piece) :]) for piece, score in matches),
            default=0,
        )

    texts = ["a" + "".join(rng.choices("aabb ", k=12)) for _ in range(200)]
    *encoded, ids_with_unk = (
        Encoder(model).encode(pa.array([*texts, "b??b ?"])).to_pylist()
    )
    for text, ids in zip(texts, encoded, strict=True):
        normalised = "▁" + "▁".join(text.split())
        assert "".join(pieces[token_id] for token_id in ids) == normalised
        assert sum(scores[token_id] for token_id in ids) == pytest.approx(
            best_score(normalised)
        )
    assert ids_with_unk == [1, 3, 0, 3, 1, 0]


def test_rejects_model_with_pieces_spanning_word_boundaries():
    with pytest.raises(ValueError, match="no piece across words"):
        PieceModel(
            ["<unk>", "▁", "a", "a▁a"], [0.0] * 4, [UNKNOWN, NORMAL, NORMAL, NORMAL]
        )


def test_edge_case_documents_round_trip_in_dataframe(spark, model, library):
    long_text = corpus.generate_text(random.Random(4), 60_000)
    texts = [*corpus.EDGE_CASE_TEXTS * 2, long_text, long_text.replace(" ", ""), "a▁b"]
    docs = corpus.with_clashing_columns(
        documents(spark, ((None, text) for text in texts))
    )
    rows = decode_pieces(encode_pieces(docs, model).drop("text"), model).collect()
    expected = [None if text is None else library.encode(text) for text in texts]
    assert [row.token_ids for row in rows] == expected
    assert [row.n_tokens for row in rows] == [len(ids or []) for ids in expected]
    assert [row.text for row in rows] == [*texts[:-1], "a b"]
    assert [row.round_trips for row in rows] == [text != "a▁b" for text in texts]
    assert corpus.preserves_colliding_columns(rows)
    assert encode_pieces(docs.limit(0), model).collect() == []
