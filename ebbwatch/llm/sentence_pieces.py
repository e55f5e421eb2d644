"""Shuffle-free SentencePiece encoding and decoding using suffix-array matching.

Token ids match the ``sentencepiece`` library, which is not required on executors. As in that
library, U+2581 in the input is treated as a space, so it is not preserved by a round trip.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.frames import TEXT, map_texts_with_setup, with_struct_fields
from ebbwatch.llm.kernels.piece_codec import Decoder, Encoder
from ebbwatch.llm.piece_model import PieceModel

TOKEN_IDS = "token_ids"

# Larger slices have a higher share of duplicate words, which only need to be encoded once.
_SLICE_BYTES = 6 << 20
_DECODE_BATCH_SIZE = 256


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each full ``text``, adding ``token_ids`` and ``n_tokens`` without BOS or EOS tokens.

    Also adds ``round_trips``, which is true if the ids decode to exactly the input text. Empty text
    has no ids. Null text has null ids and 0 tokens, and round-trips. On tied scores, BPE merges the
    leftmost pair first and a unigram model prefers the longer final piece. Each row is encoded
    independently.
    """

    def make_kernel() -> Callable[[pa.Array], pa.Array]:
        encoder, decoder = Encoder(model), Decoder(model)

        def encode(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            round_trips = pc.equal(
                pa.concat_arrays(list(_decode_in_batches(decoder, ids))), texts
            ).fill_null(True)
            return pa.StructArray.from_arrays(
                [ids, round_trips], [TOKEN_IDS, "round_trips"]
            )

        return encode

    schema = f"struct<{TOKEN_IDS}: array<int>, round_trips: boolean>"
    encoded = map_texts_with_setup(TEXT, make_kernel, schema, _SLICE_BYTES)
    token_count = F.coalesce(F.array_size(TOKEN_IDS), F.lit(0)).cast("long")
    return with_struct_fields(docs, encoded, [TOKEN_IDS, "round_trips"]).withColumn(
        "n_tokens", token_count
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. A null array decodes to null.

    Control ids are skipped. Null and out-of-vocabulary ids decode as the unknown piece, and
    invalid byte sequences as U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for id_lists in batches:
            yield from _decode_in_batches(decoder, id_lists)

    return df.withColumn(TEXT, F.arrow_udf(decode, "string")(TOKEN_IDS))


def _decode_in_batches(decoder: Decoder, id_lists: pa.Array) -> Iterator[pa.Array]:
    for start in range(0, len(id_lists), _DECODE_BATCH_SIZE):
        yield decoder.decode(id_lists.slice(start, _DECODE_BATCH_SIZE))
