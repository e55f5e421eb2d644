"""Additive document fingerprints: a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to a wide vector, and a fingerprint is the lane-wise sum of those vectors
modulo 2**32. Paragraph order therefore does not matter, and a paragraph can be inserted or deleted
without reading the others. Only column expressions are used, with no shuffle or Python UDF.

The first eight lanes of a paragraph's vector hold its SHA-256 digest and determine equality. The
other 120 form a sketch for similarity estimation: each shingle (a word and the four before it in
the paragraph) adds 1 or -1 to one lane. The hash protects against accidental collisions, not
adversarial ones.

A paragraph is a line with leading and trailing whitespace trimmed. Blank lines are ignored, and
duplicate lines count once per occurrence. Null, empty and blank texts have an all-zero fingerprint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.frames import TEXT

DIGEST_LANES = 8
SKETCH_LANES = 120
SHINGLE_WORDS = 5

_LANE_DIGITS = 8
_LANE_MASK = 16**_LANE_DIGITS - 1
_WHITESPACE_CHARS = " \t\v\f\r"


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a hex ``fingerprint`` of each full ``text``. Rows are processed independently."""
    return docs.withColumn("fingerprint", to_hex(fingerprint(F.col(TEXT))))


def fingerprint(text: Column) -> Column:
    """Compute a text's fingerprint as an array of longs, one per lane."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    paragraphs = F.array_remove(
        F.transform(lines, lambda line: F.btrim(line, F.lit(_WHITESPACE_CHARS))), ""
    )
    sums = F.concat(_digest_sums(paragraphs), _sketch_sums(paragraphs))
    return F.transform(sums, lambda lane: lane.bitwiseAND(_LANE_MASK))


def inserted(lanes: Column, text: Column) -> Column:
    """Return the fingerprint after adding the paragraphs of ``text`` anywhere in the document."""
    return F.zip_with(
        lanes, fingerprint(text), lambda a, b: (a + b).bitwiseAND(_LANE_MASK)
    )


def subtract_paragraphs(lanes: Column, text: Column) -> Column:
    """Return the fingerprint after removing the paragraphs of ``text`` from the document."""
    return F.zip_with(
        lanes, fingerprint(text), lambda a, b: (a - b).bitwiseAND(_LANE_MASK)
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' shingles from their fingerprints.

    Uses the Tanimoto coefficient of the sketches, so repeated shingles carry more weight. The
    standard error is about 0.05 at any text length. Equal fingerprints score 1, and an empty text
    scores 0 against a non-empty one.
    """
    sketches = _signed_sketch(left), _signed_sketch(right)
    dot_product = _array_sum(F.zip_with(*sketches, lambda a, b: a * b))
    squared_distance = _array_sum(F.zip_with(*sketches, lambda a, b: (a - b) * (a - b)))
    estimate = F.greatest(
        F.try_divide(dot_product, dot_product + squared_distance), F.lit(0.0)
    )
    return F.when(left == right, 1.0).when(left != right, estimate)


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as a lowercase hex string with eight digits per lane."""
    digits = F.transform(lanes, lambda lane: F.lpad(F.hex(lane), _LANE_DIGITS, "0"))
    return F.lower(F.array_join(digits, ""))


def from_hex(digits: Column) -> Column:
    """Decode a hex fingerprint into an array of lanes."""
    return F.transform(
        F.regexp_extract_all(digits, F.lit(f".{{{_LANE_DIGITS}}}"), 0), _number
    )


def _digest_sums(paragraphs: Column) -> Column:
    def add_digest(acc: Column, digest: Column) -> Column:
        starts = range(1, DIGEST_LANES * _LANE_DIGITS, _LANE_DIGITS)
        lane_values = (
            _number(F.substring(digest, start, _LANE_DIGITS)) for start in starts
        )
        return F.array(*(acc[lane] + value for lane, value in enumerate(lane_values)))

    digests = F.transform(paragraphs, lambda paragraph: F.sha2(paragraph, 256))
    return F.aggregate(
        digests, F.array_repeat(F.lit(0).cast("long"), DIGEST_LANES), add_digest
    )


def _sketch_sums(paragraphs: Column) -> Column:
    """Sum the +1 and -1 shingle contributions for each lane using a single sort.

    A shingle in lane ``n`` is encoded as ``4n + 1`` or ``4n + 3``, depending on its sign. The codes
    are sorted with the even numbers as sentinels, so the gap between adjacent sentinels gives a
    count.
    """

    def encode_shingles(words: Column) -> Column:
        def encode_shingle(word: Column, index: Column) -> Column:
            preceding_words = (
                F.get(words, index - offset) for offset in range(1, SHINGLE_WORDS)
            )
            return F.pmod(
                F.hash(word, *preceding_words), F.lit(4 * SKETCH_LANES)
            ).bitwiseOR(1)

        return F.transform(words, encode_shingle)

    def compute_lane_sums(boundaries: Column) -> Column:
        midpoints = _step_two_sequence(1, 2 * SKETCH_LANES)
        return F.transform(
            midpoints,
            lambda i: 2 * boundaries[i] - boundaries[i - 1] - boundaries[i + 1],
        )

    word_lists = F.transform(paragraphs, lambda paragraph: F.split(paragraph, " "))
    shingle_codes = F.flatten(F.transform(word_lists, encode_shingles))
    sorted_codes = F.sort_array(
        F.concat(shingle_codes, _step_two_sequence(0, 4 * SKETCH_LANES))
    )
    positions = F.transform(
        sorted_codes, lambda code, i: F.when(code % 2 == 0, i).otherwise(-1)
    )
    # Pass the sentinel positions as a lambda argument so they are evaluated once, not per lane.
    return F.transform(F.array(F.array_remove(positions, -1)), compute_lane_sums)[
        0
    ].cast("array<long>")


def _signed_sketch(lanes: Column) -> Column:
    def to_signed(lane: Column) -> Column:
        return (
            F.when(lane > _LANE_MASK // 2, lane - _LANE_MASK - 1)
            .otherwise(lane)
            .cast("double")
        )

    return F.transform(F.slice(lanes, DIGEST_LANES + 1, SKETCH_LANES), to_signed)


def _step_two_sequence(first: int, last: int) -> Column:
    return F.sequence(F.lit(first), F.lit(last), F.lit(2))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _number(digits: Column) -> Column:
    return F.conv(digits, 16, 10).cast("long")
