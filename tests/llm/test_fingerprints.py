"""Tests for multiset hash fingerprints: equality, incremental updates and similarity."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ebbwatch.execution import create_small_dataframe
from ebbwatch.llm import fingerprints
from ebbwatch.llm.fingerprints import fingerprint, with_fingerprints
from tests.llm import corpus
from tests.llm.corpus import documents


def compute_fingerprints(spark, *texts):
    hashed_df = with_fingerprints(documents(spark, enumerate(texts)))
    return [row.fingerprint for row in hashed_df.collect()]


def evaluate_on_pairs(spark, pairs, build_expr):
    pairs_df = create_small_dataframe(spark, pairs, "one string, other string")
    return [
        row[0]
        for row in pairs_df.select(build_expr(F.col("one"), F.col("other"))).collect()
    ]


def test_fingerprint_ignores_paragraph_order_and_blank_lines_but_not_duplicates(spark):
    equivalent = compute_fingerprints(spark, "a b\nc", "c\na b", " c\r\n\n\ta b \n")
    distinct = compute_fingerprints(
        spark, "a b\nc", "a b\nc\nc", "b a\nc", "a b c", "A b\nc", "c\n" * 2**16
    )
    assert len(set(equivalent)) == 1 and len(set(distinct) - {"0" * 1024}) == 6


def test_dense_lanes_are_sums_of_digests(spark):
    paragraphs = ["é😀", "two", "two", *map(str, range(50))]
    digests = [
        hashlib.sha256(paragraph.encode()).hexdigest() for paragraph in paragraphs
    ]
    lane_sums = (
        sum(int(digest[i : i + 8], 16) for digest in digests) for i in range(0, 64, 8)
    )
    (actual,) = compute_fingerprints(spark, "\n".join(paragraphs))
    assert actual[:64] == "".join(f"{total % 2**32:08x}" for total in lane_sums)


def test_stored_fingerprint_supports_incremental_inserts_and_deletes(spark):
    def check_insert_and_delete(base_text, added_text):
        stored = fingerprints.from_hex(fingerprints.to_hex(fingerprint(base_text)))
        combined = fingerprint(F.concat_ws("\n", added_text, base_text))
        insert_matches = fingerprints.inserted(stored, added_text) == combined
        return insert_matches & (
            fingerprints.subtract_paragraphs(combined, added_text) == stored
        )

    assert all(
        evaluate_on_pairs(
            spark,
            [("a\nb", "c\na"), (None, "x"), ("x", None), ("", "")],
            check_insert_and_delete,
        )
    )


def test_similarity_reflects_paragraph_overlap(spark):
    def make_lines(start, stop):
        return "\n".join(map(str, range(start, stop)))

    pairs = [
        (make_lines(0, 20), make_lines(5, 25)),
        ("a\nb", "b\na"),
        ("a", "b"),
        ("a", ""),
        (None, " "),
    ]
    actual = evaluate_on_pairs(
        spark,
        pairs,
        lambda *texts: fingerprints.estimate_similarity(*map(fingerprint, texts)),
    )
    assert actual == [pytest.approx(0.6, abs=0.15), 1, 0, 0, 1]


@pytest.mark.parametrize(("paragraphs", "length"), [(1, 40), (1, 20_000), (2_000, 10)])
def test_similarity_detects_edits_across_document_sizes(spark, paragraphs, length):
    def make_text(changed_fraction):
        num_unchanged = paragraphs * length * (1 - changed_fraction)
        words = [
            f"old{n}" if n < num_unchanged else f"new{n}"
            for n in range(paragraphs * length)
        ]
        return "\n".join(
            " ".join(words[i : i + length]) for i in range(0, len(words), length)
        )

    pairs = [(make_text(0), make_text(0.25)), (make_text(0), make_text(1))]
    actual = evaluate_on_pairs(
        spark,
        pairs,
        lambda *texts: fingerprints.estimate_similarity(*map(fingerprint, texts)),
    )
    assert actual == pytest.approx([0.6, 0], abs=0.15)


def test_handles_edge_cases_without_shuffle_or_python_udfs(spark):
    docs = documents(spark, ((None, text) for text in corpus.EDGE_CASE_TEXTS * 2))
    hashed_df = with_fingerprints(corpus.with_clashing_columns(docs))
    rows = hashed_df.collect()
    assert [row.fingerprint for row in rows[:3]] == ["0" * 1024] * 3
    assert len({row.fingerprint for row in rows}) == len(corpus.EDGE_CASE_TEXTS) - 2
    assert (
        corpus.preserves_colliding_columns(rows)
        and with_fingerprints(docs.limit(0)).collect() == []
    )
    texts = spark.range(9).select(F.col("id").cast("string").alias("text"))
    plan = with_fingerprints(texts)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
