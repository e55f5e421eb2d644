"""Tests for substring deduplication against a brute-force n-gram index."""

import random
from collections import Counter

import pytest

from ebbwatch.llm.substring_dedup import partition_into_blocks, remove_repeated_passages
from tests.llm import corpus
from tests.llm.corpus import documents, split_words


def find_duplicate_word_positions(rows, size):
    """Return each row's word positions covered by an n-gram from a document with a lower ID."""
    ngrams_by_row = []
    for _, text in rows:
        words = split_words(text)
        ngrams_by_row.append(
            [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        )
    min_doc_id = {}
    for (doc_id, _), ngrams in zip(rows, ngrams_by_row):
        min_doc_id.update(
            {ngram: min(min_doc_id.get(ngram, doc_id), doc_id) for ngram in ngrams}
        )
    return [
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if min_doc_id[ngram] < doc_id
            for j in range(size)
        }
        for (doc_id, _), ngrams in zip(rows, ngrams_by_row)
    ]


@pytest.mark.parametrize(
    "size, counters_per_word", [(13, 4), (3, 4), (3, 0.01), (1, 4)]
)
def test_deduplication_is_exact_regardless_of_sketch_width(
    spark, size, counters_per_word
):
    rng = random.Random(size)
    passages = [corpus.generate_text(rng, rng.randint(1, 30)) for _ in range(25)]
    texts = [
        rng.choice([" ", "\n", " \t "]).join(
            rng.choice([corpus.generate_text(rng, 9), *rng.sample(passages, 2), ""])
            for _ in range(rng.randint(1, 6))
        )
        for _ in range(150)
    ]
    texts += [*corpus.EDGE_CASE_TEXTS * 2, *[passages[0] * 9] * 80, "again " * 500]
    texts.append(corpus.generate_text(rng, 60_000) + " " + texts[3])
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    deduplicated = remove_repeated_passages(
        documents(spark, rows), size, 2, counters_per_word
    )
    results = {row.doc_id: row for row in deduplicated.collect()}
    assert len(results) == len(rows)
    for (doc_id, text), duplicates in zip(
        rows, find_duplicate_word_positions(rows, size)
    ):
        result, words = results[doc_id], split_words(text)
        assert (result.n_words, result.n_removed) == (len(words), len(duplicates))
        assert split_words(result.text) == [
            w for i, w in enumerate(words) if i not in duplicates
        ]
        assert {
            start + i for start, n in result.removed_spans for i in range(n)
        } == duplicates
        assert duplicates or result.text == text


def test_removal_preserves_line_breaks(spark):
    rows = [
        (1, "x y z"),
        (2, "a x y z\nb"),
        (3, "c\nx y z d"),
        (4, " x y z "),
        (5, "e\nx y z\nf"),
    ]
    deduplicated = remove_repeated_passages(documents(spark, rows), 3).orderBy("doc_id")
    assert [row.text for row in deduplicated.collect()] == [
        "x y z",
        "a\nb",
        "c\nd",
        "",
        "e\nf",
    ]


def test_duplicate_ids_tie_null_ids_sort_last_and_other_columns_are_preserved(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        *((1, f"a b w{n}") for n in range(9)),
        (None, "a b c"),
    ]
    docs = corpus.with_clashing_columns(documents(spark, rows))
    results = remove_repeated_passages(docs, 2).collect()
    assert len(results) == len(rows) and corpus.preserves_colliding_columns(results)
    assert [(row.doc_id, row.text) for row in results if row.n_removed] == [(None, "c")]


@pytest.mark.parametrize("crowded_id, left", [(2, "c d"), (None, "")])
def test_duplicate_rows_do_not_skew_blocks(spark, crowded_id, left):
    docs = documents(
        spark, [(1, "a b"), *[(crowded_id, "a b c d")] * 2000, (3, "c d e")]
    )
    _, blocks = partition_into_blocks(docs, 2, 4)
    assert (
        max(row_count for _, row_count in blocks.groupBy("block").count().collect())
        < 700
    )
    counts = Counter(
        (row.doc_id, row.text) for row in remove_repeated_passages(docs, 2).collect()
    )
    assert counts == {
        (1, "a b"): 1,
        (crowded_id, left): 2000,
        (3, "e" if left else "c d e"): 1,
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    results = remove_repeated_passages(documents(spark, rows)).collect()
    assert [tuple(row) for row in results] == [(*row, 0, 0, []) for row in rows]
