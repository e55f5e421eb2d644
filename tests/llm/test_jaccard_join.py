"""Tests for the size-aware Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from ebbwatch.llm.jaccard_join import (
    JaccardJoin,
    SizeClass,
    find_optimal_size_boundary,
    drop_near_duplicates,
)
from tests.llm import corpus
from tests.llm.corpus import documents, split_words


def extract_shingles(text, size):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(rows, size, threshold):
    sets = {
        doc_id: shingles
        for doc_id, text in sorted(rows)
        if (shingles := extract_shingles(text, size))
    }
    similarities = {
        (left, right): Fraction(
            len(sets[left] & sets[right]), len(sets[left] | sets[right])
        )
        for left, right in combinations(sets, 2)
        if 3 * min(len(sets[left]), len(sets[right]))
        > max(len(sets[left]), len(sets[right]))
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def find_connected_components(ids, edges):
    labels = {doc_id: doc_id for doc_id in ids}
    while any(labels[left] != labels[right] for left, right in edges):
        for left, right in edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


@pytest.fixture(scope="module")
def rows():
    """Generate near-duplicates around the threshold: edit chains, a large cluster, short and long texts."""
    rng = random.Random(5)

    def apply_random_edits(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            index = rng.randrange(len(words))
            words[index : index + rng.randint(0, 1)] = [rng.choice(["p", "q", "THE"])]
        return " ".join(words)

    texts = [*corpus.EDGE_CASE_TEXTS * 2, "One", "É", "é"]
    for length in (1, 2, 4, 5, 6, 8, 12, 20, 40, 40, 90, 300, 20_000):
        chain = [corpus.generate_text(rng, length)]
        for _ in range(2 if length > 1000 else 6):
            chain.append(
                apply_random_edits(
                    rng.choice(chain[-2:]), rng.randint(0, 1 + length // 35)
                )
            )
        texts += chain
    original = corpus.generate_text(rng, 70)
    texts += [apply_random_edits(original, rng.randint(0, 4)) for _ in range(110)]
    return list(zip(rng.sample(range(-900, 900), len(texts)), texts))


@pytest.mark.parametrize(
    "size, threshold, options",
    [
        (5, 0.75, {"chunk_sets": 6}),
        (5, 0.75, {"boundary": 100}),
        (2, 0.5, {"boundary": 10, "subset_size": 3, "chunk_sets": 30}),
    ],
)
def test_edges_and_components_match_brute_force_for_any_boundary(
    spark, rows, size, threshold, options
):
    join = JaccardJoin(documents(spark, rows), threshold, size, **options)
    edges = brute_force_similar_pairs(rows, size, threshold)
    components = find_connected_components(dict(rows), edges)
    expected = [
        (doc_id, len(extract_shingles(text, size)), components[doc_id])
        for doc_id, text in rows
    ]
    assert sorted(row[:3] for row in join.components().collect()) == sorted(expected)

    representatives = {row.representative_id for row in join.membership().collect()}
    expected_edges = [
        (*pair, float(similarity))
        for pair, similarity in edges.items()
        if {*pair} <= representatives
    ]
    assert sorted(map(tuple, join.links().collect())) == sorted(expected_edges)


def test_deduplication_uses_inclusive_threshold_and_handles_edge_cases(spark):
    three_shingles = "a b c d e f g"
    four_shingles = "a b c d e f g h"
    rows = [
        (1, three_shingles),
        (1, three_shingles),
        (2, four_shingles),
        (3, None),
        (4, None),
        (None, three_shingles),
        (5, "other"),
    ]
    docs = corpus.with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    results = deduplicated_df.collect()
    assert sorted(row.doc_id or 0 for row in results) == [0, 1, 3, 4, 5]
    assert (
        deduplicated_df.columns == docs.columns
        and corpus.preserves_colliding_columns(results)
    )


def test_components_preserve_duplicate_rows_and_merge_on_shared_id(spark):
    first = "a b c d e f g h"
    second = "s t u v w x y z"
    rows = [
        *[(1, first)] * 900,
        (2, first + " i"),
        (2, second),
        (3, "r " + second),
        (4, "alone"),
    ]
    actual = Counter(
        row[:3] for row in JaccardJoin(documents(spark, rows)).components().collect()
    )
    assert actual == {
        (1, 4, 1): 900,
        (2, 5, 1): 1,
        (2, 4, 1): 1,
        (3, 5, 1): 1,
        (4, 1, 4): 1,
    }


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().count() == 0


def test_size_boundary_depends_on_estimated_cost():
    large_sets = SizeClass(
        1000, subsets=3e6, prefix_shingles=25_000, list_entries=50_000
    )
    long_posting_lists = SizeClass(
        8, subsets=600, prefix_shingles=400, list_entries=200_000
    )
    assert (
        8 <= find_optimal_size_boundary([long_posting_lists, large_sets], 0.75) < 1000
    )
    assert (
        find_optimal_size_boundary(
            [long_posting_lists._replace(list_entries=400), large_sets], 0.75
        )
        == 0
    )
