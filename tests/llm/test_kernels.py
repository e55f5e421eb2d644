"""Tests for shared array kernels, the distributed count-min sketch and connected components."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbwatch.execution import create_small_dataframe
from ebbwatch.llm.components import connected_components
from ebbwatch.llm.count_min import BLOCK, CountMinSketch
from ebbwatch.llm.kernels import arrays
from ebbwatch.llm.kernels.words import Words, slices
from tests.llm.corpus import split_words

TEXTS = st.lists(st.none() | st.text("ab \n\t\x00é ", max_size=40), max_size=8)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    pairs = set(zip(expected, words.hashes().tolist(), strict=True))
    assert (
        len(pairs) == len(set(expected)) == len({word_hash for _, word_hash in pairs})
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_slices_preserve_all_texts_without_splitting_them(texts):
    chunks = [chunk.to_pylist() for chunk in slices(pa.array(texts, pa.string()), 20)]
    assert sum(chunks, []) == texts and all(chunks)


@given(
    st.lists(
        st.lists(st.integers(0, 2**58), min_size=1, max_size=5).map(sorted), max_size=5
    )
)
@settings(deadline=None, database=None)
def test_delta_encoding_round_trip(segments):
    values = np.array(sum(segments, []), np.int64)
    offsets = arrays.lengths_to_offsets(
        np.array([len(segment) for segment in segments], np.int64)
    )
    decoded_values, decoded_offsets = arrays.delta_decode(
        arrays.delta_encode(values, offsets)
    )
    assert (
        decoded_values.tolist() == values.tolist()
        and decoded_offsets.tolist() == offsets.tolist()
    )


def test_sketch_never_underestimates_and_filters_most_unique_keys(spark):
    keys = [*range(6000), *range(300), *[7] * 3000]
    sketch = CountMinSketch.sized_for(
        6 * 6000, tasks=5, depth=2, counters_per_word=4, ceiling=10_000
    )
    keys_df = create_small_dataframe(spark, enumerate(keys), "id long, key long")
    blocks = keys_df.select(sketch.block_of("id"), "key")

    def extract_keys(table: pa.Table) -> np.ndarray:
        return table["key"].to_numpy().view(np.uint64)

    def estimate_counts(table: pa.Table, counters: pa.Table) -> pa.Table:
        return pa.table(
            {"key": table["key"], "n": sketch.estimates(extract_keys(table), counters)}
        )

    counters_by_block = sketch.merged_counters(blocks, extract_keys).groupBy(BLOCK)
    estimates_df = (
        blocks.groupBy(BLOCK)
        .cogroup(counters_by_block)
        .applyInArrow(estimate_counts, "key long, n long")
    )
    estimates = estimates_df.distinct().collect()
    counts = Counter(keys)
    assert len(estimates) == len(counts) and all(
        n >= counts[key] for key, n in estimates
    )
    assert 0 < sum(n > 1 for key, n in estimates if counts[key] == 1) < 0.08 * 6000


def test_connected_components_on_permuted_path_and_star_graphs(spark):
    path = np.random.default_rng(1).permutation(60).tolist()
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (5000, 5000),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    sizes = (
        components_df.groupBy("root")
        .agg(F.count_distinct("node"), F.count("*"))
        .collect()
    )
    assert sorted(map(tuple, sizes)) == [(0, 59, 59), (100, 300, 300)]
