"""Exact, size-aware Jaccard similarity self-join on word shingles.

1. Exact duplicates are reduced to one representative.
2. A count-min sketch orders shingles by ascending frequency and identifies those that occur once.
   Most documents have too many unique shingles to reach the threshold and are pruned here.
3. The remaining sets get join keys: prefix subsets for small sets, inverted-list entries for large
   sets. The size boundary between the two is chosen to minimise the estimated cost.
4. The smallest ``doc_id`` with a given key is that key's *leader*. Each set is sent once to each of
   its leaders, so every similar pair shares a group and candidate pairs are never shuffled.
5. Groups are split into bounded chunks, and a task joins one *tile* (a pair of chunks) at a time.

The split into small and large sets follows Deng, Tao and Li, "Overlap Set Similarity Joins with
Theoretical Guarantees" (SIGMOD 2018).
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from fractions import Fraction
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.execution import with_join_hint, broadcast_if_small, checkpoint
from ebbwatch.functions.sql import quoted
from ebbwatch.functions.windows import first_per_key
from ebbwatch.llm.components import connected_components, with_root
from ebbwatch.llm.count_min import BLOCK, CountMinSketch
from ebbwatch.llm.frames import DOC_ID, TEXT
from ebbwatch.llm.kernels.set_join import (
    ShingleSet,
    SizeAwareJoin,
    Tile,
    build_shingle_sets,
)
from ebbwatch.session import parallelism

SIZE = "n_shingles"
COMPONENT = "component_id"
REPRESENTATIVE = "representative_id"

_CHUNK_SHINGLES = 500_000
_CHILD_CHUNKS = 64
# Approximate cost of shuffling one key, measured in inverted-list entries scanned within a task.
_KEY_COST = 200
_SIZE_CLASSES_PER_DOUBLING = 8
_ROWS_PER_BATCH = 256


class SizeClass(NamedTuple):
    """Aggregate statistics for a bucket of similarly sized sets."""

    largest: int
    subsets: float
    prefix_shingles: int
    list_entries: int


class JaccardJoin:
    """Find document pairs whose shingle sets meet a Jaccard similarity threshold.

    Each document is represented by the 64-bit hashes of its distinct shingles of ``shingle_words``
    words, with A-Z lowercased. A shorter text forms a single shingle. A text that is null or has no
    words has an empty set and matches nothing, not even its exact duplicates. The threshold is
    inclusive, and texts are never truncated.

    Only ``doc_id`` and ``text`` are read. Rows with a null ``doc_id`` cannot be referenced and are
    dropped. Duplicate rows are compared once but reported once per occurrence. Different texts with
    the same ``doc_id`` keep separate sets, and that id gets the matches of all of them.

    Args:
        docs: DataFrame with an integer ``doc_id`` column and a ``text`` column.
        threshold: Minimum Jaccard similarity for a match, in (0, 1].
        shingle_words: Number of words per shingle.
        subset_size: Number of shingles in each join key of a small set.
        boundary: Maximum size of a small set. Defaults to the size with the lowest estimated cost.
        chunk_sets: Approximate maximum number of sets per chunk. The last three arguments affect
            performance only, not the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        shingle_words: int = 5,
        subset_size: int = 2,
        boundary: int | None = None,
        chunk_sets: int = 256,
    ) -> None:
        if not 0 < threshold <= 1 or min(shingle_words, subset_size, chunk_sets) < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and the sizes must be at least 1."
            )
        rule = SizeAwareJoin(Fraction(threshold).limit_denominator(), subset_size)
        texts = docs.filter(F.col(DOC_ID).isNotNull()).select(
            F.col(DOC_ID).cast("long").alias(DOC_ID),
            F.unhex(F.sha2(F.coalesce(TEXT, F.lit("")), 256)).alias("digest"),
            F.col(TEXT).alias(TEXT),
        )
        self._documents = _with_representatives(texts)
        self._sets = _build_ordered_sets(
            texts, self._documents, rule, shingle_words, chunk_sets
        )
        active_sets = self._sets.filter(F.col("prefix") > 0)
        if boundary is None:
            boundary = find_optimal_size_boundary(
                _compute_size_classes(active_sets, subset_size), threshold
            )
        self.rule = replace(rule, boundary=boundary)
        weight = F.greatest(F.lit(1 / chunk_sets), F.col(SIZE) / _CHUNK_SHINGLES)
        self._active = active_sets.select(DOC_ID, SIZE, "shared")
        self._groups = checkpoint(
            _assign_leaders(self._active, self.rule).select(
                "leader", DOC_ID, weight.alias("weight")
            )
        )

    def membership(self) -> DataFrame:
        """Map each ``doc_id`` to ``representative_id``, the smallest id with the same text."""
        return self._documents.select(DOC_ID, REPRESENTATIVE)

    def links(self) -> DataFrame:
        """Return all matching representatives as ``left_id`` < ``right_id``, with ``jaccard``.

        The output is quadratic in the size of a near-duplicate cluster; ``components`` avoids this.
        """
        rule = self.rule

        def verify_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, tile in _read_tiles(batches, rule):
                ids, sizes = (
                    np.array([row[name] for row in rows]) for name in (DOC_ID, SIZE)
                )
                for probe, matches, overlaps in tile.links():
                    yield pa.record_batch(
                        {
                            "left_id": np.minimum(ids[matches], ids[probe]),
                            "right_id": np.maximum(ids[matches], ids[probe]),
                            "jaccard": overlaps
                            / (sizes[matches] + sizes[probe] - overlaps),
                        }
                    )

        tiles = self._with_sets(
            _build_unresolved_tiles(self._groups.withColumn("label", F.col(DOC_ID)))
        )
        pairs = tiles.mapInArrow(
            verify_candidates, "left_id long, right_id long, jaccard double"
        )
        return pairs.filter(F.col("left_id") < F.col("right_id")).distinct()

    def components(self) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` and ``representative_id`` for each document.

        The component id is the smallest ``doc_id`` in the connected component. Each chunk is first
        joined with its parent in a tree, which connects a near-duplicate cluster at linear cost.
        All chunk pairs that may still span different components are then joined, so no match is
        missed.
        """
        members = checkpoint(
            _assign_chunks(self._groups, "leader").withColumn("label", F.col(DOC_ID))
        )
        forest = connected_components(self._merges(_build_tree_tiles(members)))
        large_group_members = members.filter(F.col("chunks") > 2).select(
            *self._groups.columns
        )
        if large_group_members.count():
            labelled = checkpoint(
                with_root(large_group_members, forest, DOC_ID, "label")
            )
            new_edges = checkpoint(self._merges(_build_unresolved_tiles(labelled)))
            if new_edges.count():
                forest = connected_components(forest.union(new_edges))

        text_components = with_root(
            self._sets.select(DOC_ID, "digest", SIZE), forest, DOC_ID, COMPONENT
        )
        documents = self._documents.join(
            text_components.drop(DOC_ID).hint("merge"), "digest"
        )
        component = F.when(F.col(SIZE) > 0, F.col(COMPONENT)).otherwise(F.col(DOC_ID))
        return documents.select(
            DOC_ID, SIZE, component.alias(COMPONENT), REPRESENTATIVE
        )

    def _with_sets(self, tiles: DataFrame) -> DataFrame:
        return (
            tiles.join(self._active.hint("merge"), DOC_ID)
            .repartition(parallelism(tiles.sparkSession), "leader", "tile")
            .sortWithinPartitions("leader", "tile", "label")
        )

    def _merges(self, tiles: DataFrame) -> DataFrame:
        """Return the label pairs merged within each tile, fewer than one pair per member."""
        rule = self.rule

        def merge_labels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, tile in _read_tiles(batches, rule):
                initial_labels = np.array([row["label"] for row in rows])
                labels, first_indices = np.unique(initial_labels, return_index=True)
                merged = tile.merged_labels(initial_labels)[first_indices]
                if (changed := merged != labels).any():
                    yield pa.record_batch(
                        {"label": labels[changed], "merged": merged[changed]}
                    )

        return self._with_sets(tiles).mapInArrow(
            merge_labels, "label long, merged long"
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep one copy of the document with the smallest ``doc_id`` in each component.

    All columns are preserved. Documents without words belong to no cluster and are kept, as are
    rows with a null ``doc_id``.
    """
    components = JaccardJoin(docs, threshold, shingle_words).components()
    duplicates = checkpoint(
        components.groupBy(DOC_ID)
        .agg(
            F.bool_or(F.col(COMPONENT) == F.col(DOC_ID)).alias("leads"),
            F.count("*").alias("rows"),
        )
        .filter(~F.col("leads") | (F.col("rows") > 1))
    )
    deduplicated = docs.join(
        with_join_hint(duplicates.select(DOC_ID)), DOC_ID, "left_anti"
    )
    if (repeated_root_ids := duplicates.filter("leads").select(DOC_ID)).count():
        root_rows = docs.join(with_join_hint(repeated_root_ids), DOC_ID, "left_semi")
        deduplicated = deduplicated.union(root_rows.dropDuplicates([DOC_ID, TEXT]))
    return deduplicated.select(*map(quoted, docs.columns))


def find_optimal_size_boundary(
    size_classes: Sequence[SizeClass], threshold: float
) -> int:
    """Return the size that minimises subset cost below it plus inverted-list cost above it."""

    def estimate_cost(boundary: int) -> float:
        n_keys = sum(
            bucket.subsets for bucket in size_classes if bucket.largest <= boundary
        )
        indexed = [
            bucket
            for bucket in size_classes
            if bucket.largest >= threshold * (boundary + 1)
        ]
        n_keys += sum(bucket.prefix_shingles for bucket in indexed)
        return _KEY_COST * n_keys + sum(bucket.list_entries for bucket in indexed)

    candidates = {bucket.largest for bucket in size_classes}
    candidates |= {math.floor(bucket.largest / threshold) for bucket in size_classes}
    return min(sorted({0, *candidates}), key=estimate_cost)


def _with_representatives(texts: DataFrame) -> DataFrame:
    documents = checkpoint(
        texts.select(DOC_ID, "digest", F.octet_length(TEXT).alias("bytes"))
    )
    representatives = checkpoint(
        documents.groupBy("digest").agg(F.min(DOC_ID).alias(REPRESENTATIVE))
    )
    return checkpoint(documents.join(representatives.hint("merge"), "digest"))


def _distinct_texts(texts: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per representative, shuffling only those that have duplicate rows."""
    join_keys = [DOC_ID, "digest"]
    is_representative = F.col(DOC_ID) == F.col(REPRESENTATIVE)
    counts = documents.filter(is_representative).groupBy(join_keys).count()
    duplicate_keys = checkpoint(counts.filter(F.col("count") > 1).select(join_keys))
    non_representatives = documents.filter(~is_representative).select(join_keys)
    unique_rows = texts.join(
        broadcast_if_small(non_representatives.union(duplicate_keys), 8),
        join_keys,
        "left_anti",
    )
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicate_rows = texts.join(
        with_join_hint(duplicate_keys, 8), join_keys, "left_semi"
    )
    return unique_rows.unionByName(
        checkpoint(first_per_key(duplicate_rows, ["digest"], [DOC_ID]))
    )


def _build_ordered_sets(
    texts: DataFrame,
    documents: DataFrame,
    rule: SizeAwareJoin,
    shingle_words: int,
    chunk_sets: int,
) -> DataFrame:
    """Checkpoint one row per distinct text, with its shared shingles if a match is possible."""
    is_representative = F.col(DOC_ID) == F.col(REPRESENTATIVE)
    text_bytes = (
        documents.filter(is_representative).select(F.sum("bytes")).first()[0] or 0
    )
    n_tasks = parallelism(texts.sparkSession)
    sketch = CountMinSketch.sized_for(
        text_bytes, n_tasks, depth=1, counters_per_word=8, ceiling=2**40
    )
    blocks = _distinct_texts(texts, documents).select(sketch.block_of("digest"), "*")

    def extract_shingles(rows: pa.Table) -> np.ndarray:
        return np.concatenate(build_shingle_sets(rows[TEXT], shingle_words))

    def sort_by_frequency(rows: pa.Table, counters: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(rows[TEXT], shingle_words)
        estimates = sketch.estimates(np.concatenate(shingle_sets), counters)
        records = []
        for row, shingles in zip(
            rows.select([DOC_ID, "digest"]).to_pylist(), shingle_sets, strict=True
        ):
            other_doc_counts = estimates[: len(shingles)] - 1
            estimates = estimates[len(shingles) :]
            n_shared = int(np.count_nonzero(other_doc_counts))
            prefix_length = rule.prefix_length(len(shingles), n_shared)
            shared_indices = (
                np.argsort(other_doc_counts, kind="stable")[-n_shared:]
                if prefix_length
                else np.zeros(0, int)
            )
            n_entries = int(
                np.minimum(
                    other_doc_counts[shared_indices[:prefix_length]], 2 * chunk_sets
                ).sum()
            )
            stats = {
                SIZE: len(shingles),
                "prefix": prefix_length,
                "list_entries": n_entries,
            }
            records.append(row | stats | {"shared": shingles[shared_indices].tobytes()})
        return pa.Table.from_pylist(records)

    counters = sketch.merged_counters(blocks, extract_shingles).groupBy(BLOCK)
    schema = f"{DOC_ID} long, digest binary, {SIZE} long, prefix long, list_entries long, shared binary"
    return checkpoint(
        blocks.groupBy(BLOCK).cogroup(counters).applyInArrow(sort_by_frequency, schema)
    )


def _compute_size_classes(active_sets: DataFrame, subset_size: int) -> list[SizeClass]:
    """Collect statistics per size class. Classes are log-scaled, so at most a few hundred exist."""
    n_subsets = math.prod((F.col("prefix") - i) / (i + 1) for i in range(subset_size))
    totals = active_sets.groupBy(
        F.floor(F.log2(SIZE) * _SIZE_CLASSES_PER_DOUBLING)
    ).agg(F.max(SIZE), F.sum(n_subsets), F.sum("prefix"), F.sum("list_entries"))
    return [SizeClass(*row[1:]) for row in totals.collect()]


def _assign_leaders(active_sets: DataFrame, rule: SizeAwareJoin) -> DataFrame:
    """Assign each set to the leader of every key that could be the first it shares with a match."""

    def generate_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_row_batches(batches):
            keys = [rule.keys(_row_to_member(row)) for row in rows]
            counts = [len(set_keys.hashes) for set_keys in keys]
            yield pa.record_batch(
                {
                    "key": np.concatenate([set_keys.hashes for set_keys in keys]).view(
                        np.int64
                    ),
                    DOC_ID: np.repeat([row[DOC_ID] for row in rows], counts),
                    SIZE: np.repeat([row[SIZE] for row in rows], counts),
                    "most_overlap": np.concatenate(
                        [set_keys.most_overlap for set_keys in keys]
                    ),
                }
            )

    numerator, denominator = rule.threshold.as_integer_ratio()
    max_overlap = F.col("most_overlap")
    size = F.col(SIZE)
    keys = active_sets.mapInArrow(
        generate_keys, f"key long, {DOC_ID} long, {SIZE} long, most_overlap long"
    )
    keys = checkpoint(keys.filter(max_overlap * denominator >= size * numerator))
    key_stats = checkpoint(
        keys.groupBy("key")
        .agg(
            F.min(DOC_ID).alias("leader"),
            F.min(SIZE).alias("smallest"),
            F.count("*").alias("sets"),
        )
        .filter(F.col("sets") > 1)
    )
    return (
        keys.join(key_stats.hint("merge"), "key")
        .filter(
            max_overlap * (numerator + denominator)
            >= (size + F.col("smallest")) * numerator
        )
        .select("leader", DOC_ID, SIZE)
        .distinct()
    )


def _assign_chunks(members: DataFrame, *group_cols: str) -> DataFrame:
    """Add each group's weight-based chunk count (``chunks``) and each member's ``chunk``."""
    chunk_counts = members.groupBy(*group_cols).agg(
        F.ceil(F.sum("weight")).alias("chunks")
    )
    large_groups = broadcast_if_small(chunk_counts.filter(F.col("chunks") > 1))
    members = members.join(large_groups, list(group_cols), "left").fillna({"chunks": 1})
    return members.withColumn("chunk", F.pmod(F.xxhash64(DOC_ID), "chunks"))


def _build_tree_tiles(members: DataFrame) -> DataFrame:
    """Arrange each group's chunks in a tree, and put chunk ``n`` and its parent in tile ``n``."""
    first_child = F.col("chunk") * _CHILD_CHUNKS + 1
    last_child = F.least(first_child + _CHILD_CHUNKS, F.col("chunks")) - 1
    children = F.when(first_child <= last_child, F.sequence(first_child, last_child))
    tiles = F.array_append(F.coalesce(children, F.array()), F.col("chunk"))
    return members.select("leader", F.explode(tiles).alias("tile"), DOC_ID, "label")


def _build_unresolved_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each chunk pair in a group that may contain more than one label.

    A label too large for one chunk gets dedicated chunks; the remaining labels are pooled.
    """
    weights = members.groupBy("leader", "label").agg(F.sum("weight").alias("total"))
    large_clusters = broadcast_if_small(weights.filter(F.col("total") > 1))
    pool_key = F.struct(
        F.when(F.col("total").isNotNull(), F.col("label")).alias("label")
    )
    pooled = members.join(large_clusters, ["leader", "label"], "left").withColumn(
        "pool", pool_key
    )
    chunked_members = checkpoint(
        _assign_chunks(pooled, "leader", "pool").select(
            "leader", F.struct("pool.label", "chunk").alias("part"), DOC_ID, "label"
        )
    )
    chunks = checkpoint(chunked_members.select("leader", "part").distinct())
    tiles = _build_chunk_pairs(chunks).select(
        "leader",
        F.xxhash64(F.to_json(F.array("part", "other"))).alias("tile"),
        F.explode(F.array_distinct(F.array("part", "other"))).alias("part"),
    )
    return chunked_members.join(tiles.hint("merge"), ["leader", "part"]).drop("part")


def _build_chunk_pairs(chunks: DataFrame) -> DataFrame:
    """Pair chunks by joining on pools first, to avoid generating pairs within a large cluster."""

    def get_pool_key(chunk_col: str) -> Column:
        return F.struct(F.col(chunk_col)["label"].alias("label"))

    right_chunks = chunks.select(
        "leader", get_pool_key("part").alias("pool"), F.col("part").alias("other")
    )
    pools = right_chunks.select("leader", "pool").distinct()
    is_unresolved = (get_pool_key("part") != F.col("pool")) | F.col(
        "pool.label"
    ).isNull()
    pairs = (
        chunks.join(pools, "leader")
        .filter(is_unresolved)
        .join(right_chunks, ["leader", "pool"])
    )
    return pairs.filter(F.col("part") <= F.col("other"))


def _iter_row_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _row_to_member(row: dict) -> ShingleSet:
    return ShingleSet(row[SIZE], np.frombuffer(row["shared"], np.uint64))


def _read_tiles(
    batches: Iterable[pa.RecordBatch], rule: SizeAwareJoin
) -> Iterator[tuple[list[dict], Tile]]:
    rows = (row for batch in _iter_row_batches(batches) for row in batch)
    for _, group in groupby(rows, itemgetter("leader", "tile")):
        if len(members := list(group)) > 1:
            yield members, Tile(rule, [_row_to_member(row) for row in members])
