"""Exact top-k inner-product search using branch and bound on one ball tree per shard.

Candidates are hash-partitioned into shards of bounded size, and each shard's tree is built once.
Every query searches all shards, starting from a hash of its id, in rounds that grow fourfold. After
each round, its current k-th score becomes the pruning threshold for the remaining shards, which
return only better matches: about ``4k`` rows per query per round, regardless of the shard count.
"""

import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.execution import checkpoint
from ebbwatch.llm.kernels.ball_tree import (
    NO_ID,
    NO_SCORE,
    BallTree,
    TopKBuffer,
    as_matrix,
)
from ebbwatch.session import parallelism

VEC_ID = "vec_id"
QUERY_ID = "query_id"
VECTOR = "vector"

_WAVE_GROWTH = 4
_HITS_SCHEMA = f"{QUERY_ID} long, {VEC_ID} long, score long"
# Below this squared norm, inner products cannot overflow a long.
_MAX_SQUARED_NORM = 9.2e18


def quantise(embedding: Column, scale: int = 1024) -> Column:
    """Quantise each component ``x`` to ``floor(scale * x)``.

    Returns null if the vector is null, contains a null or non-finite component, or has a norm large
    enough for its scores to overflow a long.
    """
    scaled = F.transform(embedding, lambda component: component.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    quantised = F.transform(scaled, lambda value: F.floor(value))
    return F.when(squared_norm < _MAX_SQUARED_NORM, quantised)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    shard_rows: int = 32_768,
    block_queries: int = 8_192,
    leaf_size: int = 128,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ranks start at 1, with ties broken by the smaller ``vec_id``. A query with fewer than ``k``
    candidates returns all of them, or no rows if there are none. Rows with a null id, vector or
    component are dropped. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors
    are zero-padded. Other columns are not read.

    Args:
        queries: DataFrame with ``query_id`` and an integer ``vector``, e.g. from ``quantise``.
        candidates: DataFrame with ``vec_id`` and an integer ``vector``.
        k: Number of results per query.
        skip_own_id: Whether to exclude the candidate with the same id as the query.
        shard_rows: Approximate number of candidates a task holds at a time.
        block_queries: Approximate number of queries a task processes at a time.
        leaf_size: Maximum points per leaf. The last three arguments affect only performance.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = _deduplicate_valid_vectors(queries, QUERY_ID)
    candidates = _deduplicate_valid_vectors(candidates, VEC_ID)
    query_count = queries.count()
    candidate_count = candidates.count()
    # Use smaller shards to increase parallelism, as long as each tree stays a few levels deep.
    min_shards = min(
        parallelism(queries.sparkSession), candidate_count // (4 * leaf_size)
    )
    num_shards = max(math.ceil(candidate_count / shard_rows), min_shards, 1)
    trees = _build_trees(candidates, num_shards, leaf_size)

    rank_window = Window.partitionBy(QUERY_ID).orderBy(F.desc("score"), VEC_ID)
    top_k = queries.sparkSession.createDataFrame([], f"{_HITS_SCHEMA}, rank int").limit(
        0
    )
    num_searched = 0
    while num_searched < num_shards:
        round_size = min(
            max(_WAVE_GROWTH * num_searched, _WAVE_GROWTH), num_shards - num_searched
        )
        thresholds = top_k.filter(F.col("rank") == k).drop("rank")
        steps = F.explode(
            F.sequence(F.lit(num_searched), F.lit(num_searched + round_size - 1))
        ).alias("step")
        shard = (
            _hash_bucket(QUERY_ID, "shard", num_shards) + F.col("step")
        ) % num_shards
        probes = queries.join(thresholds, QUERY_ID, "left").select("*", steps)
        probes = probes.withColumn("shard", shard).drop("step")
        num_blocks = max(
            math.ceil(query_count * round_size / num_shards / block_queries), 1
        )
        hits = _search_trees(trees, probes, num_blocks, k, skip_own_id)
        ranked = (
            top_k.drop("rank")
            .union(hits)
            .withColumn("rank", F.row_number().over(rank_window))
        )
        top_k = checkpoint(ranked.filter(F.col("rank") <= k))
        num_searched = num_searched + round_size
    return top_k.select(QUERY_ID, "rank", VEC_ID, "score")


def _hash_bucket(key: str, salt: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(num_buckets))


def _deduplicate_valid_vectors(df: DataFrame, key: str) -> DataFrame:
    df = df.select(
        F.col(key).cast("long").alias(key),
        F.col(VECTOR).cast("array<long>").alias(VECTOR),
    )
    valid_df = df.filter(
        F.col(key).isNotNull() & F.forall(VECTOR, lambda value: value.isNotNull())
    )
    return checkpoint(valid_df.groupBy(key).agg(F.min(VECTOR).alias(VECTOR)))


def _build_trees(candidates: DataFrame, num_shards: int, leaf_size: int) -> DataFrame:
    def build_tree(rows: pa.Table) -> pa.Table:
        tree = BallTree.build(
            rows[VEC_ID].to_numpy(), as_matrix(rows[VECTOR]), leaf_size
        )
        return pa.table(
            {"shard": rows["shard"][:1], "tree": [pickle.dumps(vars(tree))]}
        )

    sharded = candidates.withColumn("shard", _hash_bucket(VEC_ID, "shard", num_shards))
    return checkpoint(
        sharded.groupBy("shard").applyInArrow(build_tree, "shard long, tree binary")
    )


def _search_trees(
    trees: DataFrame, probes: DataFrame, num_blocks: int, k: int, skip_own_id: bool
) -> DataFrame:
    """Search each tree by query block, using ``score`` and ``vec_id`` as pruning thresholds."""

    def search_block(tree_rows: pa.Table, queries: pa.Table) -> pa.Table:
        query_ids = queries[QUERY_ID].to_numpy()
        threshold_scores = queries["score"].fill_null(NO_SCORE).to_numpy()
        threshold_ids = queries[VEC_ID].fill_null(NO_ID).to_numpy()
        top_k = TopKBuffer(threshold_scores, threshold_ids, k)
        if len(tree_rows) and len(queries):
            tree = BallTree(**pickle.loads(tree_rows["tree"][0].as_py()))
            vectors = as_matrix(queries[VECTOR], tree.points.shape[1])
            tree.search(vectors, query_ids if skip_own_id else None, top_k)
        is_hit = (top_k.scores != threshold_scores[:, None]) | (
            top_k.ids != threshold_ids[:, None]
        )
        hit_query_ids = np.repeat(query_ids, is_hit.sum(axis=1))
        return pa.table(
            {
                QUERY_ID: hit_query_ids,
                VEC_ID: top_k.ids[is_hit],
                "score": top_k.scores[is_hit],
            }
        )

    block_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1)))
    grouped_trees = trees.withColumn("block", block_ids).groupBy("shard", "block")
    queries = probes.withColumn("block", _hash_bucket(QUERY_ID, "block", num_blocks))
    return grouped_trees.cogroup(queries.groupBy("shard", "block")).applyInArrow(
        search_block, _HITS_SCHEMA
    )
