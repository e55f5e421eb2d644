"""Cross-document substring deduplication with a count-min sketch prefilter.

Most word windows in a corpus are unique. The first pass counts all windows in a count-min sketch,
which may overestimate but never underestimates. The second pass groups only the candidate
duplicates, exactly, and finds the earliest document for each. Each block then removes the candidate
windows from all other documents. The text is shuffled once, and that shuffle is read three times.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.execution import with_join_hint, checkpoint
from ebbwatch.llm.count_min import BLOCK, SHARD, CountMinSketch
from ebbwatch.llm.frames import DOC_ID, INPUT_ROW, TEXT, input_row, restore_input
from ebbwatch.llm.kernels.repeats import RANK, WindowBlock, select_earliest_claims
from ebbwatch.session import parallelism

_MAX_RANK = 2**63 - 1
# Ids with more rows than this are salted across all blocks to avoid skew.
_MAX_COLOCATED_ROWS = 8
_CLAIMS_SCHEMA = (
    f"{BLOCK} long, {SHARD} long, fingerprints binary, ranks binary, places binary"
)
_RESULTS_SCHEMA = (
    f"{TEXT} string, n_words long, n_removed long,"
    " removed_spans array<struct<first_word: long, n_words: long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    depth: int = 2,
    counters_per_word: float = 4,
) -> DataFrame:
    """Remove words covered by a window that also occurs in a document with a smaller ``doc_id``.

    Words are compared without normalisation, and windows are matched on the original input.
    ``text`` is replaced by the remaining text, with its whitespace preserved. Adds ``n_words``,
    ``n_removed`` and ``removed_spans`` (zero-based input word offsets). No rows are added or dropped.

    Null text stays null and has no words. Texts shorter than a window and repeats within a single
    document are unchanged. Rows sharing a ``doc_id`` are not deduplicated against each other, and a
    null ``doc_id`` sorts last. Long texts are never truncated.

    Args:
        docs: DataFrame with an integer ``doc_id`` and ``text``.
        window_words: Window length in words.
        depth: Number of rows in the sketch.
        counters_per_word: Sketch width per word. Like ``depth``, it affects how many windows
            reach the exact pass, but not the result. The defaults give a 5% false positive rate.
    """
    if window_words < 1 or depth < 1:
        raise ValueError("window_words and depth must be at least 1.")
    sketch, blocks = partition_into_blocks(docs, depth, counters_per_word)

    def get_window_keys(rows: pa.Table) -> np.ndarray:
        return WindowBlock(rows, window_words).keys

    def build_claims(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = WindowBlock(rows, window_words)
        candidates = block.suspects(sketch.estimates(block.keys, responses) > 1)
        return block.claims(candidates, sketch.shards * sketch.depth)

    def resolve_claims(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield select_earliest_claims(batches)

    def deduplicate(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = WindowBlock(rows, window_words)
        candidates = block.suspects(sketch.estimates(block.keys, responses) > 1)
        return block.without_lost_windows(candidates, responses["places"])

    counters = sketch.merged_counters(blocks, get_window_keys)
    claims = (
        blocks.groupBy(BLOCK)
        .cogroup(counters.groupBy(BLOCK))
        .applyInArrow(build_claims, _CLAIMS_SCHEMA)
    )
    earliest_claims = claims.groupBy(SHARD).applyInArrow(
        resolve_claims, f"{BLOCK} long, places binary"
    )
    responses = counters.unionByName(earliest_claims, allowMissingColumns=True)
    result_schema = StructType.fromDDL(_RESULTS_SCHEMA)
    schema = StructType([blocks.schema[INPUT_ROW], *result_schema])
    deduped_df = (
        blocks.groupBy(BLOCK)
        .cogroup(responses.groupBy(BLOCK))
        .applyInArrow(deduplicate, schema)
    )
    return restore_input(
        deduped_df, docs.columns, {name: F.col(name) for name in result_schema.names}
    )


def partition_into_blocks(
    docs: DataFrame, depth: int, counters_per_word: float
) -> tuple[CountMinSketch, DataFrame]:
    """Return a sketch sized for the corpus, and each row's block, rank, text and other columns.

    Rows are assigned to blocks by id. Identical rows cannot be separated by value, so rows with a
    skewed id get a unique salt, which is checkpointed to stay stable across task retries.
    """
    df = docs.select(
        F.coalesce(F.col(DOC_ID).cast("long"), F.lit(_MAX_RANK)).alias(RANK),
        F.col(TEXT).alias(TEXT),
        input_row(name for name in docs.columns if name.lower() != TEXT),
    )
    is_skewed = F.count("*") > _MAX_COLOCATED_ROWS
    agg_exprs = F.sum(F.octet_length(TEXT)).alias("bytes"), is_skewed.alias("crowded")
    id_stats = checkpoint(df.groupBy(RANK).agg(*agg_exprs))
    text_bytes, has_skew = id_stats.select(F.sum("bytes"), F.bool_or("crowded")).first()
    num_tasks = parallelism(docs.sparkSession)
    sketch = CountMinSketch.sized_for(
        text_bytes or 0, num_tasks, depth, counters_per_word, ceiling=2
    )

    salted_df = df.withColumn("salt", F.lit(0).cast("long"))
    if has_skew:
        skewed_ids = with_join_hint(id_stats.filter("crowded").select(RANK))
        skewed_df = df.join(skewed_ids, RANK, "left_semi")
        salted_skewed_df = checkpoint(
            skewed_df.withColumn("salt", F.monotonically_increasing_id())
        )
        salted_df = salted_df.join(skewed_ids, RANK, "left_anti").unionByName(
            salted_skewed_df
        )
    return sketch, salted_df.select(sketch.block_of(RANK, "salt"), *df.columns)
