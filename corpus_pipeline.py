"""Pipeline that turns raw documents into a mixed, tokenised training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve their input columns.
See each operator for how it handles nulls, empty texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.frames import (
    DOC_ID,
    INPUT_ROW,
    SOURCE,
    TEXT,
    input_row,
    restore_input,
)
from ebbwatch.llm.jaccard_join import drop_near_duplicates
from ebbwatch.llm.jobs import (
    DOCUMENTS,
    LABELS,
    SOURCE_WEIGHTS,
    load_piece_model,
    get_default_piece_model_digest,
    fit_default_quality_model,
)
from ebbwatch.llm.mixing import COPIES, assign_cyclic_weights, mix_sources
from ebbwatch.llm.sentence_pieces import encode_pieces
from ebbwatch.llm.substring_dedup import remove_repeated_passages
from ebbwatch.sources.store import OutputStore, fingerprint
from ebbwatch.sources.tables import read_table, get_table_fingerprint


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier fitted on ``labels``, including any with no words."""
    return fit_default_quality_model(spark, docs, sf_dir).accepted(docs)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document and drop documents that lose every word."""
    deduped_df = remove_repeated_passages(_wrap_input(docs, DOC_ID))
    retained_df = deduped_df.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    )
    updated_columns = {TEXT: F.col(TEXT), "n_chars": F.char_length(TEXT).cast("long")}
    return restore_input(retained_df, docs.columns, updated_columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero to two times with its original id."""
    mixed_df = mix_sources(
        _wrap_input(docs, DOC_ID, SOURCE), assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    resampled_df = mixed_df.select(
        INPUT_ROW, TEXT, F.explode(F.array_repeat(F.lit(0), F.col(COPIES)))
    )
    return restore_input(resampled_df, docs.columns, {TEXT: F.col(TEXT)})


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token ids and a flag for whether they round-trip to the original text."""
    return encode_pieces(docs, load_piece_model())


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", drop_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("sentence_pieces", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes Parquet, which the next one reads.

    Outputs go to ``output_dir``, or by default to a new directory under ``spark.checkpoint.dir``.
    An interrupted run resumes after its last completed stage, unless an input table or the
    tokeniser has changed.
    """
    store = OutputStore.open(spark, output_dir, "corpus")
    table_fingerprints = [
        get_table_fingerprint(spark, sf_dir, table) for table in (DOCUMENTS, LABELS)
    ]
    lineage_hash = fingerprint(table_fingerprints, get_default_piece_model_digest())
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        lineage_hash = fingerprint(lineage_hash, name)
        if not store.is_current(name, lineage_hash):
            store.write_table(name, stage(spark, docs, sf_dir), made_from=lineage_hash)
        docs = store.read(name)
    return docs


def _wrap_input(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select an operator's inputs and save the non-text columns in a struct it won't overwrite."""
    return docs.select(
        *required_columns,
        TEXT,
        input_row(name for name in docs.columns if name != TEXT)
    )
