"""Jobs that run each corpus operator on its full input table with default settings.

``data_dir`` contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.execution import checkpoint
from ebbwatch.llm.frames import DOC_ID, SOURCE, TEXT, word_count, split_words
from ebbwatch.llm.html_extraction import extract_main_text
from ebbwatch.llm.jaccard_join import JaccardJoin
from ebbwatch.llm.licences import MATCHES, scan_licences
from ebbwatch.llm.masked_lm import train_masked_model
from ebbwatch.llm.mixing import COPIES, assign_cyclic_weights, mix_sources
from ebbwatch.llm.piece_model import PieceModel
from ebbwatch.llm.quality import QualityModel, fit_quality_model
from ebbwatch.llm.sentence_pieces import TOKEN_IDS, encode_pieces
from ebbwatch.llm.substring_dedup import remove_repeated_passages
from ebbwatch.llm.top_k import QUERY_ID, VEC_ID, VECTOR, quantise, top_k_search
from ebbwatch.sources.tables import read_table

DOCUMENTS = "documents"
LABELS = "labels"
SOURCE_WEIGHTS = (5, 2, 1)

_PIECE_MODEL_FILE = "piece_bpe_32k.model"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words sampled per document for a mix of 150% of the corpus, up to two copies each."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    doc_sizes = checkpoint(docs.select(DOC_ID, SOURCE, word_count(TEXT).alias("size")))
    mixed = mix_sources(
        doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS), size=F.col("size")
    )
    return mixed.select(
        DOC_ID, "size", "source_size", "target", "taken", SOURCE, "rate", COPIES
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, DOCUMENTS)).components()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    scored = fit_default_quality_model(spark, docs, data_dir).score(docs)
    return scored.select(DOC_ID, _is_held_out().alias("held_out"), "score", "predicted")


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents and return their pseudo-log-likelihoods."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return train_masked_model(docs).score(docs)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", TEXT, "n_chars")


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence texts and notices in each document."""
    scanned = scan_licences(read_table(spark, data_dir, DOCUMENTS))
    return scanned.select(DOC_ID, "licence", "dice", "licences", MATCHES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen passages, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, DOCUMENTS).select(DOC_ID, TEXT)
    )
    digest = F.sha2(F.array_join(split_words(TEXT), " "), 256)
    return deduplicated.select(
        DOC_ID, "n_words", "n_removed", digest.alias("kept_sha256")
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_pieces(
        read_table(spark, data_dir, DOCUMENTS), load_piece_model(model_path)
    )
    return encoded.select(DOC_ID, "n_tokens", TOKEN_IDS, "round_trips")


def nearest_vectors(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Return the top 10 embeddings by inner product for each query, excluding self-matches.

    The queries are the embeddings whose ``vec_id`` is a multiple of ``query_every``.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(VEC_ID, quantise(F.col("embedding")).alias(VECTOR))
    queries = vectors.filter(F.col(VEC_ID) % query_every == 0).withColumnRenamed(
        VEC_ID, QUERY_ID
    )
    return top_k_search(queries, vectors)


def fit_default_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality classifier, holding out a quarter of the labels for evaluation."""
    return fit_quality_model(
        docs, read_table(spark, data_dir, LABELS).filter(~_is_held_out())
    )


def load_piece_model(model_path: str | None = None) -> PieceModel:
    """Load the SentencePiece model at ``model_path``, or the default model in TOKENIZER_DIR."""
    return PieceModel.read(model_path or _get_default_piece_model_path())


def get_default_piece_model_digest() -> str:
    """Return the SHA-256 hex digest of the default SentencePiece model file."""
    return hashlib.sha256(
        Path(_get_default_piece_model_path()).read_bytes()
    ).hexdigest()


def _get_default_piece_model_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Give the path of a SentencePiece model, or set TOKENIZER_DIR."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], _PIECE_MODEL_FILE)


def _is_held_out() -> Column:
    return F.crc32(F.col(DOC_ID).cast("string").cast("binary")) % 4 == 2
