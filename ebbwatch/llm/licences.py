"""Detect licence texts and notices by template similarity, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.frames import TEXT, map_texts
from ebbwatch.llm.kernels.dice import TemplateIndex
from ebbwatch.llm.licence_templates import load_default_templates

MATCHES = "licence_matches"

_MATCHES_SCHEMA = "array<struct<licence: string, dice: double, start: long, end: long>>"


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Annotate each document with the licences detected anywhere in its ``text``.

    Case, punctuation, line wrapping and a few spelling variants are normalised. A passage matches
    the template with the highest Dice coefficient over word bigrams, provided it meets the
    threshold. A passage that ties between two licences matches neither, and matches do not overlap.

    Adds ``licence_matches`` (licence, dice, and zero-based start and end code point offsets, in
    text order), ``licences`` (sorted distinct names), and the ``licence`` and ``dice`` of the best
    match, with ties going to the first. If nothing matches, as for null or empty text, the arrays
    are empty and the other added columns are null. Rows are processed independently.

    Args:
        docs: DataFrame with a ``text`` column.
        templates: (licence, text) pairs. Defaults to ``load_default_templates()``.
        threshold: Minimum Dice coefficient, in (0, 1].
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1].")
    index = TemplateIndex(
        load_default_templates() if templates is None else templates, threshold
    )
    scanned_df = docs.withColumn(MATCHES, map_texts(TEXT, index.scan, _MATCHES_SCHEMA))
    names = F.col(MATCHES)["licence"]
    scores = F.col(MATCHES)["dice"]
    best_match_index = (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
    return scanned_df.withColumns(
        {
            "licences": F.array_sort(F.array_distinct(names)),
            "licence": F.get(names, best_match_index),
            "dice": F.array_max(scores),
        }
    )
