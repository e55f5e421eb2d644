"""Parsing of ensemble search JSON reports: ``{combination: {month: {metric: value}}}``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.schema import COMBINATION

REPORT_ID = "informe_id"

_DOCUMENT = "documento"
_END_SENTINEL = "end of document"
_METRICS_SCHEMA = "struct<ganancia_media_meseta: double, lista_i: array<string>>"


def parse_report_entries(reports_df: DataFrame, months: Sequence[int]) -> DataFrame:
    """Parse well-formed reports into one row per report and combination.

    Each month adds ``ganancia_<month>``, the plateau gain (null if missing or NaN), and
    ``modelos_<month>``, the models in the combination.
    """
    schema = ", ".join(f"`{month}` {_METRICS_SCHEMA}" for month in months)
    entries_df = reports_df.select(
        REPORT_ID, F.explode(_parse_combinations()).alias(COMBINATION, "json")
    )
    columns = {}
    for month in months:
        metrics = F.col("months")[str(month)]
        columns[f"ganancia_{month}"] = F.nanvl(
            metrics["ganancia_media_meseta"], F.lit(None)
        )
        columns[f"modelos_{month}"] = metrics["lista_i"]
    return (
        entries_df.withColumn("months", F.from_json("json", schema))
        .withColumns(columns)
        .drop("json", "months")
    )


def find_malformed_reports(reports_df: DataFrame) -> DataFrame:
    """Return the reports that are not a single complete JSON object, with the reason."""
    reason = F.when(F.col(_DOCUMENT).isNull(), "null").otherwise(
        "not one complete JSON object"
    )
    return reports_df.filter(_parse_combinations().isNull()).select(
        REPORT_ID, reason.alias("motivo")
    )


def _parse_combinations() -> Column:
    """Parse the document into a map from combination to JSON string, or null if it is malformed.

    ``from_json`` ignores trailing content after the first value. To detect it, the document is
    parsed as the first element of an array and accepted only if a sentinel immediately follows.
    """
    wrapped_json = F.concat(
        F.lit("["), F.col(_DOCUMENT), F.lit(f', {{"{_END_SENTINEL}": ""}}]')
    )
    parsed = F.from_json(wrapped_json, "array<map<string, string>>")
    has_sentinel = F.try_element_at(F.get(parsed, 1), F.lit(_END_SENTINEL)).isNotNull()
    return F.when(has_sentinel, F.get(parsed, 0))
