"""Synthetic test corpora and plain Python reference implementations of shared logic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.execution import create_small_dataframe

FUNCTION_WORDS = "the of and to a in is that it for".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï cödé 漢字 😀",
    "nul\x00byte here",
    "x" * 5000,
]

# Temporary column names used by the operators, plus one name that needs quoting.
COLLIDING_COLUMNS = (
    """block shard rank key draw band priority tilt cutoff weight label fold statistics
    digest row word count input_row a.b""".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text from random words mixed with English function words."""

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(FUNCTION_WORDS)
        return "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 11)))

    return " ".join(generate_word() for _ in range(num_words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMNS})


def preserves_colliding_columns(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)
