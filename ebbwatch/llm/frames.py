"""Column names and small DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.sql import quoted
from ebbwatch.llm.kernels.words import SLICE_BYTES, slices

DOC_ID = "doc_id"
TEXT = "text"
SOURCE = "source"
INPUT_ROW = "input_row"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, as defined by ``split_words``."""
    return F.size(split_words(text)).cast("long")


def map_texts(
    text: Column | str, kernel: Callable[[pa.Array], pa.Array], schema: str
) -> Column:
    """Compute one value per text by applying a kernel to roughly 1 MB batches of whole texts."""
    return map_texts_with_setup(text, lambda: kernel, schema)


def map_texts_with_setup(
    text: Column | str,
    kernel_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Like ``map_texts``, but initialise the kernel once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            yield from map(kernel, slices(texts, slice_bytes))
            # Workers are reused, so Arrow would otherwise retain freed buffers in later stages.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, schema)(text)


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Iterable[str]
) -> DataFrame:
    """Add the named struct fields as top-level columns."""
    return df.withColumns({name: struct_col[name] for name in names})


def input_row(columns: Iterable[str]) -> Column:
    """Pack input columns into a struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(quoted, columns)).alias(INPUT_ROW)


def restore_input(
    df: DataFrame, columns: Sequence[str], updates: Mapping[str, Column]
) -> DataFrame:
    """Unpack ``input_row`` in the original column order, then add or overwrite from ``updates``."""
    projection = {name.lower(): F.col(INPUT_ROW)[name].alias(name) for name in columns}
    projection |= {name.lower(): value.alias(name) for name, value in updates.items()}
    return df.select(*projection.values())


def coalesce_by_row_count(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Coalesce a materialised DataFrame based on its row count, without a shuffle."""
    return df.coalesce(max(math.ceil(df.count() / rows_per_task), 1))
