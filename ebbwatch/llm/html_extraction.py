"""Main-text extraction from web pages using two passes of block rules. Requires no shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.frames import TEXT, map_texts
from ebbwatch.llm.kernels.block_rules import BlockRules

DEFAULT_BLOCK_RULES = BlockRules()


def extract_main_text(
    pages: DataFrame, rules: BlockRules = DEFAULT_BLOCK_RULES
) -> DataFrame:
    """Add ``text``, the main content of the full ``html``, and ``n_chars``, its code point count.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with a newline in document order. Null or empty pages, and pages with no main
    content, yield an empty string. Malformed markup is parsed on a best-effort basis. Rows are
    processed independently, so duplicate pages and paragraphs are preserved.
    """

    def extract(batch: pa.Array) -> pa.Array:
        raw_pages = batch.cast(pa.large_binary()).fill_null(b"").to_pylist()
        texts = [rules.main_text(html.decode(errors="replace")) for html in raw_pages]
        return pa.array(texts, pa.string())

    extracted_df = pages.withColumn(TEXT, map_texts("html", extract, "string"))
    return extracted_df.withColumn("n_chars", F.char_length(TEXT).cast("long"))
