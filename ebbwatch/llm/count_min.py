"""A distributed count-min sketch of word n-grams whose width scales with the corpus size.

A fixed-size sketch saturates, and one that grows with the corpus does not fit on one machine. So
the counters are partitioned into bounded-size shards, and the documents into bounded-size blocks:

1. Each block sketches its own n-grams and sends its non-zero counters to their shards.
2. Each shard sums the partial counts and returns to each block the totals for its counters.
3. Each block is joined with its totals and estimates an n-gram's count as its minimum counter.

Within a block, an n-gram uses one counter per sketch row regardless of its frequency, and each
counter takes about two bytes in the shuffle. Nothing is broadcast or collected.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.kernels import arrays

BLOCK = "block"
SHARD = "shard"
BLOCK_BYTES = 4 << 20

# Used only for sizing: shorter words raise the load factor, but estimates remain upper bounds.
_BYTES_PER_WORD = 6
_MAX_SHARD_WIDTH = 1 << 22


@dataclass(frozen=True)
class CountMinSketch:
    """Sketch layout with ``depth`` rows of ``shards * shard_width`` counters each.

    Counters saturate at ``ceiling``, so an estimate is at least ``min(ceiling, true count)``.
    """

    blocks: int
    shards: int
    shard_width: int
    depth: int
    ceiling: int

    @classmethod
    def sized_for(
        cls,
        text_bytes: int,
        tasks: int,
        depth: int,
        counters_per_word: float,
        ceiling: int,
    ) -> Self:
        """Size a sketch for ``text_bytes``, with enough blocks and shards for ``tasks`` tasks."""
        width = max(counters_per_word * text_bytes / _BYTES_PER_WORD, 1)
        num_shards = max(math.ceil(width / _MAX_SHARD_WIDTH), math.ceil(tasks / depth))
        num_blocks = max(math.ceil(text_bytes / BLOCK_BYTES), tasks)
        return cls(
            num_blocks, num_shards, math.ceil(width / num_shards), depth, ceiling
        )

    def block_of(self, *key_columns: Column | str) -> Column:
        """Hash a document to a block. The assignment is deterministic across task retries."""
        return F.pmod(F.xxhash64(*key_columns), F.lit(self.blocks)).alias(BLOCK)

    def merged_counters(
        self, blocks_df: DataFrame, extract_keys: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Sketch the 64-bit keys of all blocks and return the merged counts for ``estimates``."""

        def sketch_block(block_table: pa.Table) -> pa.Table:
            return self._sketch(
                block_table[BLOCK][0].as_py(), extract_keys(block_table)
            )

        def merge_shard(partials: pa.Table) -> pa.Table:
            return self._merge(partials)

        return (
            blocks_df.groupBy(BLOCK)
            .applyInArrow(
                sketch_block, f"{BLOCK} long, {SHARD} long, cells binary, counts binary"
            )
            .groupBy(SHARD)
            .applyInArrow(merge_shard, f"{BLOCK} long, {SHARD} long, counts binary")
        )

    def estimates(self, keys: np.ndarray, merged_counts: pa.Table) -> np.ndarray:
        """Estimate the corpus frequency of each key in a block from the block's merged counts.

        Estimates are upper bounds, capped at ``ceiling``.
        """
        totals, _ = arrays.unpack_integers(merged_counts.sort_by(SHARD)["counts"])
        min_counts = np.full(len(keys), self.ceiling)
        for row in range(self.depth):
            cells, cell_indices = np.unique(self._cells(keys, row), return_inverse=True)
            np.minimum(min_counts, totals[cell_indices], out=min_counts)
            totals = totals[len(cells) :]
        return min_counts

    def _cells(self, keys: np.ndarray, row: int) -> np.ndarray:
        hashes = arrays.mix64(keys * arrays.odd_constant(row))
        return (hashes % np.uint64(self.shards * self.shard_width)).view(np.int64)

    def _sketch(self, block_id: int, keys: np.ndarray) -> pa.Table:
        partials = []
        for row in range(self.depth):
            cells, counts = np.unique(self._cells(keys, row), return_counts=True)
            shard_ids = cells // self.shard_width
            offsets = arrays.run_offsets(shard_ids)
            columns = {
                BLOCK: np.full(len(offsets) - 1, block_id),
                SHARD: row * self.shards + shard_ids[offsets[:-1]],
                "cells": arrays.delta_encode(
                    cells - shard_ids * self.shard_width, offsets
                ),
                "counts": arrays.pack_integers(
                    np.minimum(counts, self.ceiling), offsets
                ),
            }
            partials.append(pa.table(columns))
        return pa.concat_tables(partials)

    def _merge(self, partials: pa.Table) -> pa.Table:
        cells, offsets = arrays.delta_decode(partials["cells"])
        counts, _ = arrays.unpack_integers(partials["counts"])
        totals = np.minimum(np.bincount(cells, counts)[cells], self.ceiling).astype(
            np.int64
        )
        packed_totals = arrays.pack_integers(totals, offsets)
        return partials.select([BLOCK, SHARD]).append_column("counts", packed_totals)
