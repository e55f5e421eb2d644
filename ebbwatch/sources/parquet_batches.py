"""Executor-side Parquet writer for Arrow batches that avoids converting them to rows."""

import os
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_PER_FILE = 20_000_000
_VALUES_PER_WRITE = 32_768


def write_files(
    batches: Iterable[pa.RecordBatch],
    step: Callable,
    folder: str,
    schema: pa.Schema,
    with_statistics: Sequence[str],
    unbroken: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Apply ``step`` to a partition, write the result as Parquet and yield each file's row count.

    Files are written to a hidden path and renamed when complete. Task retries reuse the final
    names. Consecutive rows with the same value in the ``unbroken`` column share a row group.
    """
    task_context = TaskContext.get()
    for file_index, file_batches in enumerate(
        _group_batches_by_file(step(batches), unbroken)
    ):
        file_name = (
            f"part-{task_context.partitionId():05d}-{file_index:05d}.zstd.parquet"
        )
        temp_path = os.path.join(folder, f".{file_name}.{task_context.taskAttemptId()}")
        pq.write_table(
            pa.Table.from_arrays(
                pa.Table.from_batches(file_batches).columns, schema=schema
            ),
            temp_path,
            row_group_size=sum(map(len, file_batches)),
            write_batch_size=_VALUES_PER_WRITE,
            compression="zstd",
            compression_level=1,
            use_dictionary=False,
            write_statistics=list(with_statistics),
        )
        os.replace(temp_path, os.path.join(folder, file_name))
        yield pa.record_batch({"rows": [sum(map(len, file_batches))]})


def _group_batches_by_file(
    batches: Iterable[pa.RecordBatch], unbroken: str | None
) -> Iterator[list[pa.RecordBatch]]:
    """Yield the batches for each output file. The list is cleared and reused between yields."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        is_full = sum(map(len, buffer)) * batch.num_columns >= _CELLS_PER_FILE
        if is_full and (
            split_index := (
                _find_last_run_start(batch[unbroken]) if unbroken else len(batch)
            )
        ):
            buffer[-1] = batch.slice(0, split_index)
            yield buffer
            buffer.clear()
            if split_index < len(batch):
                buffer.append(batch.take(np.arange(split_index, len(batch))))
    if buffer:
        yield buffer


def _find_last_run_start(column: pa.Array) -> int:
    values = column.to_numpy(zero_copy_only=False)
    return int(np.flatnonzero(values[1:] != values[:-1]).max(initial=-1)) + 1
