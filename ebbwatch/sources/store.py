"""A versioned store of named outputs that an interrupted job cannot corrupt.

Each write goes to a new directory (``<name>/v000001``, ``<name>/v000002``, ...) and becomes visible
once its ``_COMMITTED`` marker exists. Readers use the latest committed version, so a table can be
replaced by a query over itself. Nothing is ever overwritten or deleted. Each output supports one
writer at a time. Superseded versions remain until they are removed manually.
"""

import hashlib
import json
import re
import shutil
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.execution import get_batch_step, checkpoint
from ebbwatch.schema import KEYS, MONTH
from ebbwatch.session import parallelism, get_checkpoint_dir
from ebbwatch.sources import files, parquet_batches

_COMMIT_MARKER = "_COMMITTED"
# Parquet readers treat file names starting with "_metadata" as Parquet summary files.
_METADATA = "_version.json"
_OLD_METADATA = "_metadata.json"
_DOCUMENT_FILENAME = "document.json"
_VERSION_PATTERN = re.compile(r"v([0-9]+)")

# These CSV options preserve surrounding whitespace and distinguish nulls from empty strings.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Dictionary encoding and column statistics double the write time of a wide table without making
# Zstandard files any smaller. Keep statistics only for the key columns, which readers filter on.
_WIDE_TABLE_COLUMNS = 100
_WIDE_TABLE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.column.statistics.enabled": "false",
    **{f"parquet.column.statistics.enabled#{key}": "true" for key in KEYS},
}


class MissingOutputError(FileNotFoundError):
    """Raised when a required output has not been committed by an upstream job."""


def fingerprint(*inputs: object) -> str:
    """Return a short hash of an output's inputs, used to detect stale outputs."""
    serialized_inputs = json.dumps(inputs, default=vars, sort_keys=True)
    return hashlib.sha256(serialized_inputs.encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Version:
    """A committed version of an output."""

    spark: SparkSession
    path: str
    metadata: Mapping[str, Any]

    @property
    def schema(self) -> StructType:
        """The schema recorded at write time."""
        return StructType.fromJson(self.metadata["schema"])

    def read(self) -> DataFrame:
        """Read this version with its original types and column order."""
        schema = self.schema
        reader = self.spark.read.format(self.metadata["format"]).schema(schema)
        df = reader.options(**self.metadata["read_options"]).load(self.path)
        return df if df.columns == schema.names else df.select(schema.names)

    def mounted_files(self) -> list[str]:
        """Return local Parquet file paths, or an empty list if not mounted or if partitioned."""
        if not (local_dir := files.mounted_path(self.path)):
            return []
        file_names = files.list_directory(self.spark, self.path)
        return [
            f"{local_dir}/{name}" for name in file_names if name.endswith(".parquet")
        ]


@dataclass(frozen=True)
class OutputStore:
    """A store of versioned outputs under a root directory."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str | None, job_name: str) -> Self:
        """Open the store at ``folder``, or a new one on shared storage named after the job."""
        root = (
            folder or f"{get_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"
        )
        return cls(spark, files.qualify_path(spark, root))

    def child(self, name: str) -> Self:
        """Return a store rooted at a subdirectory."""
        return type(self)(self.spark, f"{self.root}/{name}")

    def versions(self, name: str) -> Iterator[Version]:
        """Yield the committed versions of an output, newest first."""
        for version_number in sorted(self._version_numbers(name), reverse=True):
            path = self._version_path(name, version_number)
            if files.exists(self.spark, f"{path}/{_COMMIT_MARKER}"):
                candidates = (
                    f"{path}/{file_name}" for file_name in (_METADATA, _OLD_METADATA)
                )
                metadata_path = next(
                    candidate
                    for candidate in candidates
                    if files.exists(self.spark, candidate)
                )
                yield Version(
                    self.spark,
                    path,
                    json.loads(files.read_text(self.spark, metadata_path)),
                )

    def has(self, name: str) -> bool:
        """Return whether the output has a committed version."""
        return next(self.versions(name), None) is not None

    def is_current(self, name: str, input_fingerprint: str) -> bool:
        """Return whether the output exists and its ``made_from`` fingerprint matches."""
        return (
            self.has(name)
            and self.latest(name).metadata.get("made_from") == input_fingerprint
        )

    def latest(self, name: str) -> Version:
        """Return the latest committed version of an output."""
        for version in self.versions(name):
            return version
        raise MissingOutputError(f"No finished output {name!r} under {self.root}")

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a Parquet, CSV or JSON output."""
        return self.latest(name).read()

    @contextmanager
    def new_version(self, name: str, **metadata: Any) -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block succeeds."""
        path = self._version_path(name, max(self._version_numbers(name), default=0) + 1)
        yield path
        files.write_text(self.spark, f"{path}/{_METADATA}", json.dumps(metadata))
        files.write_text(self.spark, f"{path}/{_COMMIT_MARKER}", "")

    def write_table(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        unbroken: str | None = None,
        **metadata: Any,
    ) -> None:
        """Write the rows as Parquet, superseding any earlier version.

        When writing directly from Arrow batches, each run of equal values in the ``unbroken``
        column stays in one row group so that a single task reads it in order. The version metadata
        records whether this applies.
        """
        if get_batch_step(rows) and files.mounted_path(self.root) and not partition_by:
            self._write_batches(name, rows, unbroken, **metadata)
            return
        options = (
            _WIDE_TABLE_WRITE_OPTIONS if len(rows.columns) > _WIDE_TABLE_COLUMNS else {}
        )
        self._write(name, rows, "parquet", partition_by, options, {}, **metadata)

    def copy_table(self, name: str, target_name: str) -> None:
        """Copy a table's latest version to another name. Mounted files are copied byte for byte."""
        source_version = self.latest(name)
        if not (source_paths := source_version.mounted_files()):
            self.write_table(target_name, source_version.read())
            return
        format_metadata = {
            key: source_version.metadata[key]
            for key in ("format", "schema", "read_options")
        }
        num_tasks = min(len(source_paths), parallelism(self.spark))
        with self.new_version(target_name, **format_metadata) as path:
            files.create_directory(self.spark, path)
            copy_file = partial(shutil.copy, dst=f"{files.mounted_path(path)}/")
            self.spark.sparkContext.parallelize(source_paths, num_tasks).foreach(
                copy_file
            )

    def write_snapshots(self, name: str, rows: DataFrame, **metadata: Any) -> None:
        """Write customer-month snapshots sorted by month within each file for data skipping.

        Unlike partitioning by month, this needs neither a shuffle nor a file per task and month.
        """
        self.write_table(name, rows.sortWithinPartitions(MONTH), **metadata)

    def write_csv(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        header: bool = True,
    ) -> None:
        """Write the rows as CSV. Nulls are empty fields; empty strings are quoted."""
        options = {**_CSV_OPTIONS, "header": header}
        # Without a distinct nullValue, the reader also parses quoted empty strings as null.
        read_options = {**options, "multiLine": True, "nullValue": uuid.uuid4().hex}
        self._write(name, rows, "csv", partition_by, options, read_options)

    def write_json(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write the rows as JSON Lines."""
        self._write(name, rows, "json", partition_by, {"ignoreNullFields": False}, {})

    def write_document(
        self, name: str, document: Mapping[str, Any], **metadata: Any
    ) -> None:
        """Write a small document as one line of JSON, keeping earlier documents of that name."""
        with self.new_version(name, **metadata) as path:
            files.write_text(
                self.spark, f"{path}/{_DOCUMENT_FILENAME}", json.dumps(document) + "\n"
            )

    def documents(self, name: str) -> list[dict[str, Any]]:
        """Return all documents stored under a name, oldest first."""
        paths = [
            f"{version.path}/{_DOCUMENT_FILENAME}" for version in self.versions(name)
        ]
        return [
            json.loads(files.read_text(self.spark, path)) for path in reversed(paths)
        ]

    def _write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str,
        partition_by: Sequence[str],
        options: Mapping[str, Any],
        read_options: Mapping[str, Any],
        **metadata: Any,
    ) -> None:
        format_metadata = {"format": file_format, "schema": rows.schema.jsonValue()}
        with self.new_version(
            name, read_options=read_options, **format_metadata, **metadata
        ) as path:
            rows.write.format(file_format).options(**options).partitionBy(
                *partition_by
            ).save(path)

    def _write_batches(
        self, name: str, rows: DataFrame, unbroken: str | None, **metadata: Any
    ) -> None:
        """Write Arrow batches directly from each task, bypassing Spark's value-by-value writer."""
        source_df, step = get_batch_step(rows)
        format_metadata = {
            "format": "parquet",
            "schema": rows.schema.jsonValue(),
            "unbroken": unbroken,
        }
        with self.new_version(
            name, read_options={}, **format_metadata, **metadata
        ) as path:
            files.create_directory(self.spark, path)
            write_partition = partial(
                parquet_batches.write_files,
                step=step,
                folder=files.mounted_path(path),
                schema=to_arrow_schema(rows.schema),
                with_statistics=KEYS,
                unbroken=unbroken,
            )
            if not source_df.mapInArrow(write_partition, "rows long").count():
                self.spark.createDataFrame([], rows.schema).limit(0).write.parquet(
                    path, "append"
                )

    def _version_numbers(self, name: str) -> list[int]:
        dir_names = files.list_directory(self.spark, f"{self.root}/{name}")
        return [
            int(match[1])
            for match in map(_VERSION_PATTERN.fullmatch, dir_names)
            if match
        ]

    def _version_path(self, name: str, version_number: int) -> str:
        return f"{self.root}/{name}/v{version_number:06d}"


def checkpoint_columnar(rows: DataFrame) -> DataFrame:
    """Checkpoint a wide DataFrame so that downstream steps benefit from column pruning.

    Writes Parquet to the shared checkpoint directory if tasks can write their Arrow batches
    directly; otherwise falls back to ``checkpoint``.
    """
    store = OutputStore.open(rows.sparkSession, None, "wide_rows")
    if not (get_batch_step(rows) and files.mounted_path(store.root)):
        return checkpoint(rows)
    store.write_table("rows", rows)
    return store.read("rows")
