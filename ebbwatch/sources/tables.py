"""Input table names and readers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.operators.cleaning import deduplicate_stored_extract
from ebbwatch.schema import MONTH, SCORE, SNAPSHOT_SCHEMA
from ebbwatch.sources import files

SNAPSHOTS = "customer_months"
SNAPSHOT_UPDATE = "customer_months_update"
DELIVERY_LINES = "extract_lines"
SCORE_FILE_LINES = "score_file_lines"
TEST_SCORES = "test_scores"
SEED_SCORES = "replica_scores"
FINAL_SCORES = "final_scores"
IMPORTANCES = "feature_importances"
TUNING_TRIALS = "tuning_trials"
ENSEMBLE_REPORTS = "ensemble_reports"
TRAINING_PLANS = "training_plans"


def table_path(data_dir: str, table_name: str, extension: str = "parquet") -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.{extension}"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table without deduplicating it.

    The two extracts may also be well-formed CSV with a header, plain or gzipped. CSV columns are
    resolved by name, must match the snapshot schema and must be in the same order in all files.
    """
    path = _resolve_table_path(spark, data_dir, table_name)
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    options = {
        "header": True,
        "escape": '"',
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    header = [column.lower() for column in spark.read.csv(path, **options).columns]
    if mismatched_cols := set(header).symmetric_difference(SNAPSHOT_SCHEMA.names):
        raise ValueError(
            f"{path} has unknown or missing columns: {', '.join(sorted(mismatched_cols))}"
        )
    schema = StructType([SNAPSHOT_SCHEMA[column] for column in header])
    return spark.read.csv(path, schema, **options).select(SNAPSHOT_SCHEMA.names)


def get_table_fingerprint(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return a fingerprint that changes when the table is overwritten or appended to."""
    return files.compute_fingerprint(
        spark, _resolve_table_path(spark, data_dir, table_name)
    )


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main extract without deduplicating it."""
    return read_table(spark, data_dir, SNAPSHOTS)


def read_snapshots(
    spark: SparkSession, data_dir: str, months: Iterable[int] | None = None
) -> DataFrame:
    """Read the main extract deduplicated by customer and month, optionally filtered by month."""
    snapshots_df = read_extract(spark, data_dir)
    if months is not None:
        snapshots_df = snapshots_df.filter(F.col(MONTH).isin(*months))
    return deduplicate_stored_extract(snapshots_df)


def read_scores(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a score table, dropping null scores and duplicate rows."""
    return (
        read_table(spark, data_dir, table_name)
        .filter(F.col(SCORE).isNotNull())
        .distinct()
    )


def _resolve_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    csv_extensions = (
        ("csv", "csv.gz") if table_name in (SNAPSHOTS, SNAPSHOT_UPDATE) else ()
    )
    for extension in ("parquet", *csv_extensions):
        path = table_path(data_dir, table_name, extension)
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"There is no table {table_name} in {data_dir}.")
