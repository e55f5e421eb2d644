"""Jobs that ingest raw files and maintain the working copy of the snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.campaign import FAULTY_MONTHS
from ebbwatch.execution import checkpoint
from ebbwatch.functions.numbers import null_to_zero
from ebbwatch.functions.sql import count_nulls, quoted
from ebbwatch.schema import CUSTOMER, EXPERIMENT, KEYS, MONTH, SCORE, SNAPSHOT_SCHEMA
from ebbwatch.sources import catalog, deliveries, score_files, tables
from ebbwatch.sources.deliveries import FILE, LINE_NUMBER, OK, SNAPSHOT, STATUS, TEXT
from ebbwatch.sources.store import OutputStore

WORKING_TABLE = "working_snapshots"
WORKING_EXPORT = "working_snapshots_export"


def extract_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw CSV deliveries, write the valid rows and quarantine the invalid lines."""
    lines = tables.read_table(spark, data_dir, tables.DELIVERY_LINES)
    return ingest_lines(lines, OutputStore.open(spark, output_dir, "deliveries"))


def ingest_csv_folder(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Like ``extract_csv_ingest``, for a folder of plain or gzipped CSV files."""
    lines = deliveries.read_line_files(spark, folder)
    return ingest_lines(lines, OutputStore.open(spark, output_dir, "deliveries"))


def ingest_lines(lines: DataFrame, store: OutputStore) -> DataFrame:
    """Validate the lines and write ``delivered_snapshots`` and ``quarantine``.

    Returns each line's validation status and a subset of its parsed fields.
    """
    validated_df = checkpoint(deliveries.validate_lines(lines))
    store.write_table("delivered_snapshots", deliveries.get_valid_rows(validated_df))
    store.write_table("quarantine", deliveries.get_rejected_lines(validated_df))
    null_count = count_nulls(f"{SNAPSHOT}.{name}" for name in SNAPSHOT_SCHEMA.names)
    return validated_df.select(
        FILE,
        LINE_NUMBER,
        STATUS,
        *(
            f"{SNAPSHOT}.{name}"
            for name in (*KEYS, "mcuentas_saldo", "cmobile_app_trx")
        ),
        F.when(F.col(STATUS) == OK, null_count).alias("null_fields"),
    )


def score_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest model score files into one table, quarantining invalid files and lines."""
    store = OutputStore.open(spark, output_dir, "score_files")
    lines = tables.read_table(spark, data_dir, tables.SCORE_FILE_LINES)
    headers = checkpoint(score_files.file_headers(lines))
    validated_df = checkpoint(score_files.check_score_lines(lines, headers))
    is_valid = F.col(STATUS) == OK
    store.write_csv("rejected_files", score_files.rejected_files(headers))
    store.write_table(
        "scores", validated_df.filter(is_valid).select(EXPERIMENT, *KEYS, SCORE, FILE)
    )
    rejected_df = validated_df.filter(~is_valid).select(FILE, LINE_NUMBER, STATUS, TEXT)
    store.write_table("score_quarantine", rejected_df)
    return validated_df.select(FILE, LINE_NUMBER, EXPERIMENT, STATUS, CUSTOMER, SCORE)


def store_working_snapshots(snapshots: DataFrame, store: OutputStore) -> None:
    """Write the snapshots, excluding faulty months, to a catalog table and a separate export."""
    working_df = snapshots.filter(~F.col(MONTH).isin(*FAULTY_MONTHS))
    store.write_snapshots(WORKING_TABLE, working_df)
    store.write_table(
        WORKING_EXPORT, catalog.publish(store, WORKING_TABLE, WORKING_TABLE)
    )


def panel_store_restore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the working snapshots, then drop the table to test recovery from the file export.

    Returns monthly checksums of the data a downstream job would read before and after the drop.
    """
    store = OutputStore.open(spark, output_dir, WORKING_TABLE)
    store_working_snapshots(tables.read_snapshots(spark, data_dir), store)
    table_checksums = checkpoint(_compute_monthly_checksums(store))
    catalog.unpublish(store, WORKING_TABLE)
    return table_checksums.unionByName(_compute_monthly_checksums(store))


def _compute_monthly_checksums(store: OutputStore) -> DataFrame:
    origin, snapshots = catalog.find_table(store, WORKING_TABLE, WORKING_EXPORT)
    non_null_count = len(snapshots.columns) - count_nulls(
        map(quoted, snapshots.columns)
    )
    return (
        snapshots.groupBy(MONTH)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(non_null_count).alias("filled_cells"),
            F.sum(F.abs(null_to_zero("mcuentas_saldo"))).alias("abs_saldo"),
        )
        .select(F.lit(origin).alias("origen"), "*")
    )
