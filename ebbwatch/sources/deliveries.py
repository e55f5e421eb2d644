"""Line numbering, validation and parsing for raw snapshot CSV deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from ebbwatch.execution import broadcast_if_small, checkpoint
from ebbwatch.functions.months import is_valid_month
from ebbwatch.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from ebbwatch.functions.sql import array_of, quoted
from ebbwatch.schema import CUSTOMER, MONTH, SNAPSHOT_SCHEMA
from ebbwatch.sources import files

FILE = "archivo"
LINE_NUMBER = "nro_linea"
RECEIVED_AT = "recibido"
TEXT = "texto"
STATUS = "estado"
SNAPSHOT = "snapshot"

OK = "ok"
_IGNORED_STATUSES = ("blank", "header")

# Matches one CSV field: quoted (inner quotes doubled), or unquoted up to the next comma.
_ANY_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,]*+'


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all plain or compressed text files under a directory as numbered lines.

    Each line carries its file's relative path and modification time. Large files are still read
    in parallel: lines are numbered per block, then offset by the line count of preceding blocks.
    """
    root_uri = F.lit(files.as_uri(spark, folder) + "/")
    lines_df = checkpoint(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("_metadata.file_modification_time").alias(RECEIVED_AT),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias(TEXT),
        )
    )
    cumulative_window = Window.partitionBy("uri").orderBy("block")
    relative_uri = F.replace(F.col("uri"), root_uri)
    block_offsets_df = (
        lines_df.groupBy("uri", "block")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn(
            "shift", F.sum("lines").over(cumulative_window) - F.col("last_serial")
        )
        .withColumn(
            FILE, F.url_decode(F.replace(relative_uri, F.lit("+"), F.lit("%2B")))
        )
    )
    return lines_df.join(broadcast_if_small(block_offsets_df), ["uri", "block"]).select(
        FILE, (F.col("serial") + F.col("shift")).alias(LINE_NUMBER), RECEIVED_AT, TEXT
    )


def strip_carriage_return(text: Column | str) -> Column:
    """Remove the trailing carriage return left by Windows (CRLF) line endings."""
    return F.regexp_replace(text, r"\r\z", "")


def validate_lines(
    lines_df: DataFrame, schema: StructType = SNAPSHOT_SCHEMA
) -> DataFrame:
    """Add a validation status (``estado``) and, for ``ok`` lines, a typed ``snapshot`` struct.

    The other statuses, in evaluation order, are ``blank``, ``header``, ``field_count``,
    ``bad_number`` (malformed, infinite or out of range for its type) and ``bad_key``.
    """
    line = F.col("_line")
    parsed = F.col("_parsed")
    corrupt_record_col = "_unreadable"
    parse_schema = StructType(
        [*schema.fields, StructField(corrupt_record_col, StringType())]
    )
    options = {"escape": '"', "columnNameOfCorruptRecord": corrupt_record_col}
    abs_amounts = array_of(
        f"abs(_parsed.{quoted(field.name)})"
        for field in schema
        if isinstance(field.dataType, DoubleType)
    )
    is_well_formed = line.rlike(rf"\A{','.join(map(_field_pattern, schema))}\z")
    field_count_matches = line.rlike(
        rf"\A{_ANY_FIELD_PATTERN}(?:,{_ANY_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    in_range = parsed[corrupt_record_col].isNull() & ~F.array_max(
        abs_amounts
    ).eqNullSafe(float("inf"))
    status = (
        F.when(line.rlike(r"\A *\z"), "blank")
        .when(line.rlike(rf'\A("?){schema.names[0]}\1(?:,|\z)'), "header")
        .when(parsed.isNull() & ~field_count_matches, "field_count")
        .when(parsed.isNull() | ~in_range, "bad_number")
        .when(parsed[CUSTOMER].isNotNull() & is_valid_month(parsed[MONTH]), OK)
        .otherwise("bad_key")
    )
    return (
        lines_df.withColumn("_line", strip_carriage_return(TEXT))
        .withColumn(
            "_parsed",
            F.when(is_well_formed, F.from_csv(line, parse_schema.toDDL(), options)),
        )
        .withColumn(STATUS, status)
        .withColumn(SNAPSHOT, F.when(F.col(STATUS) == OK, parsed))
        .drop("_line", "_parsed")
    )


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid parsed snapshots with their source file, line number and arrival time."""
    return validated_df.filter(F.col(STATUS) == OK).select(
        f"{SNAPSHOT}.*", FILE, LINE_NUMBER, RECEIVED_AT
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine with their rejection reason, ignoring headers and blanks."""
    rejected_df = validated_df.filter(~F.col(STATUS).isin(OK, *_IGNORED_STATUSES))
    return rejected_df.select(FILE, LINE_NUMBER, STATUS, TEXT)


def _field_pattern(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return _ANY_FIELD_PATTERN
    number_pattern = (
        INTEGER_PATTERN if isinstance(field.dataType, IntegralType) else DECIMAL_PATTERN
    )
    return f'(?>{number_pattern}|"(?:{number_pattern})?"|)'
