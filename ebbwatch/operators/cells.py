"""Unpivot wide tables to long format, keeping the query plan small for any number of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.sql import array_of, literal_array
from ebbwatch.schema import MONTH

COLUMN_INDEX = "column_index"
VALUE = "value"
VALUES = "values"

_TASKS_PER_SKETCH = 128


def unpivot_to_cells(
    df: DataFrame, kept: Sequence[Column | str], expressions: Sequence[str]
) -> DataFrame:
    """Return ``kept``, ``column_index`` and ``value`` for each input row and SQL expression."""
    return explode_values(df.select(*kept, array_of(expressions).alias(VALUES)))


def explode_values(rows: DataFrame) -> DataFrame:
    """Explode the non-empty ``values`` array into one row per element."""
    # posexplode_outer avoids an emptiness check that would make Spark build the array twice.
    return rows.select("*", F.posexplode_outer(VALUES).alias(COLUMN_INDEX, VALUE)).drop(
        VALUES
    )


def build_monthly_sketches(df: DataFrame, aggregates: Sequence[str]) -> DataFrame:
    """Compute partial SQL aggregates in long format, to be merged by month and ``column_index``.

    Each covers a bounded number of input partitions, so no task merges all of a month's sketches.
    """
    bucketed_df = df.withColumn(
        "_bunch", F.floor(F.spark_partition_id() / _TASKS_PER_SKETCH)
    )
    return explode_values(
        bucketed_df.groupBy(MONTH, "_bunch").agg(array_of(aggregates).alias(VALUES))
    )


def lookup_column_name(names: Sequence[str]) -> Column:
    """Map ``column_index`` to its column name. Best applied after aggregation."""
    return literal_array(names)[F.col(COLUMN_INDEX)]
