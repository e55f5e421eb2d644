"""Column profiling for wide tables, and coverage statistics by month and customer."""

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, NumericType, StructField

from ebbwatch.execution import checkpoint, create_small_dataframe
from ebbwatch.functions.months import month_index
from ebbwatch.functions.numbers import flag
from ebbwatch.functions.sql import array_of, literal_array, quoted
from ebbwatch.operators import profiling_batches
from ebbwatch.operators.cells import (
    COLUMN_INDEX,
    VALUE,
    VALUES,
    lookup_column_name,
    explode_values,
    build_monthly_sketches,
    unpivot_to_cells,
)
from ebbwatch.operators.columns import get_column_family
from ebbwatch.schema import CUSTOMER, FEATURE, KEYS, MONTH
from ebbwatch.session import parallelism

COLUMN = "columna"
MAX_BINARY_VALUES = 2
MAX_CATEGORIES = 5

_EXACT = "exact"
_ZERO_TOLERANCE = 1e-9
# 2**14 buckets give a standard error of 0.8%.
_SKETCH_BITS = 14
# Wider rows overflow the CPU cache and take more than twice as long per value.
_COLUMNS_PER_SCAN = 500


def compute_column_statistics(
    df: DataFrame, group_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``n_nulos``, ``nunique``, ``media`` and ``desvio`` per group and ``columna``.

    ``n`` counts non-null values. Distinct counts are exact, and partitioned by value across the
    cluster. String columns have no mean or standard deviation.
    """
    has_value = F.col(VALUE).isNotNull() | F.col(_EXACT).isNotNull()
    distinct_key = F.when(has_value, F.coalesce(VALUE, F.lit(0.0))), F.coalesce(
        _EXACT, F.lit("")
    )
    return (
        _unpivot_to_typed_cells(df, group_columns, columns)
        .groupBy(*group_columns, COLUMN_INDEX)
        .agg(
            F.count_if(has_value).alias("n"),
            F.count_if(~has_value).alias("n_nulos"),
            F.count_distinct(*distinct_key).alias("nunique"),
            F.avg(VALUE).alias("media"),
            F.stddev_samp(VALUE).alias("desvio"),
        )
        .withColumn(COLUMN, lookup_column_name(columns))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's family, null count, distinct count, constant flag and feature type."""
    column_metadata = create_small_dataframe(
        df.sparkSession,
        (
            (field.name, get_column_family(field.name), _is_numeric(field))
            for field in df.schema
        ),
        f"{COLUMN} string, familia string, es_numerica boolean",
    )
    cardinality = F.col("nunique")
    feature_type = (
        F.when(cardinality <= MAX_BINARY_VALUES, "binary")
        .when(cardinality <= MAX_CATEGORIES, "categorical")
        .otherwise("numeric")
    )
    counts = compute_column_statistics(df, [], df.columns).select(
        COLUMN, "n_nulos", "nunique"
    )
    return (
        column_metadata.join(counts, COLUMN, "left")
        .fillna(0)
        .withColumns(
            {
                "es_constante": cardinality + flag(F.col("n_nulos") > 0) <= 1,
                "tipo": feature_type,
            }
        )
    )


def find_suspicious_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """List the constant (``constantes``) and zero-mean (``media_cero``) columns of each month."""
    # Group by the string value first to keep strings out of the aggregation buffers, where they
    # would force a sort-based aggregation.
    partial_stats = (
        _unpivot_to_typed_cells(df, [MONTH], columns)
        .groupBy(MONTH, COLUMN_INDEX, _EXACT)
        .agg(
            F.min(VALUE).alias("low"),
            F.max(VALUE).alias("high"),
            F.sum(VALUE).alias("total"),
            F.count(VALUE).alias("n"),
        )
    )
    string_count = F.count(_EXACT)
    column_flags = partial_stats.groupBy(MONTH, COLUMN_INDEX).agg(
        F.when(string_count > 0, string_count == 1)
        .otherwise(F.min("low") == F.max("high"))
        .alias("constant"),
        (F.abs(F.try_divide(F.sum("total"), F.sum("n"))) <= _ZERO_TOLERANCE).alias(
            "zero_mean"
        ),
    )

    def list_flagged(flag_name: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col(flag_name), lookup_column_name(columns)))
        )

    flagged = {
        "constantes": list_flagged("constant"),
        "media_cero": list_flagged("zero_mean"),
    }
    return column_flags.groupBy(MONTH).agg(
        *(F.size(names).alias(f"n_{alias}") for alias, names in flagged.items()),
        *(names.alias(alias) for alias, names in flagged.items()),
    )


def approximate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate ``nunique`` per month and ``columna`` with HyperLogLog, shuffling only sketches.

    Sketches store small sets as lists of hashes, so counts are exact for all-null and constant
    columns.
    """
    sketches = [
        f"hll_sketch_agg(nvl2({name}, xxhash64({name}), NULL), {_SKETCH_BITS})"
        for name in map(quoted, columns)
    ]
    return (
        build_monthly_sketches(df, sketches)
        .groupBy(MONTH, COLUMN_INDEX)
        .agg(F.hll_sketch_estimate(F.hll_union_agg(VALUE)).alias("nunique"))
        .select(MONTH, lookup_column_name(columns).alias(COLUMN), "nunique")
    )


def category_frequencies(
    df: DataFrame, columns: Sequence[str], always_include: Sequence[str] = ()
) -> DataFrame:
    """Compute count and share per ``valor`` for low-cardinality and ``always_include`` columns."""
    counts = (
        unpivot_to_cells(df, [], [quoted(name) for name in columns])
        .dropna()
        .groupBy(COLUMN_INDEX, F.col(VALUE).alias("valor"))
        .agg(F.count("*").alias("n"))
    )
    counts = checkpoint(counts)
    selected_columns = (
        counts.groupBy(COLUMN_INDEX)
        .agg(F.count("*").alias("values"), F.sum("n").alias("filled"))
        .withColumn(COLUMN, lookup_column_name(columns))
        .filter(
            (F.col("values") <= MAX_CATEGORIES)
            | F.col(COLUMN).isin(list(always_include))
        )
    )
    # At most one row per column is broadcast.
    return counts.join(F.broadcast(selected_columns), COLUMN_INDEX).select(
        COLUMN, "valor", "n", (F.col("n") / F.col("filled")).alias("share")
    )


def compute_column_checksums(
    df: DataFrame, columns: Sequence[str], files: Sequence[str] = ()
) -> DataFrame:
    """Checksum each ``feature`` by its non-null count (``filled``) and absolute sum (``abs_sum``).

    If ``df`` is an unmodified read of Parquet files that all tasks can access, pass them as
    ``files`` to sum whole columns directly instead of exploding every value into a row.
    """
    numeric_columns = {field.name for field in df.schema if _is_numeric(field)}
    if files:
        checksums = _compute_checksums_from_files(
            df.sparkSession, files, columns, numeric_columns
        )
    else:
        checksums = _compute_checksums_from_rows(df, columns, numeric_columns)
    names = df.sparkSession.tvf.posexplode(literal_array(columns)).toDF(
        COLUMN_INDEX, FEATURE
    )
    return names.join(checksums, COLUMN_INDEX, "left").fillna(0).drop(COLUMN_INDEX)


def _compute_checksums_from_files(
    spark: SparkSession,
    files: Sequence[str],
    columns: Sequence[str],
    numeric_columns: set[str],
) -> DataFrame:
    is_numeric = [name in numeric_columns for name in columns]
    checksum_files = partial(
        profiling_batches.file_checksums, columns=list(columns), is_numeric=is_numeric
    )
    return (
        create_small_dataframe(spark, zip(files), "path string")
        .coalesce(1)
        .repartition(min(len(files), parallelism(spark)))
        .mapInArrow(checksum_files, "index int, filled long, abs_sum double")
        .groupBy(F.col("index").alias(COLUMN_INDEX))
        .agg(F.sum("filled").alias("filled"), F.sum("abs_sum").alias("abs_sum"))
    )


def _compute_checksums_from_rows(
    df: DataFrame, columns: Sequence[str], numeric_columns: set[str]
) -> DataFrame:
    exprs = [
        (
            f"double({quoted(name)})"
            if name in numeric_columns
            else f"nvl2({quoted(name)}, 0D, NULL)"
        )
        for name in columns
    ]
    scan_width = math.ceil(len(exprs) / math.ceil(len(exprs) / _COLUMNS_PER_SCAN))
    scans = (
        df.select(
            F.lit(start).alias("first"),
            array_of(exprs[start:][:scan_width]).alias(VALUES),
        )
        for start in range(0, len(exprs), scan_width)
    )
    return (
        explode_values(reduce(DataFrame.union, scans))
        .groupBy((F.col("first") + F.col(COLUMN_INDEX)).alias(COLUMN_INDEX))
        .agg(F.count(VALUE).alias("filled"), F.sum(F.abs(VALUE)).alias("abs_sum"))
    )


def compute_monthly_counts(extract: DataFrame) -> DataFrame:
    """Number the months and count their raw rows and distinct, first- and last-seen customers."""
    window = Window.partitionBy(CUSTOMER)
    monthly_counts = (
        extract.groupBy(*KEYS)
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {"first": F.min(MONTH).over(window), "last": F.max(MONTH).over(window)}
        )
        .groupBy(MONTH)
        .agg(
            F.sum("copies").alias("n_filas"),
            F.count("*").alias("n_clientes"),
            F.count_if(F.col(MONTH) == F.col("first")).alias("n_primeros"),
            F.count_if(F.col(MONTH) == F.col("last")).alias("n_ultimos"),
        )
    )
    # Safe to collect into one array: there is only one row per calendar month at this point.
    sorted_months = monthly_counts.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("months")
    )
    ordinal = F.col("index") + 1
    return sorted_months.select(
        F.size("months").alias("count"), F.posexplode("months").alias("index", "month")
    ).select(
        "month.*",
        ordinal.alias("orden"),
        (ordinal == F.col("count")).alias("es_ultimo"),
    )


def compute_customer_spans(extract: DataFrame) -> DataFrame:
    """Return each customer's month count, first and last month, and months missing in between."""
    spans = extract.groupBy(CUSTOMER).agg(
        F.size(F.collect_set(MONTH)).cast("long").alias("n_meses"),
        F.min(MONTH).alias("primer_mes"),
        F.max(MONTH).alias("ultimo_mes"),
    )
    span_months = (
        month_index(F.col("ultimo_mes")) - month_index(F.col("primer_mes")) + 1
    )
    return spans.withColumn("meses_faltantes", span_months - F.col("n_meses"))


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def _unpivot_to_typed_cells(
    df: DataFrame, kept: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to a numeric ``value``, plus an ``exact`` string for types a double may not hold."""
    fields = [df.schema[name] for name in columns]
    numeric_exprs = [
        f"double({quoted(field.name)})" if _is_numeric(field) else "double(NULL)"
        for field in fields
    ]
    string_exprs = {
        i: F.expr(quoted(field.name)).cast("string").alias(f"_text_{i}")
        for i, field in enumerate(fields)
        if not isinstance(field.dataType, IntegerType | DoubleType)
    }
    branches = (
        F.when(F.col(COLUMN_INDEX) == i, F.col(f"_text_{i}")) for i in string_exprs
    )
    exact_value = F.coalesce(*branches, F.lit(None).cast("string")).alias(_EXACT)
    cells = unpivot_to_cells(df, [*kept, *string_exprs.values()], numeric_exprs)
    return cells.select(*kept, COLUMN_INDEX, VALUE, exact_value)
