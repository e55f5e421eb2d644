"""Deduplication, merging of extracts and value imputation."""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.execution import (
    BROADCAST_VALUE_LIMIT,
    checkpoint,
    repartition_for_sort,
    fits_broadcast,
    get_input_bytes,
)
from ebbwatch.functions.numbers import as_number, parse_number_sql
from ebbwatch.functions.sql import quoted
from ebbwatch.functions.windows import customer_timeline, first_per_key
from ebbwatch.operators.columns import CORRECTED_SUFFIX, add_missing
from ebbwatch.schema import CUSTOMER, KEYS, MONTH, TEXT_NUMBER_COLUMNS

LARGE_EXTRACT_BYTES = 32_000_000
SORTED_COPIES = 100_000


def drop_copies(snapshots: DataFrame) -> DataFrame:
    """Deduplicate by customer and month, assuming rows with the same key are exact duplicates."""
    return first_per_key(snapshots, KEYS, [MONTH])


def deduplicate_stored_extract(extract: DataFrame) -> DataFrame:
    """Deduplicate a file-backed extract like ``drop_copies``, sorting only the duplicated rows.

    Duplicates are detected first by scanning just the key columns. Falls back to sorting all rows
    if the files are too small to benefit or there are too many duplicate keys to broadcast.

    Large extracts are sorted after the shuffle, in tasks of bounded size. A map-side sort drops
    duplicates before the shuffle only if a single skewed key would fill such a task.
    """
    if get_input_bytes(extract) < LARGE_EXTRACT_BYTES:
        return drop_copies(extract)
    # Hash collisions are safe: colliding rows are sorted too, but no distinct key is dropped.
    key_hash = F.xxhash64(*KEYS)
    counts = extract.groupBy(key_hash.alias("_repeated")).count()
    counts = checkpoint(counts.filter(F.col("count") > 1))
    duplicate_count, max_rows_per_key = counts.select(
        F.sum("count"), F.max("count")
    ).first()
    if not duplicate_count:
        return extract
    duplicate_hashes = counts.drop("count")
    is_skewed = max_rows_per_key > SORTED_COPIES
    if not fits_broadcast(duplicate_hashes):
        return drop_copies(
            extract if is_skewed else repartition_for_sort(extract, *KEYS)
        )
    unique_df, duplicates_df = (
        extract.join(
            F.broadcast(duplicate_hashes), key_hash == F.col("_repeated"), join_type
        )
        for join_type in ("left_anti", "left_semi")
    )
    if not is_skewed:
        duplicates_df = duplicates_df.repartition(
            math.ceil(duplicate_count / SORTED_COPIES), *KEYS
        )
    return unique_df.union(drop_copies(duplicates_df))


def deduplicate_customer_histories(
    extract: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Deduplicate a few columns like ``drop_copies``, leaving the result partitioned by customer.

    Subsequent customer windows need no extra shuffle. Duplicates are combined map-side, and each
    customer's collected set holds at most one row per month.
    """
    fields = [MONTH, *(name for name in columns if name not in KEYS)]
    rows = F.expr(f"collect_set(struct({', '.join(map(quoted, fields))}))")
    return (
        extract.groupBy(CUSTOMER)
        .agg(rows.alias("rows"))
        .select(CUSTOMER, F.inline("rows"))
    )


def join_snapshots(
    keys: DataFrame, extract: DataFrame, months: Sequence[int] | None = None
) -> DataFrame:
    """Join distinct customer-month keys to their snapshots. ``months`` restricts the scan.

    A small key set is broadcast to filter the extract before the deduplication shuffle. A large
    one is joined afterwards, reusing that shuffle.
    """
    if months is not None:
        extract = extract.filter(F.col(MONTH).isin(list(months)))
    keys = checkpoint(keys)
    if fits_broadcast(keys):
        return drop_copies(extract.join(F.broadcast(keys), list(KEYS)))
    return drop_copies(extract).join(keys.hint("merge"), list(KEYS))


def prefilter_by_keys(snapshots: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter snapshots by materialized keys ahead of a join, without shuffling the snapshots.

    The months with the fewest keys are filtered by key hash, up to the broadcast limit. The other
    months with keys are kept in full, so the result may include unmatched rows.
    """
    # Safe to collect: one row per calendar month.
    key_counts = sorted(
        keys.groupBy(MONTH).count().dropna().select("count", MONTH).collect()
    )
    cutoff = sum(
        total <= BROADCAST_VALUE_LIMIT for total in accumulate(n for n, _ in key_counts)
    )
    months = [month for _, month in key_counts]
    key_hash = F.xxhash64(*KEYS)
    key_hashes = keys.filter(F.col(MONTH).isin(months[:cutoff])).select(
        key_hash.alias("_digest")
    )
    return (
        snapshots.filter(F.col(MONTH).isin(months))
        .join(F.broadcast(key_hashes.distinct()), key_hash == F.col("_digest"), "left")
        .filter(F.col("_digest").isNotNull() | F.col(MONTH).isin(months[cutoff:]))
        .drop("_digest")
    )


def require_same_schema(first: DataFrame, second: DataFrame) -> None:
    """Raise ``ValueError`` unless both tables have the same column names and types."""
    mismatched = set(first.dtypes) ^ set(second.dtypes)
    if mismatched:
        raise ValueError(f"The extracts differ in these columns: {sorted(mismatched)}")


def union_extracts(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the distinct rows of both extracts, keeping every version of a customer-month."""
    require_same_schema(base, updates)
    return base.unionByName(updates).distinct()


def upsert_extract(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``base``, returning one row per customer-month."""
    require_same_schema(base, updates)
    combined = updates.withColumn("_age", F.lit(0)).unionByName(
        base.withColumn("_age", F.lit(1))
    )
    return first_per_key(combined, KEYS, ["_age"]).drop("_age")


def coerce_text_numbers(
    df: DataFrame, columns: Iterable[str] = TEXT_NUMBER_COLUMNS, fill_value: float = 0.0
) -> DataFrame:
    """Parse padded or decimal-comma strings as doubles, defaulting to ``fill_value``.

    Columns missing from the DataFrame are ignored.
    """
    parsed = {
        name: F.expr(parse_number_sql(f"replace(string({quoted(name)}), ',', '.')"))
        for name in columns
        if name in df.columns
    }
    return df.withColumns(
        {name: F.coalesce(x, F.lit(fill_value)) for name, x in parsed.items()}
    )


def impute_faulty_months(
    snapshots: DataFrame, faulty_months: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Add an imputed ``<column>_corregida`` for each column, unless it already exists.

    In a column's faulty months, the value is the mean of the customer's previous and next values,
    or null if either is missing. Other months keep the original value.
    """
    customer_window = customer_timeline()
    imputed = {}
    for name, months in faulty_months.items():
        value = as_number(snapshots, name)
        midpoint = (
            F.lag(value).over(customer_window) + F.lead(value).over(customer_window)
        ) / 2
        imputed[name + CORRECTED_SUFFIX] = F.when(
            F.col(MONTH).isin(*months), midpoint
        ).otherwise(value)
    return add_missing(snapshots, imputed)
