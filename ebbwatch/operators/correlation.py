"""Pairwise Pearson correlations across many nullable columns."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.execution import create_small_dataframe
from ebbwatch.functions.numbers import numbers_sql
from ebbwatch.operators import correlation_batches


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n`` and ``correlacion`` for each column pair, over rows where both are non-null.

    The coefficient is null if either column is constant on those rows. Spark ML's correlation
    cannot skip nulls per pair, and one ``corr`` per pair would need thousands of aggregates, so
    each task reduces its rows to moments using matrix products and only the moments are shuffled.
    """
    names = sorted(columns)
    numeric_exprs = (
        f"{sql} AS x{index}" for index, sql in enumerate(numbers_sql(df, names))
    )
    moments = df.selectExpr(*numeric_exprs).mapInArrow(
        correlation_batches.pair_moments, correlation_batches.SCHEMA
    )
    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")

    def mean_offset(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        return mean - F.try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )

    def sum_squares(side: str) -> Column:
        return F.sum(F.col(f"squares_{side}") + n * F.col(f"offset_{side}") ** 2)

    def has_variance(side: str) -> Column:
        mean = F.when(n > 0, F.col(f"mean_{side}"))
        return (F.max(f"squares_{side}") > 0) | (F.min(mean) < F.max(mean))

    cross_products = F.sum(
        F.col("products") + n * F.col("offset_a") * F.col("offset_b")
    )
    coefficient = F.try_divide(
        cross_products, F.sqrt(sum_squares("a")) * F.sqrt(sum_squares("b"))
    )
    correlations = (
        moments.withColumns(
            {"offset_a": mean_offset("a"), "offset_b": mean_offset("b")}
        )
        .groupBy("a", "b")
        .agg(
            F.sum(n).alias("n"),
            F.when(has_variance("a") & has_variance("b"), coefficient).alias(
                "correlacion"
            ),
        )
    )
    all_pairs = create_small_dataframe(
        df.sparkSession,
        ((*first, *second) for first, second in combinations(enumerate(names), 2)),
        "a bigint, columna_a string, b bigint, columna_b string",
    )
    return (
        all_pairs.join(correlations, ["a", "b"], "left").fillna({"n": 0}).drop("a", "b")
    )
