"""Numeric parsing, and arithmetic that tolerates nulls and division by zero."""

import operator
from collections.abc import Collection, Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.sql import quoted

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"


def parse_number_sql(text_sql: str) -> str:
    """Build SQL that parses a string expression as a finite double, or null if it is invalid.

    The decimal separator is a point, and surrounding whitespace is ignored. A plain cast would
    also accept ``NaN``, ``Infinity`` and ``1d``.
    """
    extract_sql = (
        rf"regexp_extract({text_sql}, r'(?U)\A\s*({DECIMAL_PATTERN})\s*\z', 1)"
    )
    cast_sql = f"try_cast({extract_sql} AS double)"
    return f"if(abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"


def numbers_sql(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Build SQL that casts each column to double. Non-numeric strings become null."""
    string_columns = {name.lower() for name, dtype in df.dtypes if dtype == "string"}
    return [
        (
            parse_number_sql(quoted(name))
            if name.lower() in string_columns
            else f"double({quoted(name)})"
        )
        for name in columns
    ]


def as_number(df: DataFrame, column: str) -> Column:
    """Cast a column to double. Non-numeric strings become null."""
    return F.expr(numbers_sql(df, [column])[0])


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right. The result is null if any term is null."""
    return reduce(operator.add, terms)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def row_mean(columns: Collection[str]) -> Column:
    """Return the row-wise mean of the columns, or null if any of them is null."""
    return sum_columns(map(F.col, columns)) / len(columns)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def ratio_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def exact_fraction_of(count: Column, fraction: float) -> Column:
    """Return ``count * fraction`` as an exact decimal: 70% of 90 is 63, not a double's 62.99..."""
    return count * F.lit(Decimal(str(fraction)))


def round_score(score: Column) -> Column:
    """Round a mean score to 12 decimal places so that summation order cannot break a tie."""
    return F.floor(score * 1e12 + 0.5) / 1e12


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
