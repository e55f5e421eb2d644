"""Helpers for building expressions as SQL strings.

Expressions over hundreds of columns are passed to Spark as strings. This takes a single JVM call,
whereas the Column API needs several per column.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def array_of(expressions: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return F.expr(f"array({', '.join(expressions)})")


def count_nulls(expressions: Iterable[str]) -> Column:
    """Count how many of the SQL expressions are null in each row."""
    return F.size(
        F.array_remove(array_of(f"isnull({sql})" for sql in expressions), False)
    )


def literal_array(values: Iterable[str | int | float]) -> Column:
    """Build an array column from literal values."""
    return array_of(map(literal, values))


def literal(value: str | int | float) -> str:
    """Format a Python string, integer or finite float as the equivalent SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value!r}D" if isinstance(value, float) else str(value)
