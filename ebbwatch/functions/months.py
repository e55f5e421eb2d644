"""Calendar arithmetic on months encoded as ``yyyymm`` integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(month: Column) -> Column:
    """Convert ``yyyymm`` to an index that increases by one per month across year boundaries."""
    return F.floor(month / 100) * 12 + month % 100


def is_valid_month(month: Column) -> Column:
    """Check that the value has six digits and ends in 01 to 12."""
    return month.between(100001, 999912) & (month % 100).between(1, 12)


def shift_month(month: int, offset: int) -> int:
    """Add ``offset`` months to ``month``. The offset may be negative."""
    year, zero_based_month = divmod(month // 100 * 12 + month % 100 - 1 + offset, 12)
    return year * 100 + zero_based_month + 1


def month_range(first: int, last: int) -> tuple[int, ...]:
    """Return all months from ``first`` to ``last``, inclusive."""
    return tuple(month for month in range(first, last + 1) if 1 <= month % 100 <= 12)
