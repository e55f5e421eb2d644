"""Select, add and drop columns based on naming conventions.

A name starts with ``m`` for a monetary amount, ``c`` for a count and ``t`` for a product ownership
flag. Derived columns append a suffix to the name of their source column.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, DoubleType

from ebbwatch.functions.sql import quoted
from ebbwatch.schema import AGE, CARD_BRANDS, KEYS, LABEL_COLUMNS, TENURE

logger = logging.getLogger(__name__)

PERCENTILE_SUFFIX = "_percentil"
CORRECTED_SUFFIX = "_corregida"
RATIO_SUFFIX = "_ratio"
PER_AGE_SUFFIX = "_sobre_edad"
CARD_PREFIXES = tuple(f"{brand}_" for brand in CARD_BRANDS)

HISTORY_MARKERS = ("_lag", "_delta", "_slope", "_max", "_min", "_mean")
TOTAL_MARKERS = ("suma_de_", "monto_ganancias", "monto_gastos", "ganancia_gasto_dif")

# Personal loans jump in mid-2021, so what a model learns from them does not generalize.
PERSONAL_LOAN_COLUMNS = (
    "mprestamos_personales",
    "cprestamos_personales",
    "suma_de_prestamos_productos",
)

_DERIVED = "derived"

# Identifiers, labels and purely calendar-driven values, which yield no useful history features.
_EXCLUDED_COLUMNS = frozenset(
    [*KEYS, *LABEL_COLUMNS, "mes", "active_quarter", AGE, TENURE]
    + [
        prefix + date
        for prefix in CARD_PREFIXES
        for date in ("fvencimiento", "fultimo_cierre")
    ]
)


def get_column_family(name: str) -> str:
    """Return ``m``, ``c`` or ``t`` by first letter, ``r`` for other variables, or ``excluded``."""
    if name in _EXCLUDED_COLUMNS:
        return "excluded"
    return name[0] if name[0] in "mct" and not name.startswith(CARD_PREFIXES) else "r"


def filter_by_substrings(names: Iterable[str], substrings: Sequence[str]) -> list[str]:
    """Return the names that contain any of the substrings."""
    return [
        name for name in names if any(substring in name for substring in substrings)
    ]


def variables(names: Sequence[str]) -> list[str]:
    """Return candidates for history features: all but the excluded, ratio and history columns."""
    derived = set(filter_by_substrings(names, (*HISTORY_MARKERS, RATIO_SUFFIX)))
    return [
        name
        for name in names
        if name not in derived and get_column_family(name) != "excluded"
    ]


def get_amount_variables(names: Sequence[str]) -> list[str]:
    """Return the amount variables (a name token starts with ``m``), which drift with inflation."""
    return [
        name
        for name in variables(names)
        if PERCENTILE_SUFFIX not in name
        and (
            get_column_family(name) == "m"
            or (get_column_family(name) == "r" and "_m" in name)
        )
    ]


def get_amount_count_pairs(names: Sequence[str]) -> list[tuple[str, str]]:
    """Pair each amount column ``m<name>`` with its count column ``c<name>``, where one exists."""
    candidates = variables(names)
    pairs = (
        (name, "c" + name[1:]) for name in candidates if get_column_family(name) == "m"
    )
    return [(amount, count) for amount, count in pairs if count in candidates]


def get_columns_of_type(table: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the non-key columns of the given data type."""
    return [
        field.name
        for field in table.schema
        if isinstance(field.dataType, data_type) and field.name not in KEYS
    ]


def get_monetary_columns(snapshots: DataFrame) -> list[str]:
    """Return an extract's monetary columns, identified by their double type."""
    return get_columns_of_type(snapshots, DoubleType)


def get_missing_columns(table: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the names missing from the table's columns, compared case-insensitively."""
    existing = {name.lower() for name in table.columns}
    return [name for name in names if name.lower() not in existing]


def get_source_columns(table: DataFrame) -> list[str]:
    """Return the columns that are neither tagged as derived nor named like a derived feature."""
    untagged = [
        field.name for field in table.schema if not field.metadata.get(_DERIVED)
    ]
    return _DERIVED_NAME_RULE.kept(untagged)


def add_missing(table: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Append the columns missing from the table, leaving existing columns unchanged.

    New columns are tagged as derived in their metadata, which is persisted with the table.
    """
    names = get_missing_columns(table, columns)
    new_columns = [
        columns[name].alias(name, metadata={_DERIVED: True}) for name in names
    ]
    return table.select("*", *new_columns) if new_columns else table


@dataclass(frozen=True)
class DropRule:
    """A rule specifying which columns to exclude from an experiment.

    Attributes:
        parts: Drop every column whose name contains one of these substrings, such as a variable
            and all its derived columns, or a type of feature.
        replaced_by: Drop the originals of the columns with one of these suffixes. For
            ``_percentil``, the column ``x_percentil_lag_1`` replaces ``x_lag_1``.
        variables: Drop the columns named exactly one of these followed by one of ``suffixes``.
        suffixes: See ``variables``.
    """

    parts: Sequence[str] = ()
    replaced_by: Sequence[str] = ()
    variables: Sequence[str] = ()
    suffixes: Sequence[str] = ("",)

    def kept(self, names: Sequence[str]) -> list[str]:
        """Return the retained names in input order. Unknown exact names are logged and skipped."""
        exact_names = {
            variable + suffix for variable in self.variables for suffix in self.suffixes
        }
        if unknown := exact_names.difference(names):
            logger.warning(
                "Cannot drop unknown columns: %s", ", ".join(sorted(unknown))
            )
        originals = {
            name.replace(suffix, "")
            for suffix in self.replaced_by
            for name in names
            if suffix in name
        }
        dropped = exact_names.union(originals, filter_by_substrings(names, self.parts))
        return [name for name in names if name not in dropped]

    def apply(self, table: DataFrame) -> DataFrame:
        """Drop the columns matched by this rule."""
        return table.selectExpr(*map(quoted, self.kept(table.columns)))


_OTHER_MARKERS = (
    RATIO_SUFFIX,
    PERCENTILE_SUFFIX,
    PER_AGE_SUFFIX,
    CORRECTED_SUFFIX,
    "_normalizado",
    "fe_",
)
_DERIVED_NAME_RULE = DropRule(parts=(*HISTORY_MARKERS, *TOTAL_MARKERS, *_OTHER_MARKERS))
WITHOUT_PERSONAL_LOANS = DropRule(parts=PERSONAL_LOAN_COLUMNS)
PERCENTILES_FOR_AMOUNTS = DropRule(
    parts=PERSONAL_LOAN_COLUMNS, replaced_by=(PERCENTILE_SUFFIX,)
)
