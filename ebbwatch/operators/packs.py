"""Feature packs: named sets of engineered features, and helpers to add them to a DataFrame."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import parse_number_sql
from ebbwatch.functions.sql import quoted
from ebbwatch.operators.cleaning import deduplicate_customer_histories, drop_copies
from ebbwatch.operators.columns import add_missing, get_missing_columns
from ebbwatch.schema import KEYS

logger = logging.getLogger(__name__)

ADDED = "added"
PRESENT = "present"
SKIPPED = "skipped"
FAILED = "failed"


class PackInputs:
    """Provides a pack's input columns and tracks which ones it uses."""

    def __init__(self, df: DataFrame) -> None:
        self.table = df
        self.used: set[str] = set()
        self._types = {name.lower(): dtype for name, dtype in df.dtypes}

    def column(self, name: str) -> Column:
        """Return a column, preserving nulls and parsing strings as numbers."""
        return F.expr(self._sql(name))

    def total(self, *names: str) -> Column:
        """Sum columns from left to right, treating nulls as 0 and widening integers to bigint."""
        return F.expr(" + ".join(f"coalesce({self._sql(name)}, 0L)" for name in names))

    def _sql(self, name: str) -> str:
        self.used.add(name)
        is_string = self._types.get(name.lower()) == "string"
        return parse_number_sql(quoted(name)) if is_string else quoted(name)


@dataclass(frozen=True)
class Pack:
    """Named features derived from the input columns and the features of the packs in ``needs``.

    ``row_wise`` means that neither the pack nor its dependencies read a customer's other rows.
    """

    name: str
    define: Callable[[PackInputs], dict[str, Column]]
    needs: tuple["Pack", ...] = ()
    row_wise: bool = False


@dataclass(frozen=True)
class PackOutcome:
    """The result of applying a pack: ``added``, already ``present``, ``skipped`` or ``failed``."""

    pack: str
    status: str
    added: Sequence[str] = ()
    inputs: Sequence[str] = ()
    problem: str | None = None


def run_packs(
    df: DataFrame, packs: Iterable[Pack]
) -> tuple[DataFrame, list[PackOutcome]]:
    """Apply the packs and their dependencies to a DataFrame with one row per customer-month.

    Existing columns, matched case-insensitively, are preserved. A pack that lacks inputs or fails
    to compile is reported, and blocks only the packs that use its features. Independent packs are
    combined into one projection so that they share a single pass over each customer's rows.
    """
    projections, outcomes = _compile_in_dependency_order(df, packs)
    return reduce(add_missing, projections, df), outcomes


def compute_pack_features(extract: DataFrame, pack: Pack) -> DataFrame:
    """Return the keys and a pack's features, one row per customer-month, using a single shuffle.

    Raises ``ValueError`` if the pack cannot run.
    """
    projections, outcomes = _compile_in_dependency_order(extract, [pack])
    if errors := [
        f"{outcome.pack}: {outcome.problem}" for outcome in outcomes if outcome.problem
    ]:
        raise ValueError("; ".join(errors))

    def compute_features(df: DataFrame) -> DataFrame:
        return reduce(add_missing, projections, df).select(*KEYS, *outcomes[-1].added)

    if pack.row_wise:
        return drop_copies(compute_features(extract))
    used_columns = {name.lower() for outcome in outcomes for name in outcome.inputs}
    input_columns = (name for name in extract.columns if name.lower() in used_columns)
    return compute_features(deduplicate_customer_histories(extract, input_columns))


def _compile_in_dependency_order(
    df: DataFrame, packs: Iterable[Pack]
) -> tuple[list[dict[str, Column]], list[PackOutcome]]:
    """Return one projection per dependency level, and the outcome of each pack."""
    sorter = TopologicalSorter(_build_dependency_graph(packs))
    sorter.prepare()
    projections, outcomes = [], []
    while ready := sorter.get_ready():
        if projections:
            df = add_missing(df, projections[-1])
        projections.append({})
        for pack in ready:
            features, outcome = _compile_pack(df, pack)
            projections[-1].update(features)
            outcomes.append(outcome)
            if outcome.problem:
                logger.warning(
                    "Pack %s %s: %s", pack.name, outcome.status, outcome.problem
                )
        sorter.done(*ready)
    return projections, outcomes


def _build_dependency_graph(packs: Iterable[Pack]) -> dict[Pack, tuple[Pack, ...]]:
    graph = {}
    for pack in packs:
        graph |= {**_build_dependency_graph(pack.needs), pack: pack.needs}
    return graph


def _compile_pack(df: DataFrame, pack: Pack) -> tuple[dict[str, Column], PackOutcome]:
    inputs = PackInputs(df)
    try:
        features = pack.define(inputs)
        new_features = {
            name: features[name] for name in get_missing_columns(df, features)
        }
        if not new_features:
            return {}, PackOutcome(pack.name, PRESENT)
        if missing := get_missing_columns(df, sorted(inputs.used)):
            return {}, PackOutcome(
                pack.name, SKIPPED, problem=f"lacks {', '.join(missing)}"
            )
        # Accessing .columns makes Spark analyse the expressions without executing them.
        added = df.select(
            *(column.alias(name) for name, column in new_features.items())
        ).columns
    except Exception as error:
        return {}, PackOutcome(
            pack.name, FAILED, problem=f"{type(error).__name__}: {error}"
        )
    return new_features, PackOutcome(pack.name, ADDED, added, sorted(inputs.used))
