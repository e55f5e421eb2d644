"""Synthetic test data builders and plain Python reference implementations."""

import random
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from pathlib import Path
from statistics import fmean
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ebbwatch.functions.months import month_range
from ebbwatch.schema import CUSTOMER, MONTH, SNAPSHOT_SCHEMA
from ebbwatch.sources.store import OutputStore

SNAPSHOT_ARROW_SCHEMA = to_arrow_schema(SNAPSHOT_SCHEMA)
MONTHS = month_range(201901, 202109)

Key = tuple[int, int]


def write_rows(
    path: Path, rows: Sequence[dict], schema: pa.Schema | None = None
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def make_csv_line(
    customer: object = 1, month: object = 202101, **fields: object
) -> str:
    """Build a CSV delivery line, leaving unspecified fields empty."""
    fields = {CUSTOMER: customer, MONTH: month, **fields}
    return ",".join(str(fields.get(name, "")) for name in SNAPSHOT_SCHEMA.names)


def get_output_dir(store: OutputStore, name: str) -> Path:
    return Path(urlparse(store.latest(name).path).path)


def read_output_lines(store: OutputStore, name: str, folder: str = "") -> list[str]:
    """Read the lines of a text output's part files in file name order."""
    part_files = sorted((get_output_dir(store, name) / folder).glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def peak_of(
    customers: Iterable[tuple[int, float, int]], plateau_radius: int = 500
) -> dict:
    """Compute peak gain statistics from the full gain curve of (customer, score, hit) tuples."""
    ranked = sorted(customers, key=lambda row: (-row[1], row[0]))
    curve = list(accumulate(780_000 if hit else -20_000 for _, _, hit in ranked))
    peak_index = curve.index(max(curve))
    return {
        "n_clientes": len(curve),
        "umbral_optimo": ranked[peak_index][1],
        "cliente": peak_index,
        "aciertos": sum(hit for _, _, hit in ranked[: peak_index + 1]),
        "ganancia_max": curve[peak_index],
        "ganancia_media_meseta": fmean(
            curve[max(peak_index - plateau_radius, 0) : peak_index + plateau_radius]
        ),
    }


class SyntheticBank:
    """Synthetic customers whose activity drops before churn, with typical data quality issues.

    Includes duplicate rows, missing months, nulls, unparseable strings, an update that corrects
    some rows, and score files of varying quality with ties, nulls and unknown customers.
    """

    def __init__(self, folder: Path, num_customers: int = 900) -> None:
        self.path = str(folder)
        self._chance = random.Random(7)
        self.rows = [
            row for index in range(num_customers) for row in self._history(1000 + index)
        ]
        self.later_months = self._count_later_months()
        write_rows(
            folder / "customer_months.parquet",
            self.rows + self.rows[::50],
            SNAPSHOT_ARROW_SCHEMA,
        )
        updated_rows = [row | {"mrentabilidad": 1.5} for row in self.rows[::97]]
        write_rows(
            folder / "customer_months_update.parquet",
            updated_rows,
            SNAPSHOT_ARROW_SCHEMA,
        )
        self.scores = [
            row for n in range(1, 6) for row in self._scores(experimento=f"exp_0{n}")
        ]
        write_rows(folder / "test_scores.parquet", self.scores + self.scores[::9])
        replica_scores = [
            row
            for seed in (1, 2)
            for row in self._scores(experimento="e", semilla=seed)
        ]
        write_rows(folder / "replica_scores.parquet", replica_scores)

    def labels(self, months: Iterable[int]) -> dict[Key, str]:
        """Return the expected labels. Each month must be at least two months before the last."""
        label_names = ("BAJA+1", "BAJA+2", "Continua")
        target_months = set(months)
        return {
            key: label_names[min(n, 2)]
            for key, n in self.later_months.items()
            if key[1] in target_months
        }

    def outcomes(
        self, scores: Mapping[int, float], month: int
    ) -> list[tuple[int, float, int]]:
        """Return (customer, score, hit) for each scored customer present in the given month."""
        return [
            (customer, score, int(self.later_months[customer, month] == 1))
            for customer, score in scores.items()
            if (customer, month) in self.later_months
        ]

    def scores_of(self, model: str, month: int) -> dict[int, float]:
        return {
            row[CUSTOMER]: row["predicted"]
            for row in self.scores
            if (row["experimento"], row[MONTH]) == (model, month)
            and row["predicted"] is not None
        }

    def auc(self, rows: Iterable, month: int, column: str = "predicted") -> float:
        """Compute ROC AUC for the BAJA+2 class. The rows must cover every customer in the month."""
        scores = {row[CUSTOMER]: row[column] for row in rows}
        assert {(customer, month) for customer in scores} == set(self.labels([month]))
        assert all(0 <= score <= 1 for score in scores.values())
        _, values, hits = map(np.array, zip(*self.outcomes(scores, month), strict=True))
        positives = values[hits == 1][:, None]
        negatives = values[hits == 0]
        return float(np.mean((positives > negatives) + (positives == negatives) / 2))

    def _history(self, customer: int) -> Iterable[dict]:
        rng = self._chance
        first_index = max(rng.randrange(-6, len(MONTHS)), 0)
        last_index = first_index + rng.randrange(14)
        active_months = [
            month
            for month in MONTHS[first_index : last_index + 1]
            if rng.random() >= 0.02
        ]
        for month in active_months:
            activity = (
                rng.uniform(0, 0.6)
                if month in active_months[-2:]
                else rng.uniform(0.4, 1.5)
            )
            yield {
                CUSTOMER: customer,
                MONTH: month,
                "cliente_edad": rng.choice([0, 30, 45, None]),
                "cliente_antiguedad": MONTHS.index(month) + customer % 40,
                "ctrx_quarter": round(100 * activity),
                "mcuentas_saldo": (
                    None if rng.random() < 0.1 else rng.gauss(activity, 1)
                ),
                "mrentabilidad": rng.gauss(0, 1000),
                "mprestamos_personales": float(active_months[-1] - month),
                "cmobile_app_trx": rng.choice(["3", " 1,5 ", "", "s/d", None]),
            }

    def _count_later_months(self) -> dict[Key, int]:
        months_by_customer = defaultdict(list)
        for row in self.rows:
            months_by_customer[row[CUSTOMER]].append(row[MONTH])
        return {
            (customer, month): months_remaining
            for customer, months in months_by_customer.items()
            for months_remaining, month in enumerate(reversed(months))
        }

    def _scores(self, **names: object) -> Iterable[dict]:
        unknown_customer = {(1, 202107): 5}
        for (customer, month), months_remaining in (
            self.later_months | unknown_customer
        ).items():
            if month in (202106, 202107):
                score = round(
                    self._chance.uniform(0, 0.7) + 0.2 * (months_remaining == 1), 2
                )
                score = None if self._chance.random() < 0.005 else score
                yield {
                    **names,
                    MONTH: np.int32(month),
                    CUSTOMER: customer,
                    "predicted": score,
                }
