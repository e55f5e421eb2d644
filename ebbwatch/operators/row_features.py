"""Row-level features. Each transform adds only the columns that are not already present."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import numbers_sql
from ebbwatch.operators.columns import (
    PER_AGE_SUFFIX,
    RATIO_SUFFIX,
    add_missing,
    get_amount_count_pairs,
    get_column_family,
    get_source_columns,
)
from ebbwatch.schema import AGE, CARD_BRANDS, MONTH, TENURE

logger = logging.getLogger(__name__)

# Maps tenure in months to the factor that scales a new customer's transactions to a full quarter.
_QUARTER_FACTORS = {1: 5.0, 2: 2.0, 3: 1.2}

# Amount columns that indicate whether a product or service is in use.
_CARD_AMOUNTS = ("msaldototal", "mconsumototal", "mpagado", "mlimitecompra")
_ACCOUNTS = """
    mcuenta_corriente mcaja_ahorro mcaja_ahorro_dolares mcuentas_saldo
    mcuenta_corriente_adicional mcaja_ahorro_adicional
""".split()
_INVESTMENTS = """
    mplazo_fijo_pesos mplazo_fijo_dolares minversion1_pesos minversion1_dolares minversion2
""".split()
_SERVICES = """
    mpagodeservicios mpagomiscuentas mcuenta_debitos_automaticos mforex_buy mforex_sell
    mtransferencias_recibidas mtransferencias_emitidas mextraccion_autoservicio
    mcheques_depositados mcheques_emitidos mcajeros_propios_descuentos
""".split()

# Amount columns that make up monthly income and expenses, in summation order.
_INCOME = """
    mpayroll mpayroll2 mplazo_fijo_pesos mplazo_fijo_dolares minversion1_pesos minversion1_dolares
    minversion2 mtransferencias_recibidas mcajeros_propios_descuentos mtarjeta_visa_descuentos
    mtarjeta_master_descuentos
""".split()
_EXPENSES = """
    mcomisiones mcomisiones_mantenimiento mcomisiones_otras mcuenta_debitos_automaticos
    mpagodeservicios mpagomiscuentas mprestamos_prendarios mprestamos_hipotecarios mpasivos_margen
    mtransferencias_emitidas mextraccion_autoservicio mcheques_emitidos
    mcheques_depositados_rechazados mcheques_emitidos_rechazados matm matm_other
""".split()


def with_basics(snapshots: DataFrame) -> DataFrame:
    """Add calendar month, tenure-adjusted quarterly transactions and the salary-to-age ratio."""
    factors = (
        F.when(F.col(TENURE) == months, factor)
        for months, factor in _QUARTER_FACTORS.items()
    )
    return add_missing(
        snapshots,
        {
            "mes": F.col(MONTH) % 100,
            "ctrx_quarter_normalizado": F.col("ctrx_quarter")
            * F.coalesce(*factors, F.lit(1.0)),
            "mpayroll_sobre_edad": F.try_divide("mpayroll", AGE),
        },
    )


def product_groups(df: DataFrame) -> dict[str, list[str]]:
    """Map each of the eight product groups to its source columns."""
    source_cols = get_source_columns(df)
    amount_cols = [name for name in source_cols if get_column_family(name) == "m"]
    return {
        "master_visa": [
            f"{brand}_{field}" for brand in CARD_BRANDS for field in _CARD_AMOUNTS
        ],
        "cuentas": _ACCOUNTS,
        "tarjetas": [name for name in amount_cols if "tarjeta" in name],
        "prestamos": [name for name in amount_cols if "prest" in name],
        "inversiones": _INVESTMENTS,
        "digitales": [name for name in source_cols if get_column_family(name) == "t"],
        "servicios": _SERVICES,
        "seguros": [name for name in source_cols if "segur" in name],
    }


def count_positive(df: DataFrame, columns: Iterable[str]) -> Column:
    """Count how many of the given columns are greater than 0 in each row."""
    flags = [f"if({value_sql} > 0, 1, 0)" for value_sql in numbers_sql(df, columns)]
    return F.expr(" + ".join(flags) or "0")


def with_product_counts(snapshots: DataFrame) -> DataFrame:
    """Add ``suma_de_<group>_productos``, the number of products in use in each group."""
    counts = {
        f"suma_de_{group}_productos": count_positive(snapshots, product_cols)
        for group, product_cols in product_groups(snapshots).items()
    }
    return add_missing(snapshots, counts)


def with_income_expense(snapshots: DataFrame) -> DataFrame:
    """Add total income, total expenses and their ratio. A null amount makes its total null."""
    totals = {
        "monto_ganancias": F.expr(" + ".join(numbers_sql(snapshots, _INCOME))),
        "monto_gastos": F.expr(" + ".join(numbers_sql(snapshots, _EXPENSES))),
    }
    ratio = F.try_divide("monto_ganancias", F.col("monto_gastos") + 1)
    return add_missing(add_missing(snapshots, totals), {"ganancia_gasto_dif": ratio})


def with_amount_ratios(snapshots: DataFrame) -> DataFrame:
    """Add ``<amount>_<count>_ratio``, the amount per transaction or product (0 if count is 0)."""
    ratios = {}
    for pair in get_amount_count_pairs(snapshots.columns):
        amount, count = numbers_sql(snapshots, pair)
        ratio = f"if({count} = 0, 0, try_divide({amount}, {count}))"
        ratios["_".join(pair) + RATIO_SUFFIX] = F.expr(ratio)
    return add_missing(snapshots, ratios)


def with_per_age(snapshots: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add ``<column>_sobre_edad``, the value divided by age, treating null values as 0.

    Skips unknown columns, the age column itself and columns already divided by age.
    """
    eligible_cols = []
    for name in columns:
        if (
            name in snapshots.columns
            and name != AGE
            and not name.endswith(PER_AGE_SUFFIX)
        ):
            eligible_cols.append(name)
        else:
            logger.warning("Not dividing %s by age", name)
    per_age_cols = {
        name + PER_AGE_SUFFIX: F.expr(f"try_divide(coalesce({value_sql}, 0), {AGE})")
        for name, value_sql in zip(
            eligible_cols, numbers_sql(snapshots, eligible_cols), strict=True
        )
    }
    return add_missing(snapshots, per_age_cols)
