"""Reproducible samples, splits and noise columns.

Every random value is a hash of a seed and the row's keys. An exact-size sample takes the lowest
sample keys: a single lookup finds the cutoff, and all rows are compared against it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.campaign import (
    NOISE_COLUMN_COUNT,
    SAMPLING_SEED,
    NON_CHURN_SAMPLE_FRACTION,
)
from ebbwatch.execution import broadcast_if_small, checkpoint, repartition_for_fanout
from ebbwatch.functions.draws import uniform
from ebbwatch.functions.numbers import exact_fraction_of
from ebbwatch.functions.sql import literal_array
from ebbwatch.operators.cleaning import join_snapshots
from ebbwatch.operators.labels import is_churner, label_keys
from ebbwatch.operators.ranking import GROUP_ROWS, Ranking, Slicer
from ebbwatch.schema import CUSTOMER, KEYS, LABEL, RETAINED

NOISE_PREFIX = "canarito"
SAMPLED = "sorteado"
SPLIT = "split_id"
SPLIT_TYPE = "tipo"
PUBLIC = "public"
PRIVATE = "private"
SPLIT_COUNT = 50
PUBLIC_FRACTION = 0.3

_SAMPLE_KEY = "_draw"
_SAMPLE_CUTOFF = "_last_drawn"


def noise_column_names(count: int = NOISE_COLUMN_COUNT) -> list[str]:
    """Return the noise column names: ``canarito_1``, ``canarito_2`` and so on."""
    return [f"{NOISE_PREFIX}_{i}" for i in range(1, count + 1)]


def with_noise_columns(
    df: DataFrame, count: int = NOISE_COLUMN_COUNT, seed: int = SAMPLING_SEED
) -> DataFrame:
    """Prepend uniform noise columns. Features that do not outrank them are uninformative."""
    noise_cols = (
        uniform(seed, name, *KEYS).alias(name) for name in noise_column_names(count)
    )
    return df.select(*noise_cols, "*")


def undersample_filter(
    fraction: float = NON_CHURN_SAMPLE_FRACTION, seed: int = SAMPLING_SEED
) -> Column:
    """Return a predicate matching all churn rows and the retained rows of sampled customers.

    Each customer is sampled with probability ``fraction``.
    """
    return is_churner() | (_is_retained() & (_customer_sample_key(seed) < fraction))


def exact_undersample_filter(
    labelled_df: DataFrame,
    fraction: float = NON_CHURN_SAMPLE_FRACTION,
    seed: int = SAMPLING_SEED,
) -> Column:
    """Like ``undersample_filter``, but sample an exact fraction of the retained customers.

    The sample size is rounded half up.
    """
    return is_churner() | (
        _is_retained() & _in_retained_sample(labelled_df, fraction, F.round, seed)
    )


def undersample_customers(
    extract: DataFrame,
    months: Sequence[int],
    fraction: float = NON_CHURN_SAMPLE_FRACTION,
    seed: int = SAMPLING_SEED,
) -> DataFrame:
    """Return labelled rows in ``months`` for all churners and a fraction of retained customers.

    The sample size is rounded down. A customer can be in both groups; ``sorteado`` flags the
    sampled customers.
    """
    keys = checkpoint(label_keys(extract, months))
    customer_window = Window.partitionBy(CUSTOMER)
    is_sampled = F.bool_or(_is_retained()).over(customer_window) & _in_retained_sample(
        keys, fraction, F.floor, seed
    )
    selected_keys = (
        keys.withColumns(
            {
                SAMPLED: is_sampled,
                "_leaves": F.bool_or(is_churner()).over(customer_window),
            }
        )
        .filter(F.col(SAMPLED) | F.col("_leaves"))
        .drop("_leaves")
    )
    return join_snapshots(selected_keys, extract, months)


def shuffle_rows(df: DataFrame, seed: int = SAMPLING_SEED) -> DataFrame:
    """Return the snapshots in a reproducible random order."""
    return df.orderBy(uniform(seed, "row order", *KEYS))


def stratified_splits(
    customers: DataFrame,
    strata: Sequence[str],
    num_splits: int = SPLIT_COUNT,
    public_fraction: float = PUBLIC_FRACTION,
    seed: int = SAMPLING_SEED,
) -> DataFrame:
    """Replicate each row per ``split_id`` and set ``tipo`` to ``public`` or ``private``.

    In every split, the public subset gets ``public_fraction`` of each stratum, rounded to whole
    rows. Customers must be unique within a stratum.
    """
    customers = repartition_for_fanout(customers, CUSTOMER)
    exploded_df = customers.withColumn(
        SPLIT, F.explode(literal_array(range(num_splits)))
    )
    exploded_df = exploded_df.withColumn(
        _SAMPLE_KEY, uniform(seed, "split", SPLIT, CUSTOMER)
    )
    group_cols = [*strata, SPLIT]
    ranking = Ranking(exploded_df, group_cols, Slicer.uniform(customers, _SAMPLE_KEY))
    cutoffs = _last_drawn(ranking, public_fraction, F.round).select(
        *group_cols, _SAMPLE_CUTOFF
    )
    split_type = F.when(
        F.struct(_SAMPLE_KEY, CUSTOMER) <= F.col(_SAMPLE_CUTOFF), PUBLIC
    ).otherwise(PRIVATE)
    with_cutoffs = exploded_df.join(broadcast_if_small(cutoffs), group_cols, "left")
    return with_cutoffs.select(SPLIT, *customers.columns, split_type.alias(SPLIT_TYPE))


def _is_retained() -> Column:
    return F.col(LABEL) == RETAINED


def _customer_sample_key(seed: int) -> Column:
    return uniform(seed, "staying customers", CUSTOMER)


def _in_retained_sample(
    labelled_df: DataFrame,
    fraction: float,
    round_fn: Callable[[Column], Column],
    seed: int,
) -> Column:
    """Return a predicate for whether a retained customer is in the exact-size sample."""
    retained_df = checkpoint(
        labelled_df.filter(_is_retained()).select(LABEL, CUSTOMER).distinct()
    )
    sample_key = _customer_sample_key(seed)
    ranking = Ranking(
        retained_df.withColumn(_SAMPLE_KEY, sample_key),
        [LABEL],
        Slicer.uniform(retained_df, _SAMPLE_KEY),
    )
    cutoff_row = _last_drawn(ranking, fraction, round_fn).first()
    if cutoff_row is None:
        return F.lit(False)
    cutoff_key, cutoff_customer = cutoff_row[_SAMPLE_CUTOFF]
    return (sample_key < cutoff_key) | (
        (sample_key == cutoff_key) & (F.col(CUSTOMER) <= cutoff_customer)
    )


def _last_drawn(
    ranking: Ranking, fraction: float, round_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return each group's inclusive (sample key, customer) cutoff, omitting empty samples."""
    last_position = (
        round_fn(exact_fraction_of(F.col(GROUP_ROWS), fraction)).cast("long") - 1
    )
    return ranking.at(F.array(last_position)).withColumn(
        _SAMPLE_CUTOFF, F.struct(_SAMPLE_KEY, CUSTOMER)
    )
