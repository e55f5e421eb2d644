"""Mix sources to target weights by entropy balancing, using only DataFrame operations.

Among the sampling rates that meet each source's token target, entropy balancing picks those closest
in relative entropy to one copy per document. The rates have the form
``min(max_copies, exp(tilt * size))``, where a source's tilt is the Lagrange multiplier of its token
constraint, found by Newton's method on the convex dual. They are then rounded to copy counts.

Document text is never shuffled, and no step moves a whole source into one task. The table of
sources also stays distributed and is broadcast only after its row count has been checked.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.execution import broadcast_if_small, checkpoint, fits_broadcast
from ebbwatch.functions.draws import uniform
from ebbwatch.functions.sql import literal_array
from ebbwatch.llm.frames import (
    DOC_ID,
    SOURCE,
    TEXT,
    coalesce_by_row_count,
    input_row,
    restore_input,
    word_count,
)

COPIES = "copies"

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100
_ROWS_PER_TASK = 500_000


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight``, cycling ``pattern`` in code point order, nulls last."""
    order = F.col(SOURCE).asc_nulls_last()
    sources_df = checkpoint(docs.select(SOURCE).distinct())
    num_partitions = max(math.ceil(sources_df.count() / _ROWS_PER_TASK), 1)
    partitioned_df = sources_df.repartitionByRange(num_partitions, order).withColumn(
        "part", F.spark_partition_id()
    )
    partitioned_df = checkpoint(partitioned_df).coalesce(num_partitions)
    offset, starts = 0, {}
    for partition, count in sorted(partitioned_df.groupBy("part").count().collect()):
        starts[partition], offset = offset, offset + count
    offsets = literal_array(
        starts.get(partition, 0) for partition in range(max(starts, default=0) + 1)
    )
    local_index = F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    pattern_index = ((offsets[F.col("part")] + local_index) % len(pattern)).cast("int")
    return partitioned_df.select(
        SOURCE, literal_array(map(float, pattern))[pattern_index].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``budget`` times the total token count is allocated to the sources by weight. Each target is
    capped at ``max_copies`` times the source's size, and the excess is redistributed to the other
    sources. Rates for long documents deviate most from one copy, since they contribute most to the
    target. After rounding, each source is within half a document of its target. The result does not
    depend on row order or partitioning.

    Adds ``size``, ``source_size``, ``target`` (per source), ``rate``, ``copies`` and ``taken``
    (copies times size). A null source is treated like any other. A source without a positive weight
    has a target of 0. Null or empty text has size 0 and is never sampled. Rows with a duplicate or
    null ``doc_id`` are counted separately but share one random draw.

    Args:
        docs: DataFrame with ``doc_id``, ``source`` and any columns referenced by ``size``.
        weights: DataFrame of ``source`` and ``weight``. Weights of duplicate sources are summed.
        budget: Size of the mix as a multiple of the input size.
        max_copies: Maximum number of copies of a document.
        size: Token count of a document. Defaults to the word count of its full ``text``.
        seed: Random seed for rounding.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "The budget must not be negative, and max_copies must be at least 1."
        )
    token_count = (
        word_count(TEXT) if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    # Wrap the source in a struct to make the join key null-safe.
    join_key = F.struct(F.col(SOURCE).alias(SOURCE)).alias("key")
    draw = uniform(seed, "mix", DOC_ID).alias("draw")
    sized_df = docs.select(
        join_key, token_count.alias("size"), draw, input_row(docs.columns)
    )
    doc_sizes_df = checkpoint(sized_df.select("key", "size", "draw"))
    histogram_df = _compact(
        doc_sizes_df.groupBy("key", "size").agg(F.sum("size").alias("tokens"))
    )
    weights_df = weights.groupBy(join_key).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    targets_df = _compute_token_targets(histogram_df, weights_df, budget, max_copies)
    tilts_df = _solve_dual(histogram_df, targets_df, max_copies)
    plan_df = tilts_df.join(
        broadcast_if_small(
            _compute_priority_cutoffs(doc_sizes_df, tilts_df, max_copies)
        ),
        "key",
        "left",
    )

    rates_df = _with_sampling_rates(
        sized_df.join(broadcast_if_small(plan_df), "key", "left"), max_copies
    )
    rounds_up = F.coalesce(F.col("priority") <= F.col("cutoff"), F.lit(False))
    copies = (F.floor("rate") + rounds_up.cast("int")).cast("int")
    added_columns = {
        name: F.col(name) for name in ("size", "source_size", "target", "rate")
    }
    added_columns |= {COPIES: copies, "taken": copies * F.col("size")}
    return restore_input(rates_df, docs.columns, added_columns)


def _compact(df: DataFrame) -> DataFrame:
    """Coalesce and checkpoint a DataFrame that many short jobs will read."""
    return checkpoint(coalesce_by_row_count(checkpoint(df), _ROWS_PER_TASK))


def _compute_token_targets(
    histogram_df: DataFrame, weights_df: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's token target by water-filling.

    Increases the tokens per unit of weight until no further source reaches its cap.
    """
    sizes_df = histogram_df.groupBy("key").agg(
        F.sum("tokens").alias("source_size"),
        F.min(F.nullif("size", F.lit(0))).alias("shortest"),
    )
    weight = F.greatest("weight", F.lit(0.0))
    sources_df = _compact(sizes_df.join(broadcast_if_small(weights_df), "key", "left"))
    cap = F.col("source_size").cast("double") * max_copies
    tokens_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= tokens_per_weight * weight
        total_tokens, num_capped, capped_tokens, uncapped_weight = sources_df.select(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", F.least(cap, tokens_per_weight * weight)
            ).drop("weight")
        tokens_per_weight = max(
            (budget * total_tokens - capped_tokens) / uncapped_weight, tokens_per_weight
        )
        prev_num_capped = num_capped


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(F.col("size") > 0, capped_rate).otherwise(0.0)


def _solve_dual(
    histogram_df: DataFrame, targets_df: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's tilt, computing all gradients and Hessians in one aggregation.

    The dual's gradient is a source's expected token count minus its target. The rate cap makes it
    non-smooth, so the solver falls back to bisection when a Newton step leaves the current bracket.
    """
    tilt, low, high, target = map(F.col, ("tilt", "low", "high", "target"))
    tilt_bound = F.log(F.try_divide(target, "source_size")) / F.col("shortest")
    initial_tilt = (
        F.when(target <= 0, -math.inf)
        .when(target >= F.col("source_size") * max_copies, math.inf)
        .otherwise(0.0)
    )
    bracket = {
        "low": F.least(tilt_bound, F.lit(0.0)),
        "high": F.greatest(tilt_bound, F.lit(0.0)),
    }
    state_df = targets_df.withColumns({"tilt": initial_tilt, **bracket}).drop(
        "shortest"
    )
    join_strategy = "broadcast" if fits_broadcast(state_df) else "merge"

    expected_tokens = F.col("tokens") * _sampling_rate(max_copies)
    is_uncapped = tilt * F.col("size") <= math.log(max_copies)
    gradient = F.col("gradient")
    has_converged = F.abs(gradient) <= _TOLERANCE * target
    newton_tilt = tilt - F.try_divide(gradient, "hessian")
    bracketed_tilt = F.when(newton_tilt.between(low, high), newton_tilt).otherwise(
        (low + high) / 2
    )
    next_tilt = F.when(has_converged, tilt).otherwise(bracketed_tilt)
    next_bracket = {
        "low": F.when(gradient < 0, tilt).otherwise(low),
        "high": F.when(gradient > 0, tilt).otherwise(high),
    }
    for _ in range(_MAX_ITERATIONS):
        derivatives_df = (
            histogram_df.join(state_df.hint(join_strategy), "key")
            .groupBy(*state_df.columns)
            .agg(
                (F.sum(expected_tokens) - target).alias("gradient"),
                F.sum(F.when(is_uncapped, expected_tokens * F.col("size"))).alias(
                    "hessian"
                ),
            )
        )
        updated_df = checkpoint(
            derivatives_df.withColumns(next_bracket).withColumn("tilt", next_tilt)
        )
        state_df = updated_df.select(*state_df.columns)
        if updated_df.filter(~has_converged).isEmpty():
            return state_df.select("key", "source_size", "target", "tilt")
    raise ArithmeticError(f"The tilts did not settle in {_MAX_ITERATIONS} iterations.")


def _with_sampling_rates(df: DataFrame, max_copies: int) -> DataFrame:
    """Add ``rate`` and the ``priority`` for rounding up: null for integer rates, else in [0, 1].

    Rounding up in ascending priority order is Pareto sampling, so a document's probability of an
    extra copy closely approximates the fractional part of its rate.
    """
    fraction = F.col("rate") - F.floor("rate")
    draw = F.col("draw")
    numerator = draw * (1 - fraction)
    priority = F.when(
        fraction > 0, F.try_divide(numerator, numerator + (1 - draw) * fraction)
    )
    return df.withColumn("rate", _sampling_rate(max_copies)).withColumn(
        "priority", priority
    )


def _compute_priority_cutoffs(
    doc_sizes_df: DataFrame, tilts_df: DataFrame, max_copies: int
) -> DataFrame:
    """Find the priority cutoff for rounding up that brings each source closest to its target.

    A running sum over priority bands locates the band where the target is reached, and only that
    band is sorted. With sqrt(n) bands for n rows, both windows hold about sqrt(n) rows.
    """
    num_bands = math.isqrt(doc_sizes_df.count()) + 1
    rates_df = _with_sampling_rates(
        doc_sizes_df.join(broadcast_if_small(tilts_df), "key"), max_copies
    )
    rates_df = rates_df.withColumn("band", F.floor(F.col("priority") * num_bands))
    source_window = Window.partitionBy("key")
    extra_tokens = F.col("offered")
    deficit = F.col("missing")
    preceding_tokens = (
        F.sum(extra_tokens).over(source_window.orderBy(F.asc_nulls_last("band")))
        - extra_tokens
    )
    cutoff_bands_df = broadcast_if_small(
        rates_df.groupBy("key", "target", "band")
        .agg(
            F.sum(F.floor("rate") * F.col("size")).alias("sure"),
            F.sum("size").alias("offered"),
        )
        .withColumn(
            "missing",
            F.col("target") - F.sum("sure").over(source_window) - preceding_tokens,
        )
        .filter(F.col("band").isNotNull() & (deficit > 0))
        .groupBy("key")
        .agg(F.max("band").alias("band"), F.min(deficit).alias("missing"))
    )
    midpoint = (
        F.sum(extra_tokens).over(source_window.orderBy("priority")) - extra_tokens / 2
    )
    # A cutoff just below this band's minimum priority includes all earlier bands but not this one.
    fallback_cutoff = F.min("priority") * math.nextafter(1, 0) - math.ulp(0)
    return (
        rates_df.join(cutoff_bands_df, ["key", "band"])
        .groupBy("key", "missing", "priority")
        .agg(F.sum("size").alias("offered"))
        .withColumn("taken_up_to", F.when(midpoint <= deficit, F.col("priority")))
        .groupBy("key")
        .agg(F.coalesce(F.max("taken_up_to"), fallback_cutoff).alias("cutoff"))
    )
