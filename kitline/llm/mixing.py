"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame functions.

Each document gets a sampling rate, its expected number of copies. Rates stay as close to 1 as possible in relative
entropy, subject to each source meeting its target word count and no rate exceeding a cap. The solution is an
exponential tilt, ``rate = min(cap, exp(multiplier * size ** length_tilt))``, with one multiplier per source that
minimises the convex dual. Each Newton step computes the dual's gradient and Hessian in one aggregation. The
multipliers stay in a DataFrame, so there is no limit on the number of sources.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from kitline.llm.frames import WORD_PATTERN, partition_by_row_count, with_struct_fields
from kitline.operators.frames import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
    unique_column_name,
)
from kitline.operators.joins import skew_safe_join
from kitline.operators.labels import build_label_dictionary

Weights = DataFrame | Callable[[DataFrame], DataFrame]

_TOLERANCE = 1e-7
_MAX_NEWTON_STEPS = 100
_PRIORITY_BUCKETS = 4096
_SIZE_COLUMNS = ["doc_id", "source", "size"]


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a mix.

    Attributes:
        budget: Word count of the mix, as a multiple of the corpus word count.
        max_copies: Maximum copies per document, which also caps a source's output as a multiple of its size.
        length_tilt: From 0 to 1. At 1, documents have equal weight in the entropy, so the fewest are resampled, but
            mostly long ones. At 0, words have equal weight, and each source has a single rate.
        seed: Random seed for rounding rates to whole copies.
    """

    budget: float = 1.0
    max_copies: int = 3
    length_tilt: float = 0.5
    seed: int = 0


def cyclic_weights(sources: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights 1, 2, ... ``period``, 1, 2, ... to the sources in code-point order, nulls last."""
    ranked = build_label_dictionary(sources, ["source"]).rows
    return ranked.select(
        col("label").alias("source"), (col("label_code") % period + 1).alias("weight")
    )


def balance_sources(
    documents: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the number of copies in the mix for each row of ``documents`` (``doc_id``, ``text``, ``source``).

    ``weights`` is a DataFrame of ``source`` and ``weight``, or a function that builds one from the sources DataFrame.
    The budget is allocated by weight, and any excess over a source's cap is redistributed to the others. Adds the
    row's ``size`` in words, ``source_size``, the source's ``target``, the row's ``rate``, its ``copies`` (the rate
    rounded up or down) and the number of words ``taken``. A source deviates from its target by at most about half
    a document or 0.02%, whichever is larger.

    Null is treated as a regular source. Texts without words and sources without a positive weight get no copies.
    Duplicate rows are all counted and get the same number of copies. Results are deterministic regardless of
    partitioning.
    """
    sized_df = _with_size(documents)
    return _with_copies(
        sized_df, materialize(sized_df.select(_SIZE_COLUMNS)), weights, config
    )


def plan_mix(
    documents: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Like :func:`balance_sources`, but passes through only ``doc_id`` and ``source``, so texts are scanned once."""
    sizes = materialize(_with_size(documents).select(_SIZE_COLUMNS))
    return _with_copies(sizes, sizes, weights, config)


def mix_sources(
    documents: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mix: each original row repeated by the number of copies from :func:`balance_sources`."""
    packed = documents.select("doc_id", "text", "source", struct("*").alias("row"))
    balanced = balance_sources(packed, weights, config)
    return balanced.select(inline(array_repeat("row", col("copies").cast("int"))))


def _with_size(documents: DataFrame) -> DataFrame:
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    return with_struct_fields(documents, struct(size.alias("size")))


def _with_copies(
    df: DataFrame, sizes: DataFrame, weights: Weights, config: MixConfig
) -> DataFrame:
    """Compute the sampling plan from the materialized ``sizes`` and apply it to the corresponding rows of ``df``."""
    # Documents with the same source and size share a rate, so the solver only needs their total word count.
    size_groups = materialize_with_stats(
        sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    multipliers = _solve_dual(
        size_groups, _compute_source_targets(size_groups, weights, config), config
    )
    plans = skew_safe_join(
        multipliers.rows,
        _compute_rounding_cutoffs(sizes, multipliers, config),
        ["source"],
    )

    plan_name = unique_column_name(df, "_plan")
    plan = col(plan_name)
    fields = struct(
        "source_size", "target", "multiplier", "last_ticket", "extra_ticket"
    )
    plan_lookup = materialize_with_stats(
        partition_by_row_count(
            plans.select("source", fields.alias(plan_name)), size_groups.count
        )
    )
    rate = _sampling_rate(plan["multiplier"], config)
    priority = _sampling_priority(rate, config)
    copies = floor(rate) + when(
        (priority <= plan["last_ticket"]) | (priority == plan["extra_ticket"]), 1
    ).otherwise(0)
    output_columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "rate": rate,
        "copies": copies,
        "taken": copies * col("size"),
    }
    return (
        skew_safe_join(df, plan_lookup.for_join(), ["source"])
        .withColumns(output_columns)
        .drop(plan_name)
    )


def _compute_source_targets(
    size_groups: MaterializedFrame, weights: Weights, config: MixConfig
) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit weight until no more sources reach their cap."""
    covariate = when(col("size") > 0, _covariate(config))
    by_source = partition_by_row_count(size_groups.rows, size_groups.count).groupBy(
        "source"
    )
    sources = by_source.agg(
        F.sum("words").alias("source_size"),
        F.min(covariate).alias("least"),
        F.max(covariate).alias("most"),
        try_divide(_exact_sum(col("words") * covariate), F.sum("words")).alias(
            "typical"
        ),
    )
    weights_df = (
        weights
        if isinstance(weights, DataFrame)
        else weights(sources.select("source", "source_size"))
    )
    weights_df = weights_df.groupBy("source").agg(
        _exact_sum(col("weight")).alias("weight")
    )
    weighted = skew_safe_join(sources, weights_df, ["source"]).withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources = materialize(partition_by_row_count(weighted, size_groups.count))

    cap = col("source_size") * config.max_copies
    words_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = col("weight") * words_per_weight > cap
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * config.budget
            - F.sum(when(is_capped, cap).otherwise(0)),
            _exact_sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, cap)
            )
        words_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _solve_dual(
    size_groups: MaterializedFrame, targets: DataFrame, config: MixConfig
) -> MaterializedFrame:
    """Solve for each source's ``multiplier`` with bracketed Newton steps; null if the source contributes nothing."""
    target = col("target")
    multiplier = col("multiplier")
    gradient = col("gradient")
    log_ratio = log(try_divide(target, col("source_size")))
    bounds = [try_divide(log_ratio, col(name)) for name in ("least", "most")]
    # A capped source needs a multiplier that pushes even its shortest document's rate above the cap.
    is_capped = target >= col("source_size") * config.max_copies
    initial_guess = when(is_capped, 2 * bounds[0]).otherwise(
        try_divide(log_ratio, col("typical"))
    )
    source_columns = ["source", "source_size", "target"]
    bracket = [least(*bounds).alias("low"), greatest(*bounds).alias("high")]
    state = materialize_with_stats(
        targets.select(*source_columns, initial_guess.alias("multiplier"), *bracket)
    )

    rate = _sampling_rate(multiplier, config)
    slope = when(rate < config.max_copies, col("words") * rate * _covariate(config))
    derivatives = [
        (_exact_sum(col("words") * rate) - target).alias("gradient"),
        _exact_sum(slope).alias("hessian"),
    ]
    not_converged = F.abs(gradient) > _TOLERANCE * target + 1e-3
    low = when(gradient < 0, multiplier).otherwise(col("low"))
    high = when(gradient > 0, multiplier).otherwise(col("high"))
    newton = multiplier - try_divide(gradient, col("hessian"))
    next_multiplier = (
        when(~not_converged, multiplier)
        .when((newton > low) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    updates = [
        next_multiplier.alias("multiplier"),
        low.alias("low"),
        high.alias("high"),
        not_converged.alias("unsettled"),
    ]

    for _ in range(_MAX_NEWTON_STEPS):
        joined = skew_safe_join(
            partition_by_row_count(size_groups.rows, size_groups.count),
            state.for_join(),
            ["source"],
            "inner",
        )
        aggregated = joined.groupBy(*source_columns, "multiplier", "low", "high").agg(
            *derivatives
        )
        state = materialize_with_stats(
            partition_by_row_count(
                aggregated.select(*source_columns, *updates), size_groups.count
            ),
            count_where=col("unsettled"),
        )
        if not state.count:
            return state
    raise ArithmeticError(f"The rates of {state.count} sources did not converge.")


def _compute_rounding_cutoffs(
    sizes: DataFrame, multipliers: MaterializedFrame, config: MixConfig
) -> DataFrame:
    """Find the priority buckets whose rates are rounded up in each source.

    Buckets are selected in order while they fit within the target, up to ``last_ticket``. ``extra_ticket`` is the
    unselected bucket that best fills the remaining gap. Each source aggregates to at most ``_PRIORITY_BUCKETS``
    rows, regardless of its size.
    """
    rate = _sampling_rate(col("multiplier"), config)
    joined = skew_safe_join(sizes, multipliers.for_join(), ["source"], "inner")
    buckets = joined.groupBy(
        "source", "target", _sampling_priority(rate, config).alias("ticket")
    ).agg(
        F.sum(floor(rate) * col("size")).alias("certain"), F.sum("size").alias("words")
    )
    window = Window.partitionBy("source")
    words = col("words")
    candidates = buckets.withColumn(
        "room", col("target") - F.sum("certain").over(window)
    ).where("ticket IS NOT NULL")
    candidates = candidates.withColumn(
        "served", F.sum(words).over(window.orderBy("ticket")) <= col("room")
    )
    candidates = candidates.withColumn(
        "gap", col("room") - F.sum(when(col("served"), words).otherwise(0)).over(window)
    )
    residual = when(
        ~col("served") & (words < 2 * col("gap")),
        struct(F.abs(col("gap") - words), "ticket"),
    )
    return candidates.groupBy("source").agg(
        F.max(when(col("served"), col("ticket"))).alias("last_ticket"),
        min_by("ticket", residual).alias("extra_ticket"),
    )


def _sampling_priority(rate: Column, config: MixConfig) -> Column:
    """Return the priority bucket for an extra copy, by Pareto sampling (Rosén, 1997); null for integer rates."""
    uniform = (
        shiftrightunsigned(xxhash64("doc_id", "size", lit(config.seed)), 12) + 0.5
    ) / 2.0**52
    probability = rate - floor(rate)
    numerator = uniform * (1 - probability)
    return when(
        probability > 0,
        floor(
            _PRIORITY_BUCKETS * numerator / (numerator + probability * (1 - uniform))
        ),
    )


def _sampling_rate(multiplier: Column, config: MixConfig) -> Column:
    capped_rate = least(
        exp(multiplier * _covariate(config)), lit(float(config.max_copies))
    )
    return when(multiplier.isNotNull() & (col("size") > 0), capped_rate).otherwise(0.0)


def _covariate(config: MixConfig) -> Column:
    return F.pow("size", config.length_tilt)


def _exact_sum(values: Column) -> Column:
    """Sum the values as decimals so that the result does not depend on row order."""
    return F.sum(values.cast("decimal(38,15)")).cast("double")
