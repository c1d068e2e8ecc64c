"""Exact quantiles of groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from kitline.operators.joins import skew_safe_join
from kitline.operators.running import with_running_aggregates


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return the keys and one linearly interpolated quantile of the non-null values per entry of ``probabilities``.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This function instead counts
    each distinct value, computes cumulative counts across tasks, and keeps only the values adjacent to each quantile.
    """
    value_counts = (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_copies"))
    )
    ranked = with_running_aggregates(
        value_counts, keys, [value_col], sums={"_smaller": col("_copies")}
    )
    group_sizes = ranked.groupBy(*keys).agg(F.sum("_copies").alias("_size"))

    def get_value_at(index: Column) -> Column:
        contains_index = (col("_smaller") <= index) & (
            index < col("_smaller") + col("_copies")
        )
        return F.max(when(contains_index, col(value_col).cast("double")))

    def interpolate_quantile(probability: float) -> Column:
        position = (col("_size") - 1) * probability
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    grouped = skew_safe_join(ranked, group_sizes, keys).groupBy(*keys)
    return grouped.agg(
        *[
            interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ]
    )
