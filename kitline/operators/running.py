"""Skew-safe running sums and forward fills over groups of any size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from kitline.functions.numbers import ColumnOrName, coalesce_zero
from kitline.operators.frames import materialize, materialize_with_stats
from kitline.operators.joins import skew_safe_join
from kitline.session import get_hot_group_threshold, get_shuffle_partitions

Expressions = Mapping[str, Column]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sums: Expressions | None = None,
    lasts: Expressions | None = None,
) -> DataFrame:
    """Add columns that aggregate the preceding rows of each group, excluding the current row.

    A window sorts a whole group in one task, so a plain window is used only for non-skewed groups. Hot groups, with
    more rows than ``spark.kitline.hotGroupRows``, are detected by a count and split across multiple tasks.

    Args:
        keys: Grouping columns. Null keys are grouped together.
        order_by: Sort columns (ascending, nulls first). There must be no ties within a group.
        sums: Maps output column names to expressions summed over the preceding rows, defaulting to 0.
        lasts: Maps output column names to expressions whose last non-null value in the preceding rows is returned.
    """
    sums, lasts = sums or {}, lasts or {}
    window_exprs = _window_aggregates(_preceding_window(keys, order_by), sums, lasts)
    materialized = materialize_with_stats(df)
    threshold = get_hot_group_threshold(df.sparkSession)
    if materialized.count <= threshold:
        return materialized.rows.withColumns(window_exprs)

    hot_keys = materialize_with_stats(
        materialized.rows.groupBy(*keys)
        .count()
        .where(col("count") > threshold)
        .select(*keys)
    )
    if not hot_keys.count:
        return materialized.rows.withColumns(window_exprs)
    regular_df = skew_safe_join(
        materialized.rows, hot_keys.for_join(), keys, "left_anti"
    ).withColumns(window_exprs)
    hot_df = skew_safe_join(materialized.rows, hot_keys.for_join(), keys, "left_semi")
    block_count = min(
        math.ceil(materialized.count / threshold),
        get_shuffle_partitions(df.sparkSession),
    )
    return regular_df.unionByName(
        _aggregate_in_blocks(hot_df, block_count, keys, order_by, sums, lasts)
    )


def with_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row index within each group, sorted by ``order_by``."""
    return with_running_aggregates(df, keys, order_by, sums={output_col: lit(1)})


def _aggregate_in_blocks(
    df: DataFrame,
    block_count: int,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sums: Expressions,
    lasts: Expressions,
) -> DataFrame:
    """Range-partition rows into blocks, apply the window per block, and merge in the preceding blocks' aggregates."""
    # Range boundaries are sampled, so materialize the blocks to keep them consistent across both reads.
    partitioned = df.repartitionByRange(block_count, *keys, *order_by)
    blocks = materialize(partitioned.withColumn("_block", spark_partition_id()))
    block_key = [*keys, "_block"]

    sort_key = struct(*order_by)
    block_aggs = blocks.groupBy(block_key).agg(
        *[F.sum(expr).alias(name) for name, expr in sums.items()],
        *[
            max_by(expr, when(expr.isNotNull(), sort_key)).alias(name)
            for name, expr in lasts.items()
        ],
    )
    prefix_exprs = _window_aggregates(
        _preceding_window(keys, ["_block"]), _column_refs(sums), _column_refs(lasts)
    )
    prefix_aggs = block_aggs.withColumns(prefix_exprs).select(
        *block_key, struct(*prefix_exprs).alias("_carried")
    )

    local_exprs = _window_aggregates(
        _preceding_window(block_key, order_by), sums, lasts
    )
    combined = {
        name: _add_partial_sums(
            local_exprs[name], col("_carried")[name], block_aggs.schema[name].dataType
        )
        for name in sums
    }
    combined |= {
        name: coalesce(local_exprs[name], col("_carried")[name]) for name in lasts
    }
    joined = skew_safe_join(
        blocks, materialize_with_stats(prefix_aggs).for_join(), block_key
    )
    return joined.withColumns(combined).drop("_block", "_carried")


def _add_partial_sums(left: Column, right: Column, sum_type: DataType) -> Column:
    """Add two partial sums. Decimals reserve one digit of precision for the carry, or Spark would reduce the scale."""
    is_decimal = isinstance(sum_type, DecimalType)
    operand_type = (
        DecimalType(sum_type.precision - 1, sum_type.scale) if is_decimal else sum_type
    )
    return left.cast(operand_type) + right.cast(operand_type)


def _window_aggregates(
    window: WindowSpec, sums: Expressions, lasts: Expressions
) -> dict[str, Column]:
    running_sums = {
        name: coalesce_zero(F.sum(expr).over(window)) for name, expr in sums.items()
    }
    return running_sums | {
        name: last(expr, ignorenulls=True).over(window) for name, expr in lasts.items()
    }


def _column_refs(expressions: Expressions) -> Expressions:
    return {name: col(name) for name in expressions}


def _preceding_window(
    keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
