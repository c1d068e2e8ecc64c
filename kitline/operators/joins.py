"""Join utilities for nullable or skewed keys."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from kitline.operators.frames import (
    MaterializedFrame,
    estimated_size,
    unique_column_name,
)
from kitline.session import broadcast_limit, get_shuffle_partitions

_MAX_IN_LIST_KEYS = 100

# A hash table cannot spill, so tables with more file bytes than this per shuffle partition use a sort-merge join.
_HASHED_BYTES_PER_PARTITION = 32 << 20

# Gives the Bloom filter a false positive rate of about 1%.
_FILTER_BITS_PER_KEY = 10


def skew_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``table`` to ``rows`` on ``keys``, allowing Spark to split skewed partitions of ``rows``.

    Adaptive query execution broadcasts ``table`` if it is small at runtime and otherwise splits skewed partitions.
    It only splits when both sides come directly from a shuffle whose partitioning no later step relies on, which
    rules out a plain join next to an aggregate on the same keys. A null-safe join partitions on its own derived
    expressions and therefore always qualifies.
    """
    aliases = {key: unique_column_name(rows, f"_lookup_{key}") for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def hint_shuffle_hash(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if ``table`` is too large to broadcast but small enough to hash per partition.

    The other side is then streamed, whereas the default sort-merge join buffers it in each task as well. Only
    file-backed tables get the hint, as the size of any other is unknown.
    """
    spark = table.sparkSession
    fits_hash_join = (
        broadcast_limit(spark)
        < estimated_size(table)
        <= get_shuffle_partitions(spark) * _HASHED_BYTES_PER_PARTITION
    )
    return (
        table.hint("shuffle_hash") if fits_hash_join and table.inputFiles() else table
    )


def semi_join(
    rows: DataFrame, lookup: MaterializedFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose ``keys`` occur in ``lookup``. A small lookup is broadcast to avoid shuffling ``rows``."""
    lookup_keys = lookup.rows.select(*keys)
    return skew_safe_join(
        rows,
        broadcast(lookup_keys) if lookup.is_small else lookup_keys.distinct(),
        keys,
        "left_semi",
    )


def prefilter_by_keys(
    rows: DataFrame, batch: MaterializedFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose ``keys`` are not in ``batch``, to reduce the shuffle when it is too large to broadcast."""
    key_types_match = rows.select(*keys).dtypes == batch.rows.select(*keys).dtypes
    return (
        rows.where(bloom_filter_predicate(batch.rows, batch.count, keys))
        if key_types_match and not batch.is_small
        else rows
    )


def bloom_filter_predicate(
    lookup: DataFrame, row_count: int, keys: Sequence[str]
) -> Column:
    """Build a predicate matching all ``keys`` in the ``row_count`` rows of ``lookup``, with few false positives.

    Matching is null-safe, and the keys must have the same types on both sides. This is the runtime Bloom filter
    that Spark adds to joins of known size, which has no Python API. If it would exceed Spark's size limit for
    those filters (8 MiB by default), none is built and every row passes.
    """
    spark = lookup.sparkSession
    num_items = max(row_count, 1)
    num_bits = num_items * _FILTER_BITS_PER_KEY
    if num_bits > int(
        spark.conf.get("spark.sql.optimizer.runtime.bloomFilter.maxNumBits")
    ):
        return lit(True)
    expressions = spark._jvm.org.apache.spark.sql.catalyst.expressions
    key_hash = xxhash64(*keys)

    def call_catalyst(constructor: Callable, *args: Column) -> Column:
        expression = constructor(
            *[spark._jsparkSession.expression(arg._jc) for arg in args]
        )
        return Column(
            spark._jvm.org.apache.spark.sql.classic.ExpressionUtils.column(expression)
        )

    size_args = [lit(size).cast("long") for size in (num_items, num_bits)]
    bloom_filter = lookup.agg(
        call_catalyst(expressions.aggregate.BloomFilterAggregate, key_hash, *size_args)
    ).scalar()
    return coalesce(
        call_catalyst(expressions.BloomFilterMightContain, bloom_filter, key_hash),
        lit(False),
    )


def key_pushdown_predicate(batch: MaterializedFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that matches all rows with the batch's ``keys`` and lets a scan skip most others.

    Unlike a join, it can be pushed down to the scan. Each string or integer key gets an IN list for a small batch
    or a min/max range for a larger one. If the files are sorted by the keys, most of them are skipped.
    """
    pushdown_keys = [
        name
        for name in keys
        if isinstance(batch.rows.schema[name].dataType, StringType | IntegralType)
    ]
    first_rows = batch.rows.select(pushdown_keys).head(_MAX_IN_LIST_KEYS + 1)
    if pushdown_keys and len(first_rows) > _MAX_IN_LIST_KEYS:
        ranges = batch.rows.agg(
            *[
                struct(F.min(name), F.max(name), bool_or(isnull(name)))
                for name in pushdown_keys
            ]
        )
        conditions = [
            (col(name).between(*bounds), has_nulls)
            for name, (*bounds, has_nulls) in zip(pushdown_keys, ranges.first())
        ]
    else:
        key_values = [{row[name] for row in first_rows} for name in pushdown_keys]
        conditions = [
            (col(name).isin(sorted(values - {None})), None in values)
            for name, values in zip(pushdown_keys, key_values)
        ]
    predicates = [
        condition | isnull(name) if has_nulls else condition
        for name, (condition, has_nulls) in zip(pushdown_keys, conditions)
    ]
    return reduce(operator.and_, predicates, lit(True))
