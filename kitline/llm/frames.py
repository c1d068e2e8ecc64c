"""DataFrame and column helpers shared by the corpus operators."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    transform,
    xxhash64,
)

from kitline.operators.frames import MaterializedFrame, unique_column_name
from kitline.operators.joins import skew_safe_join

# A word delimited by ASCII whitespace, which in Java regexes is exactly the space and U+0009 to U+000D.
WORD_PATTERN = r"\S+"

_NARROW_ROWS_PER_TASK = 100_000
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BLOOM_WORDS = 1 << 19


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``, even those inside array functions."""
    return transform(array(value), lambda x: body(x))[0]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 2 MiB, unless the session already sets a limit.

    Spark's default lets a batch of texts grow to 64 MiB. Each batch is copied several times off-heap, in both the JVM
    and Python, and the allocators retain that memory for the lifetime of the executor.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "2m")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it once regardless of downstream filters."""
    name = unique_column_name(df, "_record")
    nested = df.withColumn(name, explode(array(struct_col)))
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def partition_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce to the partition count needed for about ``row_count`` narrow rows, reducing per-iteration overhead."""
    return df.coalesce(max(1, math.ceil(row_count / _NARROW_ROWS_PER_TASK)))


def sparse_join(
    df: DataFrame, lookup: MaterializedFrame, join_key: str, how: str
) -> DataFrame:
    """Join a wide ``df`` to a ``lookup`` table that few rows match, without shuffling the unmatched rows.

    A table too large to broadcast is summarised in a Bloom filter of at most 4 MiB, which prefilters the rows
    for the exact join. Above roughly ten million keys the false positive rate keeps rising, but the result is
    unaffected. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if lookup.is_small:
        return skew_safe_join(df, lookup.for_join(), [join_key], how)

    key_hash = xxhash64(col(join_key).cast(df.schema[join_key].dataType))
    slot = pmod(key_hash, lit(_BLOOM_WORDS))
    one = lit(1).cast("long")
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (32, 40, 48)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)

    slot_name = unique_column_name(df, "_bloom_slot")
    bits_name = unique_column_name(df, "_bloom_bits")
    bloom = broadcast(
        lookup.rows.groupBy(slot.alias(slot_name)).agg(bit_or(bitmask).alias(bits_name))
    )
    might_match = (slot == col(slot_name)) & (
        col(bits_name).bitwiseAND(bitmask) == bitmask
    )
    joined = skew_safe_join(
        df.join(bloom, might_match, "left_semi"), lookup.rows, [join_key], how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        df.join(bloom, might_match, "left_anti"), allowMissingColumns=True
    )
