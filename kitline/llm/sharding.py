"""Sharding by extendible hashing, using only built-in DataFrame functions.

A bucket holds the rows whose key hashes share a bit prefix. Its id is that prefix with a leading 1 bit:
the whole corpus is bucket 1, and bucket b splits into 2b and 2b + 1. Only buckets over the byte limit split,
so when a corpus grows, every shard that still fits keeps its id and its rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from kitline.operators.frames import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
    union_all,
    unique_column_name,
)
from kitline.sources.folder import Location

SHARD_BYTES = 32 << 20
SHARD_KEYS = ("doc_id", "text")

_HASH_BITS = 62
# Extra hash bits that each pass examines beyond the depth at which uniformly filled buckets would fit.
_LOOKAHEAD_BITS = 3


def assign_shards(
    documents: DataFrame,
    max_bytes: int = SHARD_BYTES,
    keys: Sequence[str] = SHARD_KEYS,
    gather: bool = False,
) -> DataFrame:
    """Assign each row to a shard holding at most ``max_bytes`` of UTF-8 ``text``.

    Adds the row's ``n_bytes`` and its shard's ``shard_id``, ``shard_depth`` (hash bits used), ``shard_rows`` and
    ``shard_bytes``. The result is independent of row order and partitioning. With ``gather``, the rows of each
    shard are also contiguous within one partition, at the cost of one shuffle of the documents.

    Null text counts as zero bytes, and null is a valid key value. Rows are inseparable only if they match on all
    ``keys``, so neither a skewed id nor a heavily duplicated text overflows a shard. If inseparable rows, or one
    long text, exceed the limit, they get a dedicated shard whose ``shard_bytes`` exceeds ``max_bytes``.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte.")
    address = shiftrightunsigned(xxhash64(*keys), 64 - _HASH_BITS) + (1 << _HASH_BITS)
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    entries = materialize(
        documents.select(address.alias("address"), n_bytes.alias("n_bytes"))
    )
    total_bytes = entries.agg(F.sum("n_bytes")).first()[0] or 0
    shards = materialize_with_stats(
        _split_oversized_buckets(
            entries, _bits_to_fit(total_bytes, max_bytes), max_bytes
        )
    )
    prefix_bits = shards.rows.agg(F.min("depth")).first()[0] or 0

    prefix_col = unique_column_name(documents, "_slot")
    shard_col = unique_column_name(documents, "_shard")
    prefix = _bucket_id(address, lit(prefix_bits))
    shard = col(shard_col)
    shard_index = _build_shard_index(shards.rows, prefix_bits).toDF(
        prefix_col, shard_col
    )
    shard_index = shard_index.hint("broadcast" if shards.is_small else "shuffle_hash")
    join_condition = (prefix == col(prefix_col)) & (
        _bucket_id(address, shard["depth"]) == shard["bucket"]
    )
    new_columns = {
        "n_bytes": n_bytes,
        "shard_id": shard["bucket"],
        "shard_depth": shard["depth"],
        "shard_rows": shard["n_rows"],
        "shard_bytes": shard["n_bytes"],
    }
    # No shard spans two prefixes, so one shuffle by prefix co-locates each shard's rows and is reused by the join.
    input_df = documents.repartition(prefix) if gather else documents
    sharded = (
        input_df.join(shard_index, join_condition, "left")
        .withColumns(new_columns)
        .drop(prefix_col, shard_col)
    )
    return sharded.sortWithinPartitions("shard_id") if gather else sharded


def write_shards(
    documents: DataFrame,
    output_dir: Location,
    max_bytes: int = SHARD_BYTES,
    keys: Sequence[str] = SHARD_KEYS,
) -> None:
    """Write each shard of :func:`assign_shards` as one Parquet file in ``shard_id=<id>`` under a new ``output_dir``."""
    assign_shards(documents, max_bytes, keys, gather=True).write.partitionBy(
        "shard_id"
    ).parquet(str(output_dir))


def _split_oversized_buckets(
    entries: DataFrame, depth: int, max_bytes: int
) -> DataFrame:
    """Repeatedly split oversized buckets and return the non-empty leaves. Each pass covers several hash bits."""
    should_split = (col("n_bytes") > max_bytes) & (col("first") < col("last"))
    pass_results, min_depth = [], 0
    while True:
        buckets = materialize_with_stats(
            _compute_bucket_sizes(entries, min_depth, depth),
            count_where=should_split & (col("depth") == depth),
        )
        pass_results.append(buckets.rows)
        if not buckets.count:
            break
        oversized = buckets.rows.where(should_split & (col("depth") == depth))
        entries = materialize(
            _filter_to_buckets(
                entries, materialize_with_stats(oversized.select("bucket")), depth
            )
        )
        largest_bucket_bytes = oversized.agg(F.max("n_bytes")).first()[0]
        min_depth = depth + 1
        depth = min(depth + _bits_to_fit(largest_bucket_bytes, max_bytes), _HASH_BITS)

    buckets = union_all(pass_results)
    child_ids = buckets.where(should_split).select(
        explode(array(col("bucket") * 2, col("bucket") * 2 + 1))
    )
    reachable_ids = buckets.where("depth = 0").select("bucket").union(child_ids)
    return buckets.where(~should_split).join(reachable_ids, "bucket", "left_semi")


def _compute_bucket_sizes(
    entries: DataFrame, min_depth: int, max_depth: int
) -> DataFrame:
    """Aggregate the rows, bytes and address range of each non-empty bucket from ``min_depth`` to ``max_depth``."""
    range_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
    aggs = [
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
        *range_aggs,
    ]
    address = col("address")
    row_stats = entries.select(
        lit(1).alias("n_rows"), "n_bytes", address.alias("first"), address.alias("last")
    )
    deepest_buckets = row_stats.groupBy(_bucket_id(col("first"), lit(max_depth))).agg(
        *aggs
    )
    levels = deepest_buckets.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    return levels.groupBy(
        _bucket_id(col("first"), col("depth")).alias("bucket"), "depth"
    ).agg(*aggs)


def _filter_to_buckets(
    entries: DataFrame, buckets: MaterializedFrame, depth: int
) -> DataFrame:
    return entries.join(
        buckets.for_join(),
        _bucket_id(col("address"), lit(depth)) == col("bucket"),
        "left_semi",
    )


def _build_shard_index(shards: DataFrame, prefix_bits: int) -> DataFrame:
    """Return one row per shard, keyed by its hash prefix at the minimum shard depth.

    Hashes are uniformly distributed, so each prefix maps to only a few shards, and two long texts with similar
    hashes do not repeatedly double the size of the index.
    """
    return shards.select(
        _bucket_id(col("first"), lit(prefix_bits)),
        struct("bucket", "depth", "n_rows", "n_bytes"),
    )


def _bucket_id(address: Column, depth: Column) -> Column:
    return call_function("shiftright", address, _HASH_BITS - depth)


def _bits_to_fit(n_bytes: int, max_bytes: int) -> int:
    return min((n_bytes // max_bytes).bit_length() + _LOOKAHEAD_BITS, _HASH_BITS)
