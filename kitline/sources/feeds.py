"""Incremental ingestion of feed tables, either as numbered batches or as streams."""

import uuid
from collections.abc import Iterator
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct, to_date, to_json, xxhash64

from kitline.functions.dates import timestamp_ntz_literal
from kitline.operators.frames import materialize, materialize_with_stats
from kitline.operators.joins import semi_join
from kitline.sources.folder import Folder, Location
from kitline.sources.schemas import SCHEMAS

# The arrival timestamp column of each feed.
ARRIVAL_COLUMNS = {
    "job_changes": "received_at",
    "po_receipts": "posted_at",
    "test_runs": "logged_at",
}

# Test requests have no arrival timestamp, so they are ingested in ID order.
SEQUENCE_COLUMNS = {"test_requests": "request_id"}

_DELIVERY_PREFIX = "delivery-"
_IDS_PER_RANGE = 1 << 16


class Inbox:
    """A landing directory that receives each feed row exactly once, in batches (deliveries) numbered from 1.

    New rows are detected by diffing the feed against the ingested data rather than by a high-water mark. Late
    rows are therefore picked up whatever their arrival timestamp, and a duplicate of an ingested row counts as new.
    """

    def __init__(self, spark: SparkSession, path: Location, feed_name: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._name = feed_name
        self._is_timed = feed_name in ARRIVAL_COLUMNS
        self._position = col((ARRIVAL_COLUMNS | SEQUENCE_COLUMNS)[feed_name])

    def deliver(self, feed_df: DataFrame, num_batches: int) -> Iterator[int]:
        """Ingest new rows in up to ``num_batches`` equal arrival-time or ID ranges, yielding each batch ID."""
        pending_df = self._undelivered(feed_df)
        min_offset, max_offset = pending_df.agg(
            F.min(self._position), F.max(self._position)
        ).first()
        if min_offset is None:
            return
        for cutoff in sorted(
            {
                min_offset + (max_offset - min_offset) * i // num_batches
                for i in range(1, num_batches + 1)
            }
        ):
            in_batch = self._position.isNull() | (
                self._position
                <= (timestamp_ntz_literal(cutoff) if self._is_timed else cutoff)
            )
            yield self.land(pending_df.where(in_batch))
            pending_df = pending_df.where(~in_batch)

    def batches(
        self, feed_df: DataFrame, num_batches: int, after: int | None
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield the ID and rows of each batch with an ID above ``after``: existing batches first, then new ones."""
        backlog_ids = range((after or 0) + 1, self._count() + 1)
        for batch_id in chain(backlog_ids, self.deliver(feed_df, num_batches)):
            yield batch_id, self._read(batch_id)

    def land(self, df: DataFrame) -> int:
        """Atomically write ``df`` as the next batch and return its ID."""
        # Spark's file source ignores names that begin with an underscore.
        staging_name = f"_{uuid.uuid4().hex}"
        batch_id = self._count() + 1
        df.write.parquet(self._folder.locate(staging_name))
        self._folder.reveal(staging_name, _format_delivery_name(batch_id))
        return batch_id

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all existing and future batches."""
        return read_stream(self._spark, self._name, self._folder.path)

    def _count(self) -> int:
        return sum(name.startswith(_DELIVERY_PREFIX) for name in self._folder.names())

    def _read(self, *batch_ids: int) -> DataFrame:
        paths = [
            self._folder.locate(_format_delivery_name(batch_id))
            for batch_id in batch_ids
        ]
        return self._spark.read.schema(SCHEMAS[self._name]).parquet(*paths)

    def _undelivered(self, feed_df: DataFrame) -> DataFrame:
        """Return the rows not yet ingested. Only date or ID buckets whose checksums differ are compared row by row."""
        if not (num_batches := self._count()):
            return feed_df
        bucket = (
            to_date(self._position)
            if self._is_timed
            else floor(self._position / _IDS_PER_RANGE)
        )
        source_df, ingested_df = (
            df.withColumn("_stretch", bucket)
            for df in (feed_df, self._read(*range(1, num_batches + 1)))
        )
        checksum = xxhash64(to_json(struct(*feed_df.columns)), self._position).cast(
            "decimal(20,0)"
        )
        checksums_df = source_df.select("_stretch", checksum.alias("sum")).union(
            ingested_df.select("_stretch", -checksum)
        )
        changed_buckets = materialize_with_stats(
            checksums_df.groupBy("_stretch")
            .agg(F.sum("sum").alias("sum"))
            .where("sum != 0")
        )
        source_df, ingested_df = (
            semi_join(df, changed_buckets, ["_stretch"]).drop("_stretch")
            for df in (source_df, ingested_df)
        )
        return materialize(source_df.exceptAll(ingested_df))


def read_stream(
    spark: SparkSession, feed_name: str, path: Location, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, using the feed's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[feed_name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(str(path))


def _format_delivery_name(batch_id: int) -> str:
    return f"{_DELIVERY_PREFIX}{batch_id:09d}"
