"""The ``foreachBatch`` sink shared by all streaming jobs."""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from kitline.sources.folder import Location
from kitline.sources.stored import StoredTable

# PySpark starts its Py4J callback server lazily, and that initialization is not thread-safe.
_CALLBACK_SETUP_LOCK = threading.Lock()


def for_each_batch(
    stream_df: DataFrame, output: Location, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each micro-batch and its ID to ``handler``, which must be idempotent because the last batch may be replayed.

    The checkpoint is stored alongside the job's tables because their committed batch IDs are specific to it.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    with _CALLBACK_SETUP_LOCK:
        return writer.foreachBatch(handler)


def upsert_totals(
    totals_df: DataFrame, output: Location, table_name: str, key: Sequence[str]
) -> DataStreamWriter:
    """Upsert the updated rows of a streaming aggregation. They are full totals, not deltas, so replays are idempotent."""
    return for_each_batch(
        totals_df,
        output,
        lambda batch_df, _: StoredTable(
            batch_df.sparkSession, f"{output}/{table_name}"
        ).upsert(batch_df, key),
    )
