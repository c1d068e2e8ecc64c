"""Backfill streaming jobs from historical feed data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from kitline.session import new_scratch_path
from kitline.sources.feeds import Inbox
from kitline.sources.folder import Location
from kitline.sources.stored import StoredTable
from kitline.sources.tables import Source, Tables


def backfill(
    spark: SparkSession,
    source: Source,
    feed_name: str,
    build_writer: Callable[[DataFrame, Location], DataStreamWriter],
    output: Location | None,
    result_table: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a feed through the streaming job from ``build_writer`` and return its result table under ``output``.

    Historical rows are written to ``output/inbox`` in arrival order, one batch at a time. For each batch, the job
    resumes from its checkpoint, processes the available data and stops. Rerunning with the same output directory
    ingests any rows added since, including late arrivals, and a live stream on the inbox can take over.
    """
    output = output or new_scratch_path(spark, f"{feed_name}_{result_table}")
    feed_df = Tables(spark, source).read(feed_name)
    inbox = Inbox(spark, f"{output}/inbox", feed_name)

    def process_available() -> None:
        build_writer(inbox.stream(), output).trigger(
            availableNow=True
        ).start().awaitTermination()

    no_new_data = True
    for _ in inbox.deliver(feed_df, num_batches):
        process_available()
        no_new_data = False
    # With no new data, write an empty batch so the job finishes any interrupted micro-batch or creates its empty tables.
    if no_new_data:
        inbox.land(feed_df.limit(0))
        process_available()
    return StoredTable(spark, f"{output}/{result_table}").read()
