"""Sessionization and concurrency counts for time intervals.

Rows are aggregated first per key and second, then per key and day. Only a key's daily summaries, whose number
is bounded by the date range, are ever processed together in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    expr,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from kitline.functions.dates import SECONDS_PER_DAY, seconds_between


def merge_intervals(
    rows: DataFrame, keys: Sequence[str], gap_seconds: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (``start``, ``end``) that overlap or are at most ``gap_seconds`` apart.

    The ``sum_cols`` are summed per merged interval. The result has the same layout as the input, so it can be
    merged again with late-arriving intervals.
    """
    merge_aggs = [
        F.max("end").alias("end"),
        *[F.sum(name).alias(name) for name in sum_cols],
    ]

    def merge_within(intervals: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy("start")
        latest_end = F.max("end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "_after_gap", seconds_between(latest_end, "start") > gap_seconds
            )
            .withColumn("_gaps", count_if("_after_gap").over(window))
            .groupBy(*group_keys, "_gaps")
            .agg(F.min("start").alias("start"), *merge_aggs)
            .select(*keys, "start", "end", *sum_cols)
        )

    by_start = (
        rows.groupBy(*keys, "start")
        .agg(*merge_aggs)
        .withColumn("_day", to_date("start"))
    )
    return merge_within(merge_within(by_start, [*keys, "_day"]), keys)


def daily_load(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate half-open intervals (``start`` < ``end``) by key and by each ``day`` they overlap.

    Returns the number of ``intervals`` overlapping the day, their total ``seconds`` within it, and the ``peak``
    concurrency. Each interval produces two events, regardless of how many days it spans.
    """
    # An interval ending at midnight ends on the previous day and does not overlap the next.
    last_day = to_date(col("end") - expr("INTERVAL 1 MICROSECOND"))
    events = rows.select(
        *keys,
        inline(
            array(
                _event_struct("start", to_date("start"), 1),
                _event_struct("end", last_day, -1),
            )
        ),
    )
    by_second = events.groupBy(*keys, "day", "second").agg(
        F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
    )
    intraday_window = Window.partitionBy(*keys, "day").orderBy("second")
    daily_totals = (
        by_second.withColumn("rise", F.sum("change").over(intraday_window))
        .groupBy(*keys, col("day").alias("event_day"))
        .agg(
            F.sum("change").alias("change"),
            F.sum("starts").alias("starts"),
            greatest(F.max("rise"), lit(0)).alias("rise"),
            F.sum(col("change") * (SECONDS_PER_DAY - col("second"))).alias(
                "extra_seconds"
            ),
        )
    )

    daily_window = Window.partitionBy(*keys).orderBy("event_day")
    fill_until = when(
        col("left_open") > 0, date_sub(lead("event_day").over(daily_window), 1)
    )
    calendar = (
        daily_totals.withColumn("left_open", F.sum("change").over(daily_window))
        .withColumn("last_day", coalesce(fill_until, "event_day"))
        .withColumn("day", explode(sequence("event_day", "last_day")))
    )

    def zero_unless_event_day(name: str) -> Column:
        return when(col("day") == col("event_day"), col(name)).otherwise(0)

    open_at_day_start = col("left_open") - zero_unless_event_day("change")
    return calendar.select(
        *keys,
        "day",
        (open_at_day_start + zero_unless_event_day("starts")).alias("intervals"),
        (
            open_at_day_start * SECONDS_PER_DAY + zero_unless_event_day("extra_seconds")
        ).alias("seconds"),
        (open_at_day_start + zero_unless_event_day("rise")).alias("peak"),
    )


def _event_struct(time_col: str, day: Column, delta: int) -> Column:
    second_of_day = seconds_between(day.cast("timestamp_ntz"), time_col)
    return struct(
        day.alias("day"), second_of_day.alias("second"), lit(delta).alias("change")
    )
