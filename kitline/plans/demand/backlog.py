"""Job on-time completion and backlog metrics."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from kitline.functions.dates import month_start
from kitline.functions.numbers import exact_mean
from kitline.plans import jobs
from kitline.sources.tables import Source, Tables


def job_on_time_completion(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Count on-time, late and unfinished jobs due before ``as_of`` (default: today) per company and due month."""
    days_late = datediff("job_completion_date", "req_due_date")
    return (
        Tables(spark, source)
        .manufacturing_jobs.where(col("req_due_date") < (as_of or date.today()))
        .groupBy("company", month_start("req_due_date").alias("due_month"))
        .agg(
            count("*").alias("job_count"),
            count_if(days_late <= 0).alias("on_time_jobs"),
            count_if(days_late > 0).alias("late_jobs"),
            count_if(days_late.isNull()).alias("unfinished_jobs"),
            (count_if(days_late <= 0) / count("*")).alias("on_time_rate"),
            exact_mean(when(days_late > 0, days_late)).alias("mean_days_late"),
        )
    )


def open_job_backlog(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Reconstruct open jobs, open quantity and overdue jobs for each day before ``as_of`` (default: today).

    To avoid exploding jobs into one row per day, each job emits a delta when it starts, becomes overdue and
    ends. The backlog is the running sum of those deltas.
    """
    last_day = (as_of or date.today()) - timedelta(days=1)
    start = col("create_date")
    # If a job was completed before it was created, clamp its end to its start so that its deltas cancel out.
    end = when(isnotnull("job_completion_date"), greatest("job_completion_date", start))
    overdue_from = when(
        isnotnull("req_due_date"), greatest(date_add("req_due_date", 1), start)
    )
    overdue_until = when(
        end.isNotNull() & overdue_from.isNotNull(), greatest(end, overdue_from)
    )
    deltas = array(
        _backlog_delta(start, opened=1),
        _backlog_delta(end, opened=-1),
        _backlog_delta(overdue_from, overdue=1),
        _backlog_delta(overdue_until, overdue=-1),
    )
    daily_deltas = (
        jobs.filter_producing_jobs(Tables(spark, source).manufacturing_jobs)
        .where(start <= last_day)
        .select("company", "prod_qty", inline(deltas))
        .where(col("day") <= last_day)
        .groupBy("company", "day")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum(col("opened") * col("prod_qty")).alias("opened_qty"),
            F.sum("overdue").alias("overdue"),
        )
    )
    running_window = Window.partitionBy("company").orderBy("day")
    interval_end = coalesce(
        date_sub(lead("day").over(running_window), 1), lit(last_day)
    )
    backlog_intervals = daily_deltas.select(
        "company",
        sequence("day", interval_end).alias("backlog_date"),
        F.sum("opened").over(running_window).alias("open_jobs"),
        F.sum("opened_qty").over(running_window).cast("double").alias("open_qty"),
        F.sum("overdue").over(running_window).alias("overdue_jobs"),
    )
    return backlog_intervals.withColumn("backlog_date", explode("backlog_date"))


def _backlog_delta(day: Column, opened: int = 0, overdue: int = 0) -> Column:
    return struct(
        day.alias("day"), lit(opened).alias("opened"), lit(overdue).alias("overdue")
    )
