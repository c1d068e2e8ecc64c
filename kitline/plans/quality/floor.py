"""Yield and load metrics for the test floor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    struct,
)

from kitline.functions.dates import seconds_between
from kitline.functions.text import equals_ignore_case
from kitline.operators.intervals import daily_load
from kitline.plans.quality.runs import TIME_COLUMNS, read_runs, with_parsed_times
from kitline.sources.tables import Source


def first_pass_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Compute first-pass yield, final yield and retest time per program and test area.

    An attempt consists of all rows logged for one test ID. Each unit's first and last attempts are found by
    aggregation, which avoids sorting skewed keys such as a calibration unit that is retested indefinitely.
    """
    unit_key = ["program", "test_area", "unit_serial"]
    attempts = (
        with_parsed_times(read_runs(spark, source))
        .where("unit_serial IS NOT NULL AND start_time IS NOT NULL")
        .groupBy(*unit_key, "test_id")
        .agg(
            F.min("start_time").alias("start"),
            greatest(
                seconds_between(F.min("start_time"), F.max("end_time")), lit(0)
            ).alias("seconds"),
            bool_or(equals_ignore_case("test_result", "pass")).alias("passed"),
        )
    )
    attempt = struct("start", "test_id", "passed", "seconds")
    units = attempts.groupBy(unit_key).agg(
        F.min(attempt).alias("first"),
        F.max(attempt).alias("last"),
        count("*").alias("attempts"),
        F.sum("seconds").alias("seconds"),
    )
    return units.groupBy("program", "test_area").agg(
        count("*").alias("unit_count"),
        (count_if("first.passed") / count("*")).alias("first_pass_yield"),
        (count_if("last.passed") / count("*")).alias("final_yield"),
        F.sum(col("attempts") - 1).alias("retest_count"),
        (F.sum(col("seconds") - col("first.seconds")) / 60).alias("retest_minutes"),
    )


def area_peak_load(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily test minutes and peak concurrency per test area, after deduplicating runs."""
    runs = (
        with_parsed_times(read_runs(spark, source).where(isnotnull("test_area")))
        .select("test_area", "test_id", *TIME_COLUMNS)
        .toDF("test_area", "test_id", "start", "end")
        .where("end > start")
        .distinct()
    )
    return daily_load(runs, ["test_area"]).select(
        "test_area",
        col("day").alias("load_date"),
        col("intervals").alias("run_count"),
        (col("seconds") / 60).alias("test_minutes"),
        col("peak").alias("peak_runs"),
    )
