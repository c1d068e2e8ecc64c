"""Streaming jobs for test runs and test requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    struct,
    to_date,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from kitline.functions.dates import (
    parse_tester_time,
    seconds_between,
    timestamp_ntz_literal,
)
from kitline.functions.text import equals_ignore_case
from kitline.operators.forest import Forest
from kitline.operators.frames import materialize, materialize_with_stats, union_all
from kitline.operators.intervals import merge_intervals
from kitline.operators.joins import skew_safe_join
from kitline.plans.models.duration_model import (
    duration_model_train,
    load_or_train_duration_model,
    score_requests,
)
from kitline.plans.quality.durations import duration_aggregates, summarize_in_minutes
from kitline.plans.quality.runs import (
    CATEGORY_COLUMNS,
    TIME_COLUMNS,
    with_durations,
    with_parsed_times,
)
from kitline.session import new_scratch_path
from kitline.sources.csv_files import is_published
from kitline.sources.folder import Location
from kitline.sources.stored import StoredTable
from kitline.sources.tables import Source
from kitline.streaming.backfill import backfill
from kitline.streaming.sink import for_each_batch, upsert_totals

IDLE_SECONDS = 30 * 60

# Deduplication keeps the version of a run with the latest logged_at; the other columns are tiebreakers.
_PRECEDENCE_COLUMNS = [
    "logged_at",
    "test_result",
    "program",
    "test_area",
    *TIME_COLUMNS,
]


def follow_monthly_durations(runs: DataFrame, output: Location) -> DataStreamWriter:
    """Maintain each test area's monthly duration distribution in ``output/months``."""
    key = ["test_area", "test_year", "test_month"]
    monthly_stats_df = (
        with_durations(runs)
        .where(isnotnull("start_time"))
        .groupBy(key)
        .agg(*duration_aggregates())
    )
    return upsert_totals(summarize_in_minutes(monthly_stats_df), output, "months", key)


def follow_failure_rates(runs: DataFrame, output: Location) -> DataStreamWriter:
    """Maintain per-program failure rates over seven-day windows, sliding daily at midnight, in ``output/windows``."""
    failure_rates_df = (
        with_parsed_times(runs, ["start_time"])
        .groupBy("program", window("start_time", "7 days", "1 day"))
        .agg(
            count("*").alias("run_count"),
            count_if(equals_ignore_case("test_result", "fail")).alias("fail_count"),
        )
        .select(
            "program",
            to_date("window.start").alias("window_start"),
            "run_count",
            "fail_count",
        )
        .withColumn("fail_rate", col("fail_count") / col("run_count"))
    )
    return upsert_totals(
        failure_rates_df, output, "windows", ["program", "window_start"]
    )


def follow_latest_runs(runs: DataFrame, output: Location) -> DataStreamWriter:
    """Upsert each run's latest version into ``output/runs``; rows with no valid start time go to ``output/quarantine``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = batch_df.where(parse_tester_time("start_time").isNull())
        StoredTable(batch_df.sparkSession, f"{output}/quarantine").append(
            invalid_df, batch_id
        )

        table = StoredTable(batch_df.sparkSession, f"{output}/runs")
        version = struct(*_PRECEDENCE_COLUMNS)
        valid_df = with_parsed_times(batch_df).where(isnotnull("start_time"))
        latest_df = valid_df.groupBy("test_id").agg(F.max(version).alias("version"))
        if table.exists():
            incoming = materialize_with_stats(latest_df)
            existing_df = table.read_matching(incoming, ["test_id"]).select(
                "test_id", version.alias("stored")
            )
            latest_df = incoming.rows.join(existing_df, "test_id", "left").where(
                "stored IS NULL OR version > stored"
            )
        columns = [
            f"version.{name}"
            for name in (*CATEGORY_COLUMNS, *TIME_COLUMNS, "logged_at")
        ]
        table.upsert(latest_df.select("test_id", *columns), ["test_id"], batch=batch_id)

    return for_each_batch(runs, output, upsert_batch)


def follow_station_sessions(
    runs: DataFrame, output: Location, idle_seconds: int = IDLE_SECONDS
) -> DataStreamWriter:
    """Sessionize runs by station into ``output/sessions``, ending a session after ``idle_seconds`` of inactivity.

    Each batch recomputes only the existing sessions near its runs, so a late-arriving run can still merge two sessions.
    """

    def merge_sessions(batch_df: DataFrame, batch_id: int) -> None:
        table = StoredTable(batch_df.sparkSession, f"{output}/sessions")
        new_runs_df = materialize(batch_df)
        nearby_sessions_df = (
            _find_nearby_sessions(table, new_runs_df, idle_seconds)
            if table.exists()
            else new_runs_df.limit(0)
        )
        merged_df = merge_intervals(
            new_runs_df.unionByName(nearby_sessions_df),
            ["station"],
            idle_seconds,
            ["runs", "seconds"],
        )
        changes_df = union_all(
            [merged_df, nearby_sessions_df.select("station", "start")]
        )
        table.upsert(
            changes_df, ["station", "start"], delete_if=isnull("end"), batch=batch_id
        )

    intervals_df = with_durations(runs).select(
        "station",
        col("start_time").alias("start"),
        col("end_time").alias("end"),
        lit(1).alias("runs"),
        col("duration_seconds").alias("seconds"),
    )
    return for_each_batch(
        intervals_df.where("station IS NOT NULL AND seconds >= 0"),
        output,
        merge_sessions,
    )


def follow_duration_scoring(
    requests: DataFrame, output: Location, forest: Forest
) -> DataStreamWriter:
    """Append the predicted duration of each test request to ``output/predictions``."""

    def append_predictions(batch_df: DataFrame, batch_id: int) -> None:
        predictions_df = score_requests(forest, batch_df).select(
            "request_id", "status", "predicted_minutes"
        )
        StoredTable(batch_df.sparkSession, f"{output}/predictions").append(
            predictions_df, batch_id
        )

    return for_each_batch(requests, output, append_predictions)


def stream_monthly_durations(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Backfill the monthly duration distribution per test area from historical runs."""
    return backfill(
        spark, source, "test_runs", follow_monthly_durations, output, "months"
    )


def stream_failure_rates(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Backfill sliding seven-day failure rates per program from historical runs."""
    return backfill(spark, source, "test_runs", follow_failure_rates, output, "windows")


def stream_latest_runs(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Backfill a typed, deduplicated table from historical runs."""
    return backfill(spark, source, "test_runs", follow_latest_runs, output, "runs")


def stream_station_sessions(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Backfill sessions per test station from historical runs."""
    return backfill(
        spark, source, "test_runs", follow_station_sessions, output, "sessions"
    ).select(
        "station",
        col("start").alias("session_start"),
        col("end").alias("session_end"),
        col("runs").alias("run_count"),
        (col("seconds") / 60).alias("test_minutes"),
    )


def stream_duration_scoring(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    model: Location | None = None,
) -> DataFrame:
    """Backfill duration predictions for test requests using a saved ``model``.

    If no model is given, the first run trains one and saves it to ``output/model`` for reuse on restart.
    """
    output = output or new_scratch_path(spark, "duration_scoring")
    if model is None:
        model = f"{output}/model"
        if not is_published(spark, f"{model}/forest"):
            duration_model_train(spark, source, model)
    build_writer = partial(
        follow_duration_scoring,
        forest=load_or_train_duration_model(spark, model, source),
    )
    return backfill(spark, source, "test_requests", build_writer, output, "predictions")


def _find_nearby_sessions(
    table: StoredTable, new_runs_df: DataFrame, idle_seconds: int
) -> DataFrame:
    """Return the existing sessions within ``idle_seconds`` of the time range covered by their station's new runs."""
    station_ranges = materialize_with_stats(
        new_runs_df.groupBy("station").agg(
            F.min("start").alias("first"), F.max("end").alias("last")
        )
    )
    if not station_ranges.count:
        return new_runs_df
    # Push the batch's overall time range down to the scan to skip the stations' older sessions.
    min_start, max_end = station_ranges.rows.agg(F.min("first"), F.max("last")).first()
    idle_gap = make_dt_interval(secs=lit(idle_seconds))
    in_range = (col("end") >= timestamp_ntz_literal(min_start) - idle_gap) & (
        col("start") <= timestamp_ntz_literal(max_end) + idle_gap
    )
    sessions_df = skew_safe_join(
        table.read_matching(station_ranges, ["station"]).where(in_range),
        station_ranges.for_join(),
        ["station"],
    )
    gap_seconds = greatest(
        seconds_between("end", "first"), seconds_between("last", "start")
    )
    return materialize(
        sessions_df.where(gap_seconds <= idle_seconds).drop("first", "last")
    )
