"""Read and parse the test run log. Unparseable timestamps become null instead of failing the job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, month, quarter, when, year
from pyspark.sql.types import LongType, StructField, TimestampNTZType

from kitline.functions.dates import parse_tester_time, seconds_between
from kitline.functions.numbers import sum_or_zero
from kitline.operators.frames import materialize, union_all, with_columns_once
from kitline.session import map_concurrently, new_scratch_path
from kitline.sources.csv_files import publish_csv, read_csv
from kitline.sources.folder import Folder, Location
from kitline.sources.schemas import SCHEMAS, TEXT, TIME, build_schema
from kitline.sources.stored import StoredTable
from kitline.sources.tables import Source, Tables

CATEGORY_COLUMNS = ["program", "test_area", "test_result"]
TIME_COLUMNS = ["start_time", "end_time"]
PERIOD_COLUMNS = ["test_year", "test_month", "test_quarter"]

# Maps header names in the testers' CSV exports to column names.
EXPORT_COLUMNS = {
    "Program": "program",
    "TestArea": "test_area",
    "Result": "test_result",
    "StartTime": "start_time",
    "EndTime": "end_time",
}


def read_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Read test runs from a source, leaving the time columns in their stored type.

    Accepts a source with a ``test_runs`` table, a tester's CSV export, a folder of exports with identical
    headers, or exports already ingested by :mod:`kitline.plans.quality.ingest`.
    """
    if not isinstance(source, Location) or Folder(spark, source).exists(
        "test_runs.parquet"
    ):
        return Tables(spark, source).test_runs
    if runs_table := find_runs_table(spark, source):
        column_types = {field.name: field.dataType for field in SCHEMAS["test_runs"]}
        return runs_table.read().to(
            build_schema(**column_types | dict.fromkeys(TIME_COLUMNS, TIME))
        )
    export_df = read_csv(
        spark, source, build_schema(**dict.fromkeys(EXPORT_COLUMNS, TEXT))
    )
    return export_df.withColumnsRenamed(EXPORT_COLUMNS).to(SCHEMAS["test_runs"])


def find_runs_table(spark: SparkSession, folder: Location) -> StoredTable | None:
    """Return the ingested runs table, given its own folder or the ingestion output folder, or None if not found."""
    candidates = (StoredTable(spark, path) for path in (f"{folder}/runs", folder))
    return next((table for table in candidates if table.exists()), None)


def parse_time_column(runs: DataFrame, column: str) -> Column:
    """Return a time column of ``runs``, parsing it if it is still a string."""
    return (
        parse_tester_time(column)
        if runs.schema[column].dataType == TEXT
        else col(column)
    )


def with_parsed_times(
    raw_runs: DataFrame, columns: Sequence[str] = TIME_COLUMNS
) -> DataFrame:
    """Parse ``columns`` as timestamps, by default the start and end times."""
    return with_columns_once(
        raw_runs, {name: parse_time_column(raw_runs, name) for name in columns}
    )


def start_periods(start: Column) -> dict[str, Column]:
    """Return the year, month and quarter expressions for a test's start time."""
    return dict(zip(PERIOD_COLUMNS, (year(start), month(start), quarter(start))))


def with_durations(raw_runs: DataFrame) -> DataFrame:
    """Parse the timestamps and add the start period and duration columns. Durations may be zero or negative."""
    seconds = seconds_between(*TIME_COLUMNS)
    duration_columns = {"duration_seconds": seconds, "duration_minutes": seconds / 60}
    return with_parsed_times(raw_runs).withColumns(
        duration_columns | start_periods(col("start_time"))
    )


def duration_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run with its duration in minutes and its start year, month and quarter."""
    return with_durations(read_runs(spark, source)).select(
        "test_id", *CATEGORY_COLUMNS, "duration_minutes", *PERIOD_COLUMNS
    )


def run_preview(spark: SparkSession, source: Source, rows: int = 5) -> DataFrame:
    """Return a preview of up to ``rows`` parsed runs."""
    return with_parsed_times(read_runs(spark, source)).limit(rows)


def run_profile(
    spark: SparkSession, source: Source, preview: Location | None = None
) -> DataFrame:
    """Count the non-null and distinct values in each column of the parsed runs, and publish a ``preview``."""
    publish_csv(
        run_preview(spark, source), preview or new_scratch_path(spark, "run_preview")
    )
    runs = read_runs(spark, source)

    def profile_column(name: str) -> DataFrame:
        column_df = (
            with_parsed_times(runs.select(name), [name])
            if name in TIME_COLUMNS
            else runs.select(name)
        )
        value_counts = column_df.groupBy(name).count()
        return value_counts.agg(
            lit(name).alias("column_name"),
            lit(_classify_field_type(column_df.schema[name])).alias("column_kind"),
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(when(isnotnull(name), col("count"))).alias("non_null_count"),
            count(name).alias("distinct_count"),
        ).transform(materialize)

    # Profile each column separately, so a task only holds the distinct values of one column.
    return union_all(map_concurrently(spark, profile_column, runs.columns))


def _classify_field_type(field: StructField) -> str:
    if field.name in CATEGORY_COLUMNS:
        return "category"
    return {LongType(): "integer", TimestampNTZType(): "timestamp"}.get(
        field.dataType, "text"
    )
