"""Full load, end-to-end pipeline and incremental refresh for the published weekly forecast table."""

from datetime import date, datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    struct,
    to_json,
)

from kitline.functions.dates import timestamp_ntz_literal
from kitline.operators.frames import materialize, materialize_with_stats, union_all
from kitline.operators.joins import semi_join
from kitline.plans.demand.shortage import (
    SERIES_KEY,
    publish_demand_history,
    remaining_history,
)
from kitline.plans.erp.changes import apply_job_changes
from kitline.plans.forecast.weekly import (
    FORECAST_SCHEMA,
    fit_weekly,
    forecast_history_file,
    forecast_rows,
)
from kitline.plans.forecast.weekly_series import HORIZON_WEEKS, weekly_series
from kitline.session import new_scratch_path
from kitline.sources.csv_files import is_published, publish_csv, read_csv
from kitline.sources.database import Database, DatabaseTable
from kitline.sources.folder import Location
from kitline.sources.schemas import JOB_KEY
from kitline.sources.stored import StoredTable, Target, as_target
from kitline.sources.tables import Source, Tables

# The width of the published table's text columns.
MAX_TEXT_LENGTH = 50


def published_table(
    spark: SparkSession, database: Database, name: str
) -> DatabaseTable:
    """Return the published forecast's database table, for use as ``target`` in the jobs below."""
    return DatabaseTable(
        spark, database, name, [*FORECAST_SCHEMA.names, "as_of_date"], MAX_TEXT_LENGTH
    )


def load_forecast(
    spark: SparkSession,
    source: Location,
    target: Target | Location,
    set_aside: Location,
    as_of: datetime | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Atomically overwrite the published table with the forecast CSV at ``source`` and return the table.

    Rows are timestamped with ``as_of`` (default: now). Rows exceeding the text limit are quarantined in
    ``set_aside``, never truncated. A file with no valid rows leaves an existing table unchanged. A type mismatch
    raises an error and also leaves it unchanged. ``multi_line`` is passed to :func:`read_csv`.
    """
    forecast = materialize_with_stats(
        read_csv(spark, source, FORECAST_SCHEMA, multi_line),
        count_where=_is_within_text_limit(),
    )
    publish_csv(forecast.rows.where(~_is_within_text_limit()), set_aside)

    table = as_target(spark, target)
    if isinstance(table, DatabaseTable):
        table = published_table(spark, table.database, table.name)
    if forecast.count or not table.exists():
        table.replace(
            forecast.rows.where(_is_within_text_limit()).withColumn(
                "as_of_date", timestamp_ntz_literal(as_of or datetime.now())
            )
        )
    return table.read()


def weekly_forecast_end_to_end(
    spark: SparkSession,
    source: Source,
    work: Location | None = None,
    target: Target | Location | None = None,
    as_of: datetime | None = None,
    stop_after: Literal["export", "forecast"] | None = None,
    horizon_weeks: int = HORIZON_WEEKS,
) -> DataFrame | None:
    """Export the demand history, compute and publish the forecast, and return the published table.

    Stage outputs are stored under ``work``, keyed by ``as_of`` (default: the start of today). Rerunning with the
    same ``work`` and ``as_of`` skips completed stages, so a failed or stopped run resumes where it left off.
    ``stop_after`` ends the run after the given stage for inspection and returns None.
    """
    as_of = as_of or datetime.combine(date.today(), datetime.min.time())
    work = work or new_scratch_path(spark, "weekly_run")
    run_dir = f"{work}/{as_of:%Y%m%dT%H%M%S}"

    if not is_published(spark, f"{run_dir}/history"):
        publish_demand_history(Tables(spark, source), f"{run_dir}/history")
    if stop_after == "export":
        return None
    if not is_published(spark, f"{run_dir}/forecast"):
        forecast_history_file(spark, f"{run_dir}/history", run_dir, horizon_weeks)
    if stop_after == "forecast":
        return None
    return load_forecast(
        spark,
        f"{run_dir}/forecast",
        target or f"{work}/published",
        f"{run_dir}/set_aside",
        as_of,
    )


def weekly_forecast_incremental_refresh(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    as_of: datetime | None = None,
    first_as_of: datetime | None = None,
    horizon_weeks: int = HORIZON_WEEKS,
) -> DataFrame:
    """Refresh the published forecast from job changes, timestamping refitted series with ``as_of`` (default: now).

    ``target`` holds the baseline forecast (before job changes) or an earlier refresh of it. If it does not exist,
    the baseline is published first with timestamp ``first_as_of``. Series whose data changed are refitted, and
    those that no longer qualify are deleted in the same commit. For change detection, a digest of each series'
    data points is stored in ``target/digests``, tagged with the corresponding forecast table version.
    """
    tables = Tables(spark, source)
    as_of = as_of or datetime.now()
    target = target or new_scratch_path(spark, "weekly_forecast")
    forecast_table = StoredTable(spark, target)
    digest_table = StoredTable(spark, f"{target}/digests")
    if not forecast_table.exists():
        fitted_df = materialize(
            fit_weekly(_build_series_with_digests(tables), horizon_weeks)
        )
        forecast_table.replace(
            _build_timestamped_forecast(fitted_df, first_as_of or as_of), key=SERIES_KEY
        )
        digest_table.replace(
            fitted_df.select(*SERIES_KEY, "digest"),
            forecast_table.version(),
            SERIES_KEY,
        )
    elif digest_table.last_batch() != forecast_table.version():
        digest_table.replace(
            _derive_baseline_digests(tables, forecast_table.read()),
            forecast_table.version(),
            SERIES_KEY,
        )

    changed_series = materialize_with_stats(_find_changed_series(tables, digest_table))
    if changed_series.count:
        refitted_df = _build_timestamped_forecast(
            fit_weekly(changed_series.rows.where(isnotnull("digest")), horizon_weeks),
            as_of,
        )
        tombstones_df = changed_series.rows.select(SERIES_KEY)
        forecast_table.upsert(
            union_all([refitted_df, tombstones_df]),
            SERIES_KEY,
            delete_if=isnull("forecast_date"),
        )
        digest_table.upsert(
            changed_series.rows, SERIES_KEY, isnull("digest"), forecast_table.version()
        )
    return forecast_table.read()


def _find_changed_series(tables: Tables, digest_table: StoredTable) -> DataFrame:
    """Return the series modified by job changes, with their new data points. Deleted series have a null digest."""
    # A series depends only on the jobs that produce its part, either before or after a change.
    original_jobs_df = tables.job_head.join(
        tables.job_changes.select(JOB_KEY).distinct(), JOB_KEY, "left_semi"
    )
    affected_parts = materialize_with_stats(
        original_jobs_df.select("part_num")
        .union(tables.job_changes.select("part_num"))
        .distinct()
    )
    job_head = materialize(
        semi_join(apply_job_changes(tables).job_head, affected_parts, ["part_num"])
    )
    stored_digests_df = digest_table.read_matching(
        affected_parts, ["part_num"]
    ).withColumnRenamed("digest", "stored_digest")
    joined_df = _build_series_with_digests(
        Tables(tables.spark, tables, job_head=job_head)
    ).join(stored_digests_df, SERIES_KEY, "full")
    return joined_df.where("digest IS DISTINCT FROM stored_digest")


def _derive_baseline_digests(tables: Tables, published_df: DataFrame) -> DataFrame:
    """Return pre-change digests for series that still have the full load's timestamp or were quarantined by it."""
    full_load_df = published_df.where(
        col("as_of_date") == published_df.agg(F.min("as_of_date")).scalar()
    )
    unchanged_keys_df = full_load_df.select(
        *SERIES_KEY, lit(True).alias("stands")
    ).distinct()
    series = _build_series_with_digests(tables).join(
        unchanged_keys_df, SERIES_KEY, "left"
    )
    return series.where(col("stands") | ~_is_within_text_limit()).select(
        *SERIES_KEY, "digest"
    )


def _build_series_with_digests(tables: Tables) -> DataFrame:
    points_json = to_json(struct(element_at("dates", 1).alias("start"), "values"))
    return (
        weekly_series(remaining_history(tables))
        .where("status = 'ok'")
        .withColumn("digest", sha2(points_json, 256))
    )


def _build_timestamped_forecast(fitted_df: DataFrame, as_of: datetime) -> DataFrame:
    return forecast_rows(fitted_df).withColumn(
        "as_of_date", timestamp_ntz_literal(as_of)
    )


def _is_within_text_limit() -> Column:
    return greatest(lit(0), *map(length, SERIES_KEY)) <= MAX_TEXT_LENGTH
