"""Change data capture (CDC) for jobs. Changes can arrive late, duplicated and out of order.

Each change is either a full job record or a delete. ``change_id`` defines the ordering, so the change with the
highest id takes precedence regardless of arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when

from kitline.operators.frames import (
    MaterializedFrame,
    materialize_with_stats,
    union_all,
)
from kitline.operators.running import with_running_aggregates
from kitline.session import new_scratch_path
from kitline.sources.folder import Location
from kitline.sources.schemas import JOB_ATTRIBUTES, JOB_KEY
from kitline.sources.stored import StoredTable, Target, overwrite_target
from kitline.sources.tables import Source, Tables

_VERSION_COLUMNS = [
    "part_num",
    "job_closed",
    "job_held",
    "prod_qty",
    "qty_completed",
    "req_due_date",
]


def get_latest_changes(job_changes: DataFrame) -> DataFrame:
    """Return the latest ``change_id`` per job and the resulting ``job`` struct, which is null for a delete."""
    return job_changes.groupBy(JOB_KEY).agg(
        F.max("change_id").alias("change_id"),
        max_by(_job_after_change(), "change_id").alias("job"),
    )


def apply_job_changes(tables: Tables) -> Tables:
    """Return the tables with all job changes applied to ``job_head``."""
    unchanged = tables.job_head.join(
        tables.job_changes.select(JOB_KEY).distinct(), JOB_KEY, "left_anti"
    )
    changed = _flatten_job_struct(get_latest_changes(tables.job_changes), "job")
    return Tables(tables.spark, tables, job_head=unchanged.unionByName(changed))


class JobTable:
    """A stored copy of ``job_head`` that batches of changes are merged into.

    Deleted jobs are kept as tombstones with their change id, so that an older change cannot reinsert them.
    """

    def __init__(self, spark: SparkSession, folder: Location) -> None:
        self._table = StoredTable(spark, folder)

    def start_from(self, job_head: DataFrame) -> None:
        """Initialize the table from a snapshot if it does not exist yet."""
        if not self._table.exists():
            null_change_id = lit(None).cast("long").alias("change_id")
            rows = job_head.select(
                *JOB_KEY, null_change_id, struct(*JOB_ATTRIBUTES).alias("job")
            )
            self._table.replace(rows, key=JOB_KEY)

    def read(self) -> DataFrame:
        """Return the non-deleted jobs, each with the ``last_change_id`` applied to it."""
        return _flatten_job_struct(
            self._table.read(), "job", [col("change_id").alias("last_change_id")]
        )

    def last_batch(self) -> int | None:
        """Return the number of the last merged batch, if any."""
        return self._table.last_batch()

    def transitions(self, job_changes: DataFrame) -> DataFrame:
        """Return each job's latest change if it is newer than the stored row.

        ``job`` holds the new state and ``before`` holds the stored state.
        """
        latest = materialize_with_stats(get_latest_changes(job_changes))
        stored = self._table.read_matching(latest, JOB_KEY).toDF(
            *JOB_KEY, "stored_change_id", "before"
        )
        joined = latest.rows.join(stored, JOB_KEY, "left")
        return joined.where(
            "stored_change_id IS NULL OR change_id > stored_change_id"
        ).drop("stored_change_id")

    def apply(self, transitions: DataFrame, batch: int | None = None) -> None:
        """Upsert the transitions atomically."""
        self._table.upsert(transitions.drop("before"), JOB_KEY, batch=batch)

    def merge(self, job_changes: DataFrame, batch: int | None = None) -> None:
        """Merge a batch of changes. This operation is idempotent."""
        self.apply(self.transitions(job_changes), batch)


def to_signed_jobs(transitions: MaterializedFrame) -> DataFrame:
    """Convert transitions to ``job_head`` rows with ``sign`` -1 for the old state and +1 for the new state.

    Summing a measure multiplied by ``sign`` over these rows gives the delta to its total.
    """
    before = _flatten_job_struct(transitions.rows, "before", [lit(-1).alias("sign")])
    return transitions.for_join(
        before.union(
            _flatten_job_struct(transitions.rows, "job", [lit(1).alias("sign")])
        )
    )


def job_version_history(
    spark: SparkSession, source: Source, target: Target | Location | None = None
) -> DataFrame:
    """Write every version of each job with its validity period (SCD Type 2). No-op changes create no version."""
    tables = Tables(spark, source)
    changed_keys = materialize_with_stats(tables.job_changes.select(JOB_KEY).distinct())
    snapshot = tables.job_head.select(*JOB_KEY, struct(*JOB_ATTRIBUTES).alias("job"))
    changes = tables.job_changes.distinct().select(
        *JOB_KEY, "change_id", "changed_at", _job_after_change()
    )

    versions = union_all(
        [
            _build_job_versions(
                snapshot.join(changed_keys.for_join(), JOB_KEY, "left_semi"),
                changes,
                changed_keys.rows,
            ),
            snapshot.join(changed_keys.for_join(), JOB_KEY, "left_anti").withColumn(
                "version_no", lit(1)
            ),
        ]
    )
    attribute_columns = [f"job.{name}" for name in _VERSION_COLUMNS]
    history = versions.select(
        *JOB_KEY,
        col("version_no").cast("int"),
        "valid_from",
        "valid_to",
        *attribute_columns,
    )
    return overwrite_target(history, target or new_scratch_path(spark, "job_versions"))


def _build_job_versions(
    snapshot: DataFrame, changes: DataFrame, changed_keys: DataFrame
) -> DataFrame:
    """Build the versions of changed jobs. Changes per job are unbounded, so no window spans a whole job."""
    # Snapshot rows have a null change id and sort first. The struct wrapper stops deletes being skipped as nulls.
    events = with_running_aggregates(
        union_all([snapshot, changes]),
        JOB_KEY,
        ["change_id"],
        lasts={"last": struct("job")},
    )
    state_changes = events.where("job IS DISTINCT FROM last.job").drop("last")

    # Each state change closes the previous version, and a final sentinel row per job closes the current one.
    closing_events = with_running_aggregates(
        union_all([state_changes, changed_keys.withColumn("is_final", lit(True))]),
        JOB_KEY,
        ["is_final", "change_id"],
        sums={"version_no": isnotnull("job").cast("int")},
        lasts={"closed": struct("job", "changed_at")},
    )
    return closing_events.where(isnotnull("closed.job")).select(
        *JOB_KEY,
        "version_no",
        col("closed.changed_at").alias("valid_from"),
        col("changed_at").alias("valid_to"),
        "closed.job",
    )


def _job_after_change() -> Column:
    return when(col("change_type") != "D", struct(*JOB_ATTRIBUTES)).alias("job")


def _flatten_job_struct(
    rows: DataFrame, struct_column: str, extra_columns: Sequence[Column] = ()
) -> DataFrame:
    return rows.where(isnotnull(struct_column)).select(
        *JOB_KEY, f"{struct_column}.*", *extra_columns
    )
