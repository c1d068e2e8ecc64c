"""Incremental refresh of stored tables from the job change feed.

Changes are staged as numbered batches in an inbox next to the tables. Each run first processes any batches left
pending by a crash, then ingests new changes from the feed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kitline.operators.frames import materialize_with_stats, measure_pass
from kitline.operators.joins import prefilter_by_keys, key_pushdown_predicate
from kitline.plans import jobs
from kitline.plans.demand.monthly import (
    MONTH_KEY,
    compute_demand_and_cost,
    aggregate_monthly_totals,
    pair_measures,
)
from kitline.plans.erp.changes import JobTable, to_signed_jobs
from kitline.session import new_scratch_path
from kitline.sources.feeds import Inbox
from kitline.sources.folder import Location
from kitline.sources.stored import StoredTable
from kitline.sources.tables import Source, Tables


def job_change_merge(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    batches: int = 3,
) -> DataFrame:
    """Merge the job changes, batch by batch, into a stored copy of the job table and return it."""
    tables = Tables(spark, source)
    target = target or new_scratch_path(spark, "jobs")
    job_table = JobTable(spark, target)
    inbox = Inbox(spark, f"{target}/inbox", "job_changes")
    job_table.start_from(tables.job_head)
    for batch, changes in inbox.batches(
        tables.job_changes, batches, after=job_table.last_batch()
    ):
        job_table.merge(changes, batch)
    return job_table.read()


def monthly_demand_incremental_refresh(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    batches: int = 2,
) -> DataFrame:
    """Incrementally update the stored monthly demand and cost from the job changes, and return the result.

    The table holds exact sums and counts. A changed job's old job-product pairs are subtracted and its new ones
    added, so only product-months whose totals change are written, and other jobs in those months are not reread.
    """
    tables = Tables(spark, source)
    output = output or new_scratch_path(spark, "monthly_demand")
    monthly_table = StoredTable(spark, f"{output}/months")
    job_table = JobTable(spark, f"{output}/jobs")
    job_table.start_from(tables.job_head)
    if not monthly_table.exists():
        monthly_table.replace(
            aggregate_monthly_totals(
                jobs.build_product_pairs(tables.manufacturing_jobs, tables.job_mtl)
            ),
            key=MONTH_KEY,
        )

    # The monthly table commits before the job table. After a crash between the two, it skips the replayed batch.
    inbox = Inbox(spark, f"{output}/inbox", "job_changes")
    signed_measures = {
        name: value * col("sign") for name, value in pair_measures().items()
    }
    has_nonzero_delta = " OR ".join(f"{name} != 0" for name in signed_measures)
    for batch, changes in inbox.batches(
        tables.job_changes, batches, after=job_table.last_batch()
    ):
        transitions = materialize_with_stats(job_table.transitions(changes))
        lines = prefilter_by_keys(
            tables.job_mtl.where(key_pushdown_predicate(transitions, ["job_num"])),
            transitions,
            ["job_num"],
        )
        pairs = jobs.build_product_pairs(to_signed_jobs(transitions), lines)
        # With only its own size estimate, Spark would build runtime filters for the deltas in every downstream join.
        deltas = measure_pass(
            aggregate_monthly_totals(pairs, **signed_measures).where(has_nonzero_delta)
        )
        monthly_table.add_totals(deltas, MONTH_KEY, "pair_count", batch)
        job_table.apply(transitions.rows, batch)
    return compute_demand_and_cost(monthly_table.read())
