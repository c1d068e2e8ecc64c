"""Streaming jobs for job changes and goods receipts.

Both jobs write several tables per micro-batch, and commit the table used to deduplicate events last.
A batch replayed after an interruption therefore computes the same changes, and tables that have already
committed that batch skip it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from kitline.functions.numbers import coalesce_zero
from kitline.operators.frames import (
    cast_decimals_to_double,
    materialize,
    materialize_with_stats,
    union_all,
)
from kitline.operators.joins import skew_safe_join, semi_join, key_pushdown_predicate
from kitline.plans import jobs
from kitline.plans.erp.changes import JobTable, to_signed_jobs
from kitline.plans.supply.purchasing import COMPONENT_KEY
from kitline.sources.folder import Location
from kitline.sources.schemas import JOB_KEY, RELEASE_KEY
from kitline.sources.stored import StoredTable
from kitline.sources.tables import Source, Tables
from kitline.streaming.backfill import backfill
from kitline.streaming.sink import for_each_batch

_COMPONENT_DATE_KEY = [*COMPONENT_KEY, "first_need_date"]


def follow_open_demand(
    changes: DataFrame, output: Location, tables: Tables
) -> DataStreamWriter:
    """Maintain each component's open demand in ``output/demand``, initialized from the jobs in ``tables``.

    Quantities and job counts can be retracted by subtraction, but a minimum date cannot. Totals are therefore
    stored per component and first need date, and the affected components are re-aggregated from that table.
    """
    job_table = JobTable(tables.spark, f"{output}/jobs")
    demand_by_date = StoredTable(tables.spark, f"{output}/demand_by_date")
    demand = StoredTable(tables.spark, f"{output}/demand")
    if not demand.exists():
        job_table.start_from(tables.job_head)
        demand_by_date.replace(
            _compute_demand_deltas(
                tables.job_head.withColumn("sign", lit(1)), tables.job_mtl
            ),
            key=_COMPONENT_DATE_KEY,
        )
        demand.replace(
            _aggregate_by_component(demand_by_date.read()), key=COMPONENT_KEY
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        transitions = materialize_with_stats(job_table.transitions(batch_df))
        material_lines = tables.job_mtl.where(
            key_pushdown_predicate(transitions, JOB_KEY)
        )
        deltas = materialize_with_stats(
            _compute_demand_deltas(to_signed_jobs(transitions), material_lines)
        )
        demand_by_date.add_totals(deltas, _COMPONENT_DATE_KEY, "job_count", batch_id)

        affected_dfs = [
            demand_by_date.read_matching(deltas, COMPONENT_KEY),
            deltas.rows.select(COMPONENT_KEY),
        ]
        demand.upsert(
            _aggregate_by_component(union_all(affected_dfs)),
            COMPONENT_KEY,
            isnull("job_count"),
            batch_id,
        )
        job_table.apply(transitions.rows, batch_id)

    return for_each_batch(changes, output, process_batch)


def follow_release_fulfilment(
    receipts: DataFrame, output: Location, tables: Tables
) -> DataStreamWriter:
    """Maintain each release's accepted and outstanding quantity in ``output/releases``.

    Receipts are deduplicated no matter how late a duplicate arrives. Receipts with no matching release are
    written to ``output/quarantine``.
    """
    releases, quarantine, processed_ids = (
        StoredTable(tables.spark, f"{output}/{name}")
        for name in ("releases", "quarantine", "receipt_ids")
    )
    po_releases = tables.po_rel.select(
        *RELEASE_KEY, "rel_qty", lit(True).alias("is_matched")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        distinct_receipts = materialize_with_stats(batch_df.distinct())
        new_receipts = distinct_receipts.rows
        if processed_ids.exists():
            new_receipts = new_receipts.join(
                processed_ids.read_matching(distinct_receipts, ["receipt_id"]),
                "receipt_id",
                "left_anti",
            )
        matched_releases = semi_join(
            po_releases.where(key_pushdown_predicate(distinct_receipts, RELEASE_KEY)),
            distinct_receipts,
            RELEASE_KEY,
        )
        enriched_receipts = materialize(
            skew_safe_join(new_receipts, matched_releases, RELEASE_KEY)
        )
        quarantine.append(
            enriched_receipts.where(isnull("is_matched")).select(batch_df.columns),
            batch_id,
        )

        quantities = enriched_receipts.where("is_matched").select(
            *RELEASE_KEY,
            "rel_qty",
            lit(1).alias("receipt_count"),
            (coalesce_zero("received_qty") - coalesce_zero("rejected_qty")).alias(
                "accepted_qty"
            ),
            col("receipt_date").alias("last_receipt_date"),
        )
        if releases.exists():
            quantities = union_all(
                [quantities, releases.read_matching(distinct_receipts, RELEASE_KEY)]
            )
        releases.upsert(_aggregate_by_release(quantities), RELEASE_KEY, batch=batch_id)
        processed_ids.append(
            enriched_receipts.select("receipt_id"), batch_id, key=["receipt_id"]
        )

    return for_each_batch(receipts, output, process_batch)


def stream_open_component_demand(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Compute the open demand per component by streaming the recorded job changes."""
    build_writer = partial(follow_open_demand, tables=Tables(spark, source))
    return cast_decimals_to_double(
        backfill(spark, source, "job_changes", build_writer, output, "demand")
    )


def stream_release_fulfilment(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Compute the fulfilment of each purchase release by streaming the recorded goods receipts."""
    build_writer = partial(follow_release_fulfilment, tables=Tables(spark, source))
    return cast_decimals_to_double(
        backfill(spark, source, "po_receipts", build_writer, output, "releases").drop(
            "rel_qty"
        )
    )


def _compute_demand_deltas(signed_jobs: DataFrame, job_mtl: DataFrame) -> DataFrame:
    """Return the non-zero net changes in open quantity and job count per component and first need date."""
    return (
        jobs.get_outstanding_lines(
            jobs.filter_open_jobs(signed_jobs), job_mtl.where(isnotnull("part_num"))
        )
        .groupBy(*COMPONENT_KEY, "job_num", "sign")
        .agg(
            F.sum("outstanding_qty").alias("quantity"),
            F.min("need_date").alias("first_need_date"),
        )
        .groupBy(_COMPONENT_DATE_KEY)
        .agg(
            F.sum(col("sign") * col("quantity")).alias("open_qty"),
            F.sum("sign").alias("job_count"),
        )
        .where("open_qty != 0 OR job_count != 0")
    )


def _aggregate_by_component(demand_by_date: DataFrame) -> DataFrame:
    return demand_by_date.groupBy(COMPONENT_KEY).agg(
        F.sum("open_qty").alias("open_qty"),
        F.sum("job_count").alias("job_count"),
        F.min("first_need_date").alias("first_need_date"),
    )


def _aggregate_by_release(quantities: DataFrame) -> DataFrame:
    remaining_qty = col("rel_qty") - F.sum("accepted_qty")
    return quantities.groupBy(*RELEASE_KEY, "rel_qty").agg(
        F.sum("receipt_count").alias("receipt_count"),
        F.sum("accepted_qty").alias("accepted_qty"),
        when(remaining_qty < 0, 0).otherwise(remaining_qty).alias("outstanding_qty"),
        F.max("last_receipt_date").alias("last_receipt_date"),
    )
