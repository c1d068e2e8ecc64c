"""Purchasing recommendations derived from netting results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, date_sub, datediff, isnull, when

from kitline.functions.dates import month_start
from kitline.functions.numbers import extended_cost, coalesce_zero, sum_or_zero
from kitline.operators.frames import cast_decimals_to_double, materialize
from kitline.plans.erp.changes import apply_job_changes
from kitline.plans.supply.netting import Netting, compute_net_positions
from kitline.plans.supply.sources import PURCHASE_ORDER, get_open_releases
from kitline.plans.supply.suppliers import get_best_suppliers
from kitline.session import new_scratch_path
from kitline.sources.folder import Location
from kitline.sources.schemas import PART_KEY, RELEASE_KEY
from kitline.sources.stored import StoredTable, Target, overwrite_target
from kitline.sources.tables import Source, Tables

COMPONENT_KEY = ["company", "mtl_part_num"]


def purchasing_targets(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate shortages into an order quantity and target cost per component and month."""
    shortages = (
        Netting(Tables(spark, source))
        .shortages()
        .withColumnRenamed("part_num", "mtl_part_num")
    )
    targets = shortages.groupBy(
        *COMPONENT_KEY, month_start("need_date").alias("need_month")
    ).agg(
        count("*").alias("line_count"),
        F.sum("short_qty").alias("order_qty"),
        _shortage_cost().alias("target_cost"),
        sum_or_zero(when(isnull("est_unit_cost"), col("short_qty"))).alias(
            "unpriced_qty"
        ),
    )
    return cast_decimals_to_double(targets)


def purchase_order_proposals(
    spark: SparkSession, source: Source, target: Target | Location | None = None
) -> DataFrame:
    """Propose one order line per component with a shortage, including its best supplier and order-by date.

    Overwrites previously stored proposals. Components with no ranked supplier get a null supplier.
    """
    proposals = cast_decimals_to_double(build_decimal_proposals(Tables(spark, source)))
    return overwrite_target(
        proposals, target or new_scratch_path(spark, "purchase_order_proposals")
    )


def build_decimal_proposals(tables: Tables) -> DataFrame:
    """Build the order proposals, keeping quantity and cost as decimals."""
    shortages = Netting(tables).shortages()
    net_requirements = shortages.groupBy(PART_KEY).agg(
        F.sum("short_qty").alias("order_qty"),
        F.min("need_date").alias("need_date"),
        _shortage_cost().alias("est_cost"),
    )
    suppliers = get_best_suppliers(tables).join(tables.supplier_master, "supplier_id")
    return net_requirements.join(suppliers, "part_num", "left").select(
        "company",
        col("part_num").alias("mtl_part_num"),
        "order_qty",
        "need_date",
        "est_cost",
        "supplier_id",
        "supplier_name",
        date_sub("need_date", ceil("mean_delivery_days").cast("int")).alias(
            "order_by_date"
        ),
    )


def purchase_release_actions(spark: SparkSession, source: Source) -> DataFrame:
    """Flag open releases that are unneeded, or that should be expedited or deferred to match their demand."""
    tables = Tables(spark, source)
    po_allocations = (
        Netting(tables).allocations().where(col("source") == PURCHASE_ORDER)
    )
    release_allocations = po_allocations.groupBy(RELEASE_KEY).agg(
        F.sum("allocated_qty").alias("taken"),
        F.min("need_date").alias("first_need_date"),
    )
    days_late = datediff("promise_dt", "first_need_date")
    action = (
        when(isnull("taken"), "unneeded")
        .when(days_late.isNull(), "undated")
        .when(days_late > 0, "expedite")
        .when(days_late < 0, "defer")
        .otherwise("keep")
    )
    releases = get_open_releases(tables).join(release_allocations, RELEASE_KEY, "left")
    return releases.select(
        *RELEASE_KEY,
        "part_num",
        coalesce_zero("taken").cast("double").alias("allocated_qty"),
        (col("rel_qty") - coalesce_zero("taken")).cast("double").alias("spare_qty"),
        "first_need_date",
        action.alias("action"),
    )


def order_quantities(tables: Tables) -> DataFrame:
    """Return the exact ``order_qty`` for each component with a shortage."""
    shortages = compute_net_positions(tables).where("short_qty > 0")
    return shortages.select(*PART_KEY, "short_qty").toDF(*COMPONENT_KEY, "order_qty")


def update_order_quantities(table: StoredTable, tables: Tables) -> DataFrame:
    """Recompute order quantities from ``tables``, merge the changes into ``table`` and return those changes."""
    stored = table.read().withColumnRenamed("order_qty", "old_qty")
    recomputed = order_quantities(tables).withColumnRenamed("order_qty", "new_qty")
    joined = stored.join(recomputed, COMPONENT_KEY, "full")
    zero_filled = joined.withColumns(
        {"old_qty": coalesce_zero("old_qty"), "new_qty": coalesce_zero("new_qty")}
    )
    changes = materialize(zero_filled.where("old_qty != new_qty"))
    updates = changes.select(*COMPONENT_KEY, col("new_qty").alias("order_qty"))
    table.upsert(updates, COMPONENT_KEY, delete_if=col("order_qty") == 0)

    old_qty = col("old_qty")
    new_qty = col("new_qty")
    action = (
        when(old_qty == 0, "add")
        .when(new_qty == 0, "drop")
        .when(new_qty > old_qty, "raise")
        .otherwise("lower")
    )
    return cast_decimals_to_double(changes.withColumn("action", action))


def order_list_net_change(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Apply the job changes, update the stored order quantities and return the net changes.

    On the first run, the table is initialized with the quantities from before the job changes.
    """
    tables = Tables(spark, source)
    table = StoredTable(spark, target or new_scratch_path(spark, "order_quantities"))
    if not table.exists():
        table.replace(order_quantities(tables))
    return update_order_quantities(table, apply_job_changes(tables))


def _shortage_cost() -> Column:
    return F.sum(extended_cost("short_qty", "est_unit_cost"))
