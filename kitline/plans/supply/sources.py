"""Open demand and its supply sources (inventory, purchase orders and jobs), counting each source row once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from kitline.operators.frames import union_all
from kitline.plans import jobs
from kitline.sources.schemas import ORDER_LINE_KEY, PART_KEY
from kitline.sources.tables import Tables

INVENTORY = "inventory"
PURCHASE_ORDER = "purchase_order"
JOB = "job"

# Supply sources in allocation priority order.
SUPPLY_SOURCES = [INVENTORY, PURCHASE_ORDER, JOB]


def get_stock_on_hand(tables: Tables) -> DataFrame:
    """Sum ``on_hand_qty`` per company and part across all warehouses, including negative stock."""
    return tables.part_qty.groupBy(PART_KEY).agg(
        F.sum("on_hand_qty").alias("on_hand_qty")
    )


def get_open_releases(tables: Tables) -> DataFrame:
    """Return open purchase releases with the ``part_num`` and ``supplier_id`` of their order line."""
    open_lines = tables.po_detail.where("open_line = 1 AND part_num IS NOT NULL")
    releases = tables.po_rel.where("open_release = 1 AND rel_qty > 0")
    return releases.join(
        open_lines.select(*ORDER_LINE_KEY, "part_num", "supplier_id"), ORDER_LINE_KEY
    )


def get_demand_lines(tables: Tables) -> DataFrame:
    """Return the outstanding ``quantity`` of ``part_num`` for each material line of an open job.

    ``needs_own_part`` flags lines that consume the same part their job produces, as in rework.
    """
    lines = jobs.get_outstanding_lines(
        jobs.filter_open_jobs(tables.manufacturing_jobs), tables.job_mtl
    )
    return lines.where(isnotnull("mtl_part_num")).select(
        "company",
        col("mtl_part_num").alias("part_num"),
        col("outstanding_qty").alias("quantity"),
        "job_num",
        "mtl_seq",
        "need_date",
        "est_unit_cost",
        col("mtl_part_num").eqNullSafe(col("part_num")).alias("needs_own_part"),
    )


def get_scheduled_receipts(tables: Tables) -> DataFrame:
    """Return the ``part_num``, ``quantity`` and ``receiving_date`` expected from each open release and open job."""
    purchases = get_open_releases(tables).select(
        *PART_KEY,
        col("rel_qty").alias("quantity"),
        lit(PURCHASE_ORDER).alias("source"),
        col("promise_dt").alias("receiving_date"),
        "po_num",
        "po_line",
        "po_rel_num",
    )
    production = jobs.filter_open_jobs(
        tables.manufacturing_jobs.where(isnotnull("part_num"))
    ).select(
        *PART_KEY,
        jobs.remaining_qty().alias("quantity"),
        lit(JOB).alias("source"),
        col("req_due_date").alias("receiving_date"),
        col("job_num").alias("supplying_job"),
    )
    return union_all([purchases, production])


def get_supplies(tables: Tables) -> DataFrame:
    """Return the union of scheduled receipts and each part's positive on-hand stock."""
    inventory = get_stock_on_hand(tables).select(
        *PART_KEY, col("on_hand_qty").alias("quantity"), lit(INVENTORY).alias("source")
    )
    return union_all([get_scheduled_receipts(tables), inventory.where("quantity > 0")])
