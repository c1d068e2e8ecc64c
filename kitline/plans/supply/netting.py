"""Material netting: allocate supply to open jobs from inventory, then purchase orders, then other jobs.

Within a company and component, demand is prioritized by need date, job and line number. Partial allocations
and late supply are allowed. Demand and supply with null dates sort last. A line that requires its own job's
part is excluded from allocation, so that a job never supplies itself; its full quantity is reported as short.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from kitline.functions.numbers import sum_or_zero
from kitline.operators import graph
from kitline.operators.allocation import Allocation
from kitline.operators.frames import cast_decimals_to_double, materialize, union_all
from kitline.plans import jobs
from kitline.plans.supply.sources import (
    INVENTORY,
    JOB,
    SUPPLY_SOURCES,
    get_demand_lines,
    get_supplies,
)
from kitline.session import new_scratch_path
from kitline.sources.folder import Location
from kitline.sources.schemas import JOB_KEY, PART_KEY
from kitline.sources.stored import Target, overwrite_target
from kitline.sources.tables import Source, Tables

_SUPPLY_KEY = ["po_num", "po_line", "po_rel_num", "supplying_job"]


class Netting:
    """A single netting run that exposes both allocations and shortages."""

    def __init__(self, tables: Tables) -> None:
        source_rank = array_position(lit(SUPPLY_SOURCES), col("source"))
        # needs_own_part is in the key and always false for supply, so self-referencing lines never match.
        self._allocation = Allocation(
            get_demand_lines(tables),
            get_supplies(tables).withColumn("needs_own_part", lit(False)),
            keys=[*PART_KEY, "needs_own_part"],
            demand_order=[isnull("need_date"), "need_date", "job_num", "mtl_seq"],
            supply_order=[
                source_rank,
                isnull("receiving_date"),
                "receiving_date",
                *_SUPPLY_KEY,
            ],
        )

    def allocations(self) -> DataFrame:
        """Return one row per matched demand line and supply, with ``allocated_qty`` and ``is_late``."""
        is_late = coalesce(col("receiving_date") > col("need_date"), lit(False))
        return self._allocation.matches().withColumn("is_late", is_late)

    def lines(self) -> DataFrame:
        """Return every demand line with its ``short_qty``, which is 0 if fully covered."""
        return self._allocation.coverage()

    def shortages(self) -> DataFrame:
        """Return the demand lines that are not fully covered."""
        return self.lines().where("short_qty > 0")


def compute_net_positions(tables: Tables) -> DataFrame:
    """Compute unmet demand and surplus supply after netting, per company and part.

    These totals, ``short_qty`` and ``spare_qty``, do not depend on allocation order, so no sort is needed.
    """
    quantity = col("quantity")
    needs_own_part = col("needs_own_part")
    demand = get_demand_lines(tables).select(
        *PART_KEY,
        when(~needs_own_part, -quantity).alias("balance"),
        when(needs_own_part, quantity).alias("unservable"),
    )
    movements = union_all(
        [demand, get_supplies(tables).select(*PART_KEY, quantity.alias("balance"))]
    )
    return movements.groupBy(PART_KEY).agg(
        (sum_or_zero("unservable") + greatest(-sum_or_zero("balance"), lit(0))).alias(
            "short_qty"
        ),
        greatest(sum_or_zero("balance"), lit(0)).alias("spare_qty"),
    )


def material_netting(spark: SparkSession, source: Source) -> DataFrame:
    """Return the allocations for each open job line, with their quantity, supply source and receiving date."""
    allocations = Netting(Tables(spark, source)).allocations()
    return allocations.select(
        *JOB_KEY,
        "mtl_seq",
        col("part_num").alias("mtl_part_num"),
        "need_date",
        "source",
        concat_ws("/", *_SUPPLY_KEY).alias("source_ref"),
        "receiving_date",
        col("allocated_qty").cast("double"),
        "is_late",
    )


def components_to_order(
    spark: SparkSession, source: Source, target: Target | Location | None = None
) -> DataFrame:
    """Overwrite ``target`` with the demand lines that are not fully covered."""
    shortages = Netting(Tables(spark, source)).shortages()
    order_list = shortages.select(
        *JOB_KEY,
        "mtl_seq",
        col("part_num").alias("mtl_part_num"),
        "need_date",
        col("quantity").alias("required_qty"),
        "short_qty",
        "est_unit_cost",
    )
    return overwrite_target(
        cast_decimals_to_double(order_list),
        target or new_scratch_path(spark, "components_to_order"),
    )


def job_material_readiness(spark: SparkSession, source: Source) -> DataFrame:
    """Return each open job's material status (ready, incoming, late or short) and latest receiving date."""
    tables = Tables(spark, source)
    netting = Netting(tables)
    deliveries = (
        netting.allocations()
        .where(col("source") != INVENTORY)
        .groupBy(*JOB_KEY, "mtl_seq")
        .agg(
            bool_or("is_late").alias("is_late"),
            bool_and(isnotnull("receiving_date")).alias("is_dated"),
            F.max("receiving_date").alias("arrival"),
        )
    )
    demand_lines = netting.lines().select(
        *JOB_KEY, (col("short_qty") > 0).alias("is_short")
    )
    combined_df = union_all(
        [
            jobs.filter_open_jobs(tables.manufacturing_jobs).select(JOB_KEY),
            demand_lines,
            deliveries,
        ]
    )
    is_awaiting_delivery = _readiness_status().isin("late", "incoming")
    return combined_df.groupBy(JOB_KEY).agg(
        count("is_short").alias("line_count"),
        count_if("is_short").alias("short_lines"),
        count_if("is_late").alias("late_lines"),
        _readiness_status().alias("status"),
        when(is_awaiting_delivery & bool_and("is_dated"), F.max("arrival")).alias(
            "ready_date"
        ),
    )


def shortage_propagation(spark: SparkSession, source: Source) -> DataFrame:
    """Propagate shortages through job dependencies, returning each at-risk job and its nearest root-cause job."""
    netting = Netting(Tables(spark, source))
    dependencies = (
        netting.allocations()
        .where(col("source") == JOB)
        .select(*JOB_KEY, "supplying_job")
        .distinct()
    )
    short_jobs = netting.shortages().select(JOB_KEY).distinct()
    at_risk_jobs = graph.nearest_targets(
        materialize(dependencies.toDF(*graph.EDGE_KEYS)),
        short_jobs.toDF(*graph.NODE_KEYS),
    )
    return at_risk_jobs.select(*graph.NODE_KEYS, "hops", "target").toDF(
        *JOB_KEY, "hops", "cause_job_num"
    )


def _readiness_status() -> Column:
    return (
        when(bool_or("is_short"), "short")
        .when(bool_or("is_late"), "late")
        .when(count("is_late") > 0, "incoming")
        .otherwise("ready")
    )
