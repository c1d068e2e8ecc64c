"""Material requirements planning (MRP): time-phased make and buy orders for every BOM level.

1. Gross requirements are the open jobs' material lines plus a forecast for end products. Only end products are
   forecast, since the dependent demand for their components is derived from the BOMs.
2. A part's stock and scheduled receipts are netted against its requirements in date order. Whenever its
   projected balance would fall below zero, an order for the shortfall is due (lot for lot).
3. An order is released one lead time before it is due. A make order requires its components on its release date.

Levels are planned from the top down, so each part is planned once, after all its parent assemblies.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    greatest,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
)

from kitline.functions.dates import month_end_sequence, month_start
from kitline.functions.numbers import exact_mean, coalesce_zero
from kitline.operators import graph
from kitline.operators.frames import materialize, union_all
from kitline.plans import jobs
from kitline.plans.bills.structure import (
    parts_to_nodes,
    nodes_to_parts,
    build_bom_edges,
)
from kitline.plans.forecast.monthly import (
    HORIZON_MONTHS,
    MIN_MONTHS,
    fit_monthly,
    with_every_month,
)
from kitline.plans.supply.sources import get_stock_on_hand
from kitline.plans.supply.stock import aggregate_daily_flows
from kitline.plans.supply.suppliers import get_best_suppliers
from kitline.session import new_scratch_path
from kitline.sources.folder import Location
from kitline.sources.schemas import PART_KEY
from kitline.sources.stored import Target, overwrite_target
from kitline.sources.tables import Source, Tables

# Planned quantities are fixed-point, so balances cancel exactly and summation order cannot create spurious orders.
_PLANNED_QTY_TYPE = "decimal(28,4)"


def time_phased_material_plan(
    spark: SparkSession,
    source: Source,
    target: Target | Location | None = None,
    as_of: date | None = None,
    horizon_months: int = HORIZON_MONTHS,
    default_lead_days: int = 30,
) -> DataFrame:
    """Plan and write time-phased make and buy orders starting at ``as_of`` (default: today).

    Returns one row per company, part and due date. ``is_past_due`` flags orders whose release date has
    already passed; their components are required immediately. ``default_lead_days`` applies to parts with neither
    a completed job nor a ranked supplier.
    """
    tables = Tables(spark, source)
    as_of = as_of or date.today()
    edges = graph.remove_cycle_edges(build_bom_edges(tables))
    made_parts = materialize(
        nodes_to_parts(graph.parent_levels(edges)).join(
            production_lead_days(tables), PART_KEY, "left"
        )
    )
    forecast = end_product_forecast(
        tables, made_parts.where("level = 0"), as_of, horizon_months
    )
    demand = materialize(_independent_requirements(tables, forecast, as_of))
    make_orders = _plan_made_parts(made_parts, demand, edges, as_of, default_lead_days)

    suppliers = get_best_suppliers(tables).withColumnRenamed(
        "mean_delivery_days", "mean_lead_days"
    )
    buy_demand = _add_component_needs(demand, make_orders, edges, as_of).join(
        made_parts, PART_KEY, "left_anti"
    )
    buy_orders = _plan_net_orders(
        buy_demand.join(suppliers, "part_num", "left"), "buy", default_lead_days
    )
    plan = union_all([*make_orders, buy_orders]).select(
        *PART_KEY,
        "due_date",
        "action",
        col("order_qty").cast("double"),
        "lead_days",
        "release_date",
        (col("release_date") < as_of).alias("is_past_due"),
        "supplier_id",
    )
    return overwrite_target(plan, target or new_scratch_path(spark, "material_plan"))


def production_lead_days(tables: Tables) -> DataFrame:
    """Return each made part's ``mean_lead_days``, measured from creation to completion of its completed jobs."""
    lead_days = datediff("job_completion_date", "create_date")
    completed_jobs = jobs.filter_producing_jobs(tables.manufacturing_jobs).where(
        lead_days >= 0
    )
    return completed_jobs.groupBy(PART_KEY).agg(
        exact_mean(lead_days).alias("mean_lead_days")
    )


def end_product_forecast(
    tables: Tables, end_products: DataFrame, as_of: date, horizon_months: int
) -> DataFrame:
    """Forecast the ``quantity`` of each end product due at each month end, in whole units.

    The history is the monthly quantity due before the month of ``as_of``. Months without jobs are zero-filled, so
    the forecast for a discontinued product decays to zero.
    """
    current_month = as_of.replace(day=1)
    history = (
        jobs.filter_producing_jobs(tables.manufacturing_jobs)
        .where(col("req_due_date") < current_month)
        .groupBy(*PART_KEY, month_start("req_due_date").alias("month"))
        .agg(F.sum("prod_qty").cast("double").alias("quantity"))
        .join(end_products, PART_KEY, "left_semi")
        .groupBy(PART_KEY)
        .agg(
            map_from_entries(collect_list(struct("month", "quantity"))).alias(
                "by_month"
            )
        )
        .transform(with_every_month, as_of)
        .where(size("dates") >= MIN_MONTHS)
    )
    forecast = fit_monthly(
        history, month_end_sequence(lit(as_of), horizon_months)
    ).select(*PART_KEY, inline("forecast"))
    quantity = F.round(col("trend") + col("seasonal")).alias("quantity")
    return forecast.select(*PART_KEY, col("date").alias("due_date"), quantity).where(
        "quantity > 0"
    )


def _independent_requirements(
    tables: Tables, forecast: DataFrame, as_of: date
) -> DataFrame:
    """Return each part's daily demand before any orders are planned, with stock and receipts as negative demand.

    Open jobs for an end product count as scheduled receipts, so they consume its forecast instead of adding to it.
    """
    stock = get_stock_on_hand(tables).where("on_hand_qty > 0")
    flows = aggregate_daily_flows(tables, as_of)
    demand_dfs = [
        stock.select(*PART_KEY, lit(as_of), -col("on_hand_qty")),
        flows.select(*PART_KEY, "balance_date", col("outflow_qty") - col("inflow_qty")),
        forecast.select(*PART_KEY, "due_date", col("quantity").cast(_PLANNED_QTY_TYPE)),
    ]
    return union_all(df.toDF(*PART_KEY, "due_date", "quantity") for df in demand_dfs)


def _plan_made_parts(
    made_parts: DataFrame,
    demand: DataFrame,
    edges: DataFrame,
    as_of: date,
    default_lead_days: int,
) -> list[DataFrame]:
    """Plan make orders one BOM level at a time. Each level reads only its own demand and incoming edges."""
    levels = made_parts.select(*PART_KEY, "level")
    make_demand = materialize(demand.join(levels, PART_KEY))
    sub_assembly_edges = materialize(
        graph.join_on_endpoint(edges, "child", parts_to_nodes(levels))
    )
    orders = []
    for level in range(levels.agg(coalesce_zero(F.max("level") + 1)).first()[0]):
        level_parts, level_demand, level_edges = (
            df.where(col("level") == level).drop("level")
            for df in (made_parts, make_demand, sub_assembly_edges)
        )
        daily_demand = _add_component_needs(
            level_demand, orders, level_edges, as_of
        ).join(level_parts, PART_KEY)
        orders.append(
            materialize(_plan_net_orders(daily_demand, "make", default_lead_days))
        )
    return orders


def _add_component_needs(
    demand: DataFrame, make_orders: list[DataFrame], edges: DataFrame, as_of: date
) -> DataFrame:
    """Add the dependent demand from ``make_orders`` and aggregate by part and due date."""
    if make_orders:
        releases = parts_to_nodes(
            union_all(make_orders).select(*PART_KEY, "release_date", "order_qty")
        )
        dependent_demand = nodes_to_parts(
            graph.move_to_children(releases, edges)
        ).select(
            *PART_KEY,
            greatest("release_date", lit(as_of)).alias("due_date"),
            (col("order_qty") * col("weight"))
            .cast(_PLANNED_QTY_TYPE)
            .alias("quantity"),
        )
        demand = demand.unionByName(dependent_demand)
    return demand.groupBy(*PART_KEY, "due_date").agg(
        F.sum("quantity").alias("quantity")
    )


def _plan_net_orders(
    daily_demand: DataFrame, action: str, default_lead_days: int
) -> DataFrame:
    """Plan a lot-for-lot order each day for the amount by which a part's cumulative deficit exceeds its previous peak."""
    date_window = Window.partitionBy(PART_KEY).orderBy("due_date")
    previous_peak = F.max("deficit").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_demand.withColumn("deficit", F.sum("quantity").over(date_window))
        .withColumn("order_qty", col("deficit") - greatest(previous_peak, lit(0)))
        .where("order_qty > 0")
        .withColumn("action", lit(action))
        .withColumn(
            "lead_days",
            coalesce(ceil("mean_lead_days").cast("int"), lit(default_lead_days)),
        )
        .withColumn("release_date", date_sub("due_date", "lead_days"))
        .drop("quantity", "deficit", "mean_lead_days")
    )
