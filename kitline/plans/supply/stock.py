"""Current stock positions, projected balances and reorder points."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    expr,
    greatest,
    lit,
    max_by,
    sqrt,
    struct,
    var_pop,
    when,
)

from kitline.functions.dates import sunday_on_or_after, sunday_on_or_before
from kitline.functions.numbers import extended_cost, coalesce_zero, sum_or_zero
from kitline.operators.frames import cast_decimals_to_double, union_all
from kitline.plans import jobs
from kitline.plans.supply.sources import (
    JOB,
    PURCHASE_ORDER,
    get_demand_lines,
    get_scheduled_receipts,
    get_stock_on_hand,
)
from kitline.plans.supply.suppliers import get_best_suppliers
from kitline.sources.schemas import PART_KEY
from kitline.sources.tables import Source, Tables

# Reorder points use one year of weekly usage and the z-score for a 95% service level.
USAGE_WEEKS = 52
SERVICE_FACTOR = 1.645


def component_supply_position(spark: SparkSession, source: Source) -> DataFrame:
    """Net each part's open demand against its stock, purchases and production. A negative ``net_qty`` is a shortage."""
    return cast_decimals_to_double(_compute_supply_position(Tables(spark, source)))


def excess_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return stock in excess of open job demand, valued at the last purchase price, with the quantity on order.

    ``last_used_date`` is the creation date of the latest manufacturing job that required the part. An old or null
    date suggests obsolete stock, and a quantity on order suggests a purchase that could be cancelled.
    """
    tables = Tables(spark, source)
    last_used = (
        jobs.join_job_lines(
            tables.manufacturing_jobs, tables.job_mtl.where("required_qty > 0")
        )
        .groupBy("company", col("mtl_part_num").alias("part_num"))
        .agg(F.max("create_date").alias("last_used_date"))
    )
    last_price = (
        tables.po_detail.dropna(subset=["order_date", "unit_cost"])
        .groupBy(PART_KEY)
        .agg(
            max_by("unit_cost", struct("order_date", "po_num", "po_line")).alias(
                "price"
            )
        )
    )
    excess_qty = col("on_hand_qty") - col("demand_qty")
    return cast_decimals_to_double(
        _compute_supply_position(tables)
        .where(excess_qty > 0)
        .join(last_used, PART_KEY, "left")
        .join(last_price, PART_KEY, "left")
        .select(
            *PART_KEY,
            "on_hand_qty",
            excess_qty.alias("excess_qty"),
            extended_cost(excess_qty, "price").alias("excess_value"),
            "on_order_qty",
            "last_used_date",
        )
    )


def aggregate_daily_flows(tables: Tables, as_of: date) -> DataFrame:
    """Sum scheduled receipts and open demand per part and ``balance_date``.

    Overdue and undated flows are assigned to ``as_of``.
    """

    def select_flows(df: DataFrame, date_column: str, qty_alias: str) -> DataFrame:
        balance_date = greatest(date_column, lit(as_of)).alias("balance_date")
        return df.select(*PART_KEY, balance_date, col("quantity").alias(qty_alias))

    inflows = select_flows(
        get_scheduled_receipts(tables), "receiving_date", "inflow_qty"
    )
    outflows = select_flows(get_demand_lines(tables), "need_date", "outflow_qty")
    grouped_flows = union_all([inflows, outflows]).groupBy(*PART_KEY, "balance_date")
    return grouped_flows.agg(
        *[sum_or_zero(name).alias(name) for name in ("inflow_qty", "outflow_qty")]
    )


def projected_stock_balance(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Project each part's stock balance from ``as_of`` (default: today) and flag its first shortfall date."""
    tables = Tables(spark, source)
    cumulative_window = Window.partitionBy(PART_KEY).orderBy("balance_date")
    cumulative_net_flow = F.sum(col("inflow_qty") - col("outflow_qty")).over(
        cumulative_window
    )
    is_shortfall = col("balance_qty") < 0
    return cast_decimals_to_double(
        aggregate_daily_flows(tables, as_of or date.today())
        .join(get_stock_on_hand(tables), PART_KEY, "left")
        .withColumn("balance_qty", coalesce_zero("on_hand_qty") + cumulative_net_flow)
        .withColumn(
            "is_first_shortfall",
            is_shortfall & (count_if(is_shortfall).over(cumulative_window) == 1),
        )
        .drop("on_hand_qty")
    )


def reorder_points(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Compute the safety stock and reorder point for each component that has a ranked supplier.

    Usage covers the last 52 full weeks up to ``as_of`` (default: today).
    """
    tables = Tables(spark, source)
    lead_weeks = col("mean_delivery_days") / 7
    safety_stock = SERVICE_FACTOR * col("weekly_stddev") * sqrt(lead_weeks)
    return (
        _compute_weekly_usage_stats(tables, as_of or date.today())
        .join(get_stock_on_hand(tables), PART_KEY, "left")
        .join(get_best_suppliers(tables), "part_num")
        .select(
            *PART_KEY,
            "weekly_mean",
            "weekly_stddev",
            lead_weeks.alias("lead_weeks"),
            safety_stock.alias("safety_stock"),
            (col("weekly_mean") * lead_weeks + safety_stock).alias("reorder_point"),
            coalesce_zero("on_hand_qty").cast("double").alias("on_hand_qty"),
        )
    )


def _compute_supply_position(tables: Tables) -> DataFrame:
    quantity = col("quantity")
    receipts = get_scheduled_receipts(tables).select(
        *PART_KEY,
        when(col("source") == PURCHASE_ORDER, quantity).alias("on_order_qty"),
        when(col("source") == JOB, quantity).alias("in_production_qty"),
    )
    demand = get_demand_lines(tables).select(*PART_KEY, quantity.alias("demand_qty"))
    qty_columns = ["demand_qty", "on_hand_qty", "on_order_qty", "in_production_qty"]
    return (
        union_all([demand, tables.part_qty, receipts])
        .groupBy(PART_KEY)
        .agg(*[sum_or_zero(name).alias(name) for name in qty_columns])
        .where(greatest(*map(F.abs, qty_columns)) > 0)
        .withColumn(
            "net_qty",
            expr("on_hand_qty + on_order_qty + in_production_qty - demand_qty"),
        )
    )


def _compute_weekly_usage_stats(tables: Tables, as_of: date) -> DataFrame:
    """Compute the mean and standard deviation of each part's weekly usage, treating missing weeks as zero."""
    end_date = sunday_on_or_before(lit(as_of))
    weekly_usage = (
        jobs.join_job_lines(
            tables.manufacturing_jobs, tables.job_mtl.where("required_qty > 0")
        )
        .where(
            jobs.need_date().between(date_sub(end_date, USAGE_WEEKS * 7 - 1), end_date)
        )
        .groupBy(
            "company",
            col("mtl_part_num").alias("part_num"),
            sunday_on_or_after(jobs.need_date()),
        )
        .agg(F.sum("required_qty").cast("double").alias("usage"))
    )
    n_active = count("*")
    active_mean = avg("usage")
    # Total sum of squares: the within-group term for active weeks plus the term between active and zero-usage weeks.
    sum_sq = (
        n_active * var_pop("usage")
        + n_active * (USAGE_WEEKS - n_active) / USAGE_WEEKS * active_mean * active_mean
    )
    return weekly_usage.groupBy(PART_KEY).agg(
        (F.sum("usage") / USAGE_WEEKS).alias("weekly_mean"),
        sqrt(sum_sq / (USAGE_WEEKS - 1)).alias("weekly_stddev"),
    )
