"""Convert order proposals into numbered purchase orders, which count as supply in the next netting run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
)

from kitline.functions.numbers import coalesce_zero
from kitline.operators.frames import materialize, materialize_with_stats, union_all
from kitline.operators.joins import skew_safe_join
from kitline.operators.running import with_row_index
from kitline.plans.supply.netting import compute_net_positions
from kitline.plans.supply.parameters import part_planning_parameters
from kitline.plans.supply.purchasing import build_decimal_proposals
from kitline.plans.supply.sources import get_open_releases
from kitline.session import new_scratch_path
from kitline.sources.csv_files import publish_csv
from kitline.sources.database import Database, DatabaseTables
from kitline.sources.folder import Location
from kitline.sources.schemas import (
    DATE,
    LONG,
    ORDER_LINE_KEY,
    PART_KEY,
    QUANTITY,
    SCHEMAS,
    TEXT,
    build_schema,
)
from kitline.sources.stored import StoredTables
from kitline.sources.tables import Source, Tables

_ORDER_TABLES = ["po_detail", "po_rel"]
_ORDER_KEY = ["company", "po_num"]
_SUPPLIER_KEY = ["company", "supplier_id"]

# Tracks the orders created by this module. Stored alongside the order tables.
_LEDGER_TABLE = "created_orders"
_LEDGER_SCHEMA = build_schema(company=TEXT, po_num=LONG, order_date=DATE)


def purchase_order_creation(
    spark: SparkSession,
    source: Source,
    target: Database | Location | None = None,
    set_aside: Location | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Create one order per company and supplier for shortages of purchased parts, and return the stored lines.

    Orders are dated ``as_of`` (default: today) and appended atomically to ``po_detail`` and ``po_rel`` in ``target``.
    A target without orders is first seeded with the source's. After that, only the target's orders count as
    supply, so the job is idempotent: a rerun or restart creates no duplicate orders and returns the same lines.

    Quantities are rounded up to the part's lot-sizing rules. The promise date is the later of the need date and
    ``as_of`` plus the part's lead time. Rejected proposals are written to ``set_aside`` as CSV, with a reason:
    ``no_supplier``, ``made_part``, or ``already_ordered`` for rework, which netting never counts as covered.
    """
    tables = Tables(spark, source)
    as_of = as_of or date.today()
    target = target or new_scratch_path(spark, "purchase_orders")
    order_store = _open_order_tables(spark, target)
    unseeded_tables = [
        name for name in _ORDER_TABLES if not _has_rows(order_store, name)
    ]
    ledger = (
        order_store.read(_LEDGER_TABLE, _LEDGER_SCHEMA)
        if order_store.exists(_LEDGER_TABLE)
        else None
    )
    current_tables = with_created_orders(spark, tables, target)

    proposals = materialize(_validate_proposals(current_tables, ledger))
    rejected_proposals = proposals.where(isnotnull("reason")).drop(
        "lot_size", "min_order_qty", "lead_days"
    )
    base_path = (
        new_scratch_path(spark, "purchase_orders")
        if isinstance(target, Database)
        else target
    )
    publish_csv(rejected_proposals, set_aside or f"{base_path}/set_aside")

    new_lines = materialize_with_stats(
        _build_order_lines(proposals.where(isnull("reason")), current_tables, as_of)
    )
    inserts = {name: new_lines.rows.to(SCHEMAS[name]) for name in _ORDER_TABLES}
    inserts |= {
        name: tables.read(name).union(inserts[name]) for name in unseeded_tables
    }
    if new_lines.count or ledger is None:
        order_store.append(
            inserts | {_LEDGER_TABLE: new_lines.rows.to(_LEDGER_SCHEMA).distinct()}
        )

    created_orders = order_store.read(_LEDGER_TABLE, _LEDGER_SCHEMA).where(
        col("order_date") == as_of
    )
    details, releases = (
        order_store.read(name, SCHEMAS[name]) for name in _ORDER_TABLES
    )
    stored_lines = details.join(created_orders, _ORDER_KEY, "left_semi").join(
        releases, ORDER_LINE_KEY
    )
    return stored_lines.select(
        *ORDER_LINE_KEY, "supplier_id", "part_num", "rel_qty", "promise_dt", "unit_cost"
    )


def with_created_orders(
    spark: SparkSession, tables: Source, target: Database | Location
) -> Tables:
    """Return ``tables`` with its purchase orders overridden by any in ``target``, as a source for downstream jobs."""
    order_store = _open_order_tables(spark, target)
    overrides = {
        name: order_store.read(name, SCHEMAS[name])
        for name in _ORDER_TABLES
        if _has_rows(order_store, name)
    }
    return Tables(spark, tables, **overrides)


def _open_order_tables(
    spark: SparkSession, target: Database | Location
) -> DatabaseTables | StoredTables:
    return (
        DatabaseTables(spark, target)
        if isinstance(target, Database)
        else StoredTables(spark, target)
    )


def _has_rows(order_store: DatabaseTables | StoredTables, name: str) -> bool:
    return (
        order_store.exists(name) and not order_store.read(name, SCHEMAS[name]).isEmpty()
    )


def _validate_proposals(tables: Tables, ledger: DataFrame | None) -> DataFrame:
    """Return the proposals with their part's lot-sizing rules, lead time and rejection ``reason``, if any."""
    planning_params = part_planning_parameters(tables.spark, tables).drop(
        "observed_days", "lead_source", "lead_gap_days"
    )
    proposals = (
        build_decimal_proposals(tables)
        .withColumnRenamed("mtl_part_num", "part_num")
        .join(planning_params, PART_KEY)
    )
    reason = when(isnull("supplier_id"), "no_supplier").when(
        col("action") != "buy", "made_part"
    )
    if ledger is not None:
        # A part with surplus supply can only be short for rework, which an order in the ledger already includes.
        open_releases = get_open_releases(tables).join(ledger, _ORDER_KEY, "left_semi")
        surplus = (
            compute_net_positions(tables)
            .join(open_releases, PART_KEY, "left_semi")
            .select(*PART_KEY, "spare_qty")
        )
        proposals = proposals.join(surplus, PART_KEY, "left")
        reason = reason.when(col("spare_qty") >= col("order_qty"), "already_ordered")
    return proposals.withColumn("reason", reason).drop("action", "spare_qty")


def _build_order_lines(proposals: DataFrame, tables: Tables, as_of: date) -> DataFrame:
    """Assign PO numbers and prices to the proposals. Each row combines an order line and its single release."""
    existing_order_keys = union_all(
        tables.read(name).select(_ORDER_KEY) for name in _ORDER_TABLES
    )
    max_po_nums = existing_order_keys.groupBy("company").agg(
        F.max("po_num").alias("highest")
    )
    next_po_num = coalesce_zero("highest") + row_number().over(
        Window.partitionBy("company").orderBy("supplier_id")
    )
    orders = (
        proposals.select(_SUPPLIER_KEY).distinct().join(max_po_nums, "company", "left")
    )
    orders = orders.select(*_SUPPLIER_KEY, next_po_num.alias("po_num"))

    price_history = tables.po_detail.where(
        "unit_cost IS NOT NULL AND order_date IS NOT NULL"
    )
    latest_cost = max_by("unit_cost", struct("order_date", "po_num", "po_line")).alias(
        "unit_cost"
    )
    unit_costs = price_history.groupBy(*_SUPPLIER_KEY, "part_num").agg(latest_cost)

    required_qty = greatest("min_order_qty", col("order_qty").cast(QUANTITY))
    lines = skew_safe_join(
        with_row_index(proposals, _SUPPLIER_KEY, ["part_num"], "position"),
        orders,
        _SUPPLIER_KEY,
    )
    return lines.join(unit_costs, [*_SUPPLIER_KEY, "part_num"], "left").withColumns(
        {
            "po_line": col("position") + 1,
            "order_date": lit(as_of),
            "rel_qty": (required_qty + pmod(-required_qty, col("lot_size"))).cast(
                QUANTITY
            ),
            "promise_dt": greatest("need_date", date_add(lit(as_of), "lead_days")),
            **dict.fromkeys(["open_line", "po_rel_num", "open_release"], lit(1)),
        }
    )
