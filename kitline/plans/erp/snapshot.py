"""A typed snapshot of the planning tables, so that reports read files instead of the live database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_if, isnull, sort_array

from kitline.functions.numbers import sum_or_zero
from kitline.operators.frames import materialize, union_all
from kitline.session import map_concurrently, new_scratch_path
from kitline.sources.database import Database
from kitline.sources.folder import Location
from kitline.sources.stored import StoredTable
from kitline.sources.tables import Source, Tables

# Maps each snapshot table to the column that is summed for its control total.
CONTROL_COLUMNS = {
    "job_head": "prod_qty",
    "job_mtl": "required_qty",
    "part_qty": "on_hand_qty",
    "po_detail": "unit_cost",
    "po_rel": "rel_qty",
}


class SnapshotMismatchError(RuntimeError):
    """Raised when a copied table's control totals do not match the source."""


def erp_snapshot_extract(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    column_types: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Copy the five planning tables into a snapshot and return the control totals used to verify completeness.

    Writing the totals publishes the snapshot, and happens only if they reconcile with the source. A restart with
    the same ``output`` skips the tables already copied; use a new folder for each new snapshot.
    ``column_types`` overrides declared types per table, e.g. ``{"job_mtl": {"mtl_seq": "string"}}``.
    """
    output = output or new_scratch_path(spark, "snapshot")
    totals_table = _control_totals_table(spark, output)
    if totals_table.exists():
        return totals_table.read()

    def read_source(name: str) -> DataFrame:
        return Tables(spark, source).read(name, (column_types or {}).get(name))

    def copy_table(name: str) -> DataFrame:
        table = StoredTable(spark, f"{output}/{name}")
        if not table.exists():
            table.replace(source_tables[name])
        return table.read()

    source_tables = dict(
        zip(CONTROL_COLUMNS, map_concurrently(spark, read_source, CONTROL_COLUMNS))
    )
    snapshot_tables = dict(
        zip(CONTROL_COLUMNS, map_concurrently(spark, copy_table, CONTROL_COLUMNS))
    )
    if isinstance(source, Database):
        actual = _compute_control_totals(snapshot_tables)
        mismatched = _find_mismatched_tables(actual, source)
    else:
        expected, actual = map_concurrently(
            spark, _compute_control_totals, [source_tables, snapshot_tables]
        )
        differences = expected.exceptAll(actual).union(actual.exceptAll(expected))
        mismatched = differences.agg(sort_array(collect_set("table_name"))).first()[0]
    if mismatched:
        raise SnapshotMismatchError(
            f"The copies of {', '.join(mismatched)} differ from the source."
        )
    totals_table.replace(actual)
    return totals_table.read()


def open_snapshot(spark: SparkSession, folder: Location) -> dict[str, DataFrame]:
    """Return the tables of a published snapshot, usable as the source for any job that reads only these tables."""
    _control_totals_table(spark, folder).versions.current()
    return {
        name: StoredTable(spark, f"{folder}/{name}").read() for name in CONTROL_COLUMNS
    }


def _find_mismatched_tables(totals: DataFrame, database: Database) -> list[str]:
    """Return the names of tables whose control totals differ from those in the database.

    Aggregation is pushed down to the database so that each table is transferred only once. Totals are compared
    across all companies, since the database collation may not distinguish companies the way the snapshot does.
    """
    sum_exprs = [
        sum_or_zero(name) for name in ("row_count", "control_total", "null_count")
    ]
    snapshot_totals = {
        name: tuple(totals.where(col("table_name") == name).agg(*sum_exprs).first())
        for name in CONTROL_COLUMNS
    }
    spark = totals.sparkSession
    return [
        name
        for name, column in CONTROL_COLUMNS.items()
        if snapshot_totals[name] != database.totals(spark, name, column)
    ]


def _control_totals_table(spark: SparkSession, folder: Location) -> StoredTable:
    return StoredTable(spark, f"{folder}/control_totals")


def _compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    values = union_all(
        tables[name].selectExpr(
            f"'{name}' AS table_name",
            "company",
            f"CAST({column} AS DECIMAL(28, 5)) AS value",
        )
        for name, column in CONTROL_COLUMNS.items()
    )
    return materialize(
        values.groupBy("table_name", "company").agg(
            count("*").alias("row_count"),
            sum_or_zero("value").alias("control_total"),
            count_if(isnull("value")).alias("null_count"),
        )
    )
