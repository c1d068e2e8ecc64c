"""Test JDBC reads and writes against Spark's embedded Derby, which runs in memory in the test JVM without a server."""

import json
import uuid
from dataclasses import replace
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError

from kitline.cli import main
from kitline.plans.erp.snapshot import erp_snapshot_extract
from kitline.plans.forecast.publishing import load_forecast, published_table
from kitline.sources.database import (
    ERP_TABLE_NAMES,
    Database,
    DatabaseTable,
    DatabaseTables,
)
from kitline.sources.schemas import SCHEMAS
from kitline.sources.tables import Tables
from tests.records import write_plant_with_shortage
from tests.support import (
    assert_matches_definition,
    get_executed_plan,
    collect_sorted_rows,
)

HEADER = "forecast_date,forecast_remaining_qty,part_num,revision_num,mtl_part_num"


@pytest.fixture
def database(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture
def erp(spark, database, tmp_path):
    """Return the database populated with the tables from the ``plant`` directory."""
    tables = Tables(spark, write_plant_with_shortage(tmp_path / "plant"))
    for name in SCHEMAS:
        DatabaseTable(
            spark, database, ERP_TABLE_NAMES.get(name, name), text_length=50
        ).replace(tables.read(name))
    return database


def execute(spark, database, *statements):
    with database.transaction(spark) as statement:
        for sql in statements:
            statement.executeUpdate(sql)


def load(spark, table, work_dir, quantity):
    (work_dir / "forecast.csv").write_text(
        f"{HEADER}\n2018-07-08,{quantity},007,A,M4 \n"
    )
    return load_forecast(
        spark,
        work_dir / "forecast.csv",
        table,
        work_dir / "set_aside",
        datetime(2018, 7, 1),
    )


def test_repr_hides_credentials():
    # These are dummy credentials for the test.
    assert "made-up" not in repr(
        Database("jdbc:x://host;password=made-up", {"password": "made-up"})
    )


def test_reads_tables_in_parallel_with_declared_schema(spark, database):
    execute(
        spark,
        database,
        "CREATE TABLE erp.PartQty (Company CHAR(2), PartNum VARCHAR(50), WarehouseCode INT, OnHandQty INT)",
        "INSERT INTO erp.PartQty VALUES ('C1', '007', 1, 1), ('C1', 'M4 ', 1, 90), ('C1', 'M5', 2, NULL)",
    )
    stock_df = Tables(
        spark, replace(database, split_by={"part_qty": "OnHandQty"}, connections=3)
    ).part_qty
    assert collect_sorted_rows(stock_df.drop("company")) == [
        ("007", "1", 1),
        ("M4 ", "1", 90),
        ("M5", "2", None),
    ]
    assert "numPartitions=3" in get_executed_plan(stock_df)
    assert "EqualTo(WAREHOUSECODE,2)" in get_executed_plan(
        database.read(spark, "part_qty").where("WarehouseCode = 2")
    )


def test_string_comparison_is_exact_when_database_ignores_trailing_spaces(
    spark, database
):
    execute(
        spark,
        database,
        "CREATE TABLE Jobs (JobType VARCHAR(8))",
        "INSERT INTO Jobs VALUES 'MFG', 'MFG '",
    )
    jobs_df = database.read(spark, "Jobs", ["job_type"])
    assert collect_sorted_rows(jobs_df.where("job_type = 'MFG'")) == [("MFG",)]
    assert collect_sorted_rows(jobs_df.where("job_type != 'MFG'")) == [("MFG ",)]


def test_load_creates_table_and_reload_overwrites_rows(spark, database, tmp_path):
    table = published_table(spark, database, "Forecasts")
    load(spark, table, tmp_path, 1.5)
    published_df = load(spark, table, tmp_path, 2.5)
    assert collect_sorted_rows(published_df) == [
        (date(2018, 7, 8), 2.5, "007", "A", "M4 ", datetime(2018, 7, 1))
    ]


def test_failed_load_rolls_back_and_drops_staging_table(spark, database, tmp_path):
    execute(
        spark,
        database,
        """CREATE TABLE Forecasts (
               ForecastDate DATE, ForecastRemainingQty FLOAT CHECK (ForecastRemainingQty < 9),
               PartNum VARCHAR(50), RevisionNum VARCHAR(50), MtlPartNum VARCHAR(50), AsOfDate TIMESTAMP)""",
    )
    table = published_table(spark, database, "Forecasts")
    load(spark, table, tmp_path, 1.5)
    with pytest.raises(Py4JJavaError, match="check constraint"):
        load(spark, table, tmp_path, 99)
    assert collect_sorted_rows(table.read(), "forecast_remaining_qty") == [(1.5,)]
    user_tables_df = database.read(spark, "sys.systables").where("tabletype = 'T'")
    assert collect_sorted_rows(user_tables_df, "tablename") == [("FORECASTS",)]


def test_rows_staged_twice_are_not_published(spark, database, monkeypatch):
    table = DatabaseTable(spark, database, "Numbers")
    original_fill = DatabaseTable._fill
    table.replace(spark.range(1))
    monkeypatch.setattr(
        DatabaseTable,
        "_fill",
        lambda _, name, df: original_fill(table, name, df.union(df)),
    )
    with pytest.raises(RuntimeError, match="Staged 6 rows instead of 3"):
        table.replace(spark.range(3))
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_staging_table_uses_target_column_types(spark, database):
    execute(spark, database, "CREATE TABLE Notes (Note VARCHAR(200))")
    table = DatabaseTable(spark, database, "Notes", text_length=5)
    table.replace(spark.createDataFrame([("Prüfung 汉" * 20,)], "note string"))
    assert collect_sorted_rows(table.read()) == [("Prüfung 汉" * 20,)]


def test_reads_manufacturing_jobs_in_parallel_with_predicate_pushdown(
    spark, erp, tmp_path
):
    jobs_df = Tables(spark, erp).manufacturing_jobs
    assert collect_sorted_rows(jobs_df, "job_num") == [("J1",)]
    assert "GreaterThanOrEqual(job_type,MFG)" in get_executed_plan(
        jobs_df
    ) and "numPartitions=16" in get_executed_plan(jobs_df)
    assert_matches_definition(
        erp_snapshot_extract(spark, erp), "erp_snapshot_extract", tmp_path / "plant"
    )


def test_cli_purchase_order_creation_is_idempotent(spark, erp, tmp_path, capfd):
    config_path = tmp_path / "erp.json"
    config_path.write_text(json.dumps({"url": erp.url, "connections": 2}))
    command = f"purchase_order_creation db:{config_path} --target db:{config_path} --to-table db:{config_path}#Placed"
    for _ in range(2):
        main(command.split())
    assert collect_sorted_rows(Tables(spark, erp).po_rel, "po_num", "rel_qty") == [
        (8, 15)
    ]
    assert collect_sorted_rows(erp.read(spark, "Placed"), "po_num", "part_num") == [
        (8, "SCREW-M4")
    ]
    assert erp.url not in "".join(capfd.readouterr())


def test_multi_table_append_is_atomic(spark, database):
    execute(
        spark,
        database,
        "CREATE TABLE Lines (Id BIGINT)",
        "CREATE TABLE Releases (Id BIGINT CHECK (Id < 1))",
    )
    with pytest.raises(Py4JJavaError, match="check constraint"):
        DatabaseTables(spark, database).append(
            {"Lines": spark.range(2), "Releases": spark.range(2)}
        )
    assert database.read(spark, "Lines").isEmpty()
