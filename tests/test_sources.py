"""Tests for source tables, stored tables and CSV files. Edge-case and corrupt values are synthetic."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from kitline.operators.frames import materialize_with_stats
from kitline.operators.joins import key_pushdown_predicate
from kitline.sources import stored
from kitline.sources.csv_files import publish_csv, read_csv
from kitline.sources.schemas import (
    DATE,
    DOUBLE,
    TEXT,
    MissingColumnsError,
    build_schema,
)
from kitline.sources.stored import StoredTable, StoredTables
from kitline.sources.tables import Tables
from kitline.sources.versions import NotPublishedError, VersionLog
from tests.support import collect_sorted_rows, count_scanned_rows, fetch_sql_rows


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path / "table")


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key string, value int")


def test_column_type_can_be_overridden(spark, small_plant):
    lines_df = Tables(spark, small_plant).read("job_mtl", types={"mtl_seq": "string"})
    assert lines_df.first().mtl_seq.isdigit()


def test_tables_can_be_queried_with_sql(spark, small_plant):
    query = "SELECT company, count(*) FROM job_head JOIN job_mtl USING (company, job_num) GROUP BY company"
    Tables(spark, small_plant).create_views("job_head", "job_mtl")
    assert collect_sorted_rows(spark.sql(query)) == sorted(
        fetch_sql_rows(small_plant, query)
    )


def test_missing_columns_error_lists_column_names(spark, small_plant, tmp_path):
    stock_df = Tables(spark, small_plant).part_qty.drop("company", "on_hand_qty")
    stock_df.write.parquet(str(tmp_path / "part_qty.parquet"))
    for source in (tmp_path, {"part_qty": stock_df}):
        with pytest.raises(
            MissingColumnsError, match="part_qty lacks .*: company, on_hand_qty"
        ):
            Tables(spark, source).read("part_qty")


@pytest.mark.parametrize("lacking", ["2016", "2018"])
def test_schema_drift_error_names_file_and_missing_column(
    spark, small_plant, tmp_path, lacking
):
    stock_table = pq.read_table(small_plant / "part_qty.parquet")
    table_dir = tmp_path / "part_qty.parquet"
    table_dir.mkdir()
    for year in ("2016", "2017", "2018"):
        pq.write_table(
            stock_table.drop_columns("on_hand_qty") if year == lacking else stock_table,
            table_dir / f"{year}.parquet",
        )
    with pytest.raises(
        MissingColumnsError,
        match=f"{lacking}.parquet of part_qty lacks .*: on_hand_qty",
    ):
        Tables(spark, tmp_path).read("part_qty")


def test_partition_column_passes_validation_and_preserves_leading_zeros(
    spark, small_plant, tmp_path
):
    stock_df = Tables(spark, small_plant).part_qty.withColumn("company", lit("007"))
    stock_df.write.partitionBy("company").parquet(str(tmp_path / "part_qty.parquet"))
    assert collect_sorted_rows(Tables(spark, tmp_path).part_qty) == collect_sorted_rows(
        stock_df
    )


def test_reading_unpublished_table_raises(table):
    assert not table.exists()
    with pytest.raises(NotPublishedError):
        table.read()


def test_failed_write_preserves_existing_rows(table, pairs):
    table.replace(pairs(("old", 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            pairs(("a", 1), ("b", 0)).withColumn("value", expr("1 div value"))
        )
    assert collect_sorted_rows(table.read()) == [("old", 1)]


def test_replace_preserves_reader_snapshot_and_lists_superseded_files(table, pairs):
    table.replace(pairs(("old", 1)))
    snapshot_df = table.read()
    table.replace(pairs(("new", 2)))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("old", 1)],
        [("new", 2)],
    )
    (superseded,) = table.versions.superseded()
    assert all(Path(superseded).name in file for file in snapshot_df.inputFiles())


def test_upserts_replace_and_delete_all_rows_for_a_key(table, pairs):
    table.replace(pairs(("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)))
    table.upsert(
        pairs(("a", 6), ("b", 0), (None, 7), ("d", 8), ("d", 9)),
        ["key"],
        col("value") == 0,
    )
    table.upsert(
        pairs(("a", 0), ("unknown", 0), ("e", None)), ["key"], col("value") == 0
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 7),
        ("c", 5),
        ("d", 8),
        ("d", 9),
        ("e", None),
    ]
    table.append(pairs(("a", 10)))
    assert collect_sorted_rows(table.read(), "value") == [
        (None,),
        (5,),
        (7,),
        (8,),
        (9,),
        (10,),
    ]


def test_pending_upserts_are_compacted_automatically(table, pairs, monkeypatch):
    monkeypatch.setattr(stored, "MAX_PENDING_UPSERTS", 2)
    for batch_id in range(3):
        table.upsert(
            pairs(("a", batch_id), (f"only-{batch_id}", batch_id)),
            ["key"],
            batch=batch_id,
        )
    assert (
        table.versions.current()["upserts"] == 0
        and len(table.versions.current()["parts"]) == 1
    )
    assert table.last_batch() == 2
    assert collect_sorted_rows(table.read()) == [
        ("a", 2),
        ("only-0", 0),
        ("only-1", 1),
        ("only-2", 2),
    ]


def test_small_batch_scans_and_rewrites_only_part_of_large_table(
    spark, table, scattered
):
    table.replace(
        spark.range(80_000).selectExpr("id * 7919 % 80000 AS key", "0 AS value"),
        key=["key"],
    )
    original_files = set(table.read().inputFiles())
    for keys in ([5, 79_000], range(500)):
        batch = materialize_with_stats(
            spark.createDataFrame([(key, 1) for key in keys], "key long, value int")
        )
        assert (
            count_scanned_rows(
                table.read().where(key_pushdown_predicate(batch, ["key"]))
            )
            < 30_000
        )
        assert collect_sorted_rows(table.read_matching(batch, ["key"]), "key") == [
            (key,) for key in keys
        ]
    table.upsert(batch.rows, ["key"])
    table.compact()
    assert (
        len(original_files),
        len(original_files - set(table.read().inputFiles())),
    ) == (8, 1)
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        (0, 79_500),
        (1, 500),
    ]
    assert not any(
        name in file
        for name in table.versions.superseded()
        for file in table.read().inputFiles()
    )


def test_upserting_new_keys_does_not_rewrite_existing_files(table, pairs):
    table.replace(pairs(("a", 1)))
    original_files = set(table.read().inputFiles())
    table.upsert(pairs((None, 2)), ["key"])
    table.compact()
    assert original_files < set(table.read().inputFiles())
    assert collect_sorted_rows(
        table.read_matching(materialize_with_stats(pairs((None, 0))), ["key"])
    ) == [(None, 2)]


def test_appended_parts_use_tiered_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(stored, "APPENDS_PER_MERGE", 2)
    part_counts = []
    for row_id in range(5):
        table.append(spark.range(row_id, row_id + 1))
        part_counts.append(len(table.versions.current()["parts"]))
    assert (part_counts, collect_sorted_rows(table.read())) == (
        [1, 1, 2, 1, 2],
        collect_sorted_rows(spark.range(5)),
    )


def test_multi_table_append_is_atomic(spark, pairs, tmp_path):
    tables = StoredTables(spark, tmp_path)
    failing_df = pairs(("b", 0)).withColumn("value", expr("int(1 div value)"))
    tables.append({"lines": pairs(("a", 1)), "releases": pairs(("a", 2))})
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        tables.append({"lines": pairs(("b", 1)), "releases": failing_df})
    assert [
        collect_sorted_rows(tables.read(name, failing_df.schema))
        for name in ("lines", "releases")
    ] == [[("a", 1)], [("a", 2)]]


def test_replayed_batch_is_ignored(table, pairs):
    for batch_id in (0, 0, 1, 0):
        table.append(pairs(("a", batch_id)), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]


def test_concurrent_publish_from_stale_version_fails(spark, tmp_path):
    version_log = VersionLog(spark, tmp_path)
    base_version = version_log.latest()
    version_log.publish(base_version, ["first"])
    with pytest.raises(FileExistsError):
        version_log.publish(base_version, ["second"])
    assert version_log.current()["parts"] == ["first"]


@pytest.mark.parametrize("line_breaks", ["", "\n\r"])
def test_csv_round_trip_preserves_values(spark, tmp_path, line_breaks):
    rng = random.Random(6)
    texts = [
        None,
        "",
        " ",
        "00123",
        "NA",
        "null",
        "text",
        "#note",
        "\ufeffmark",
        "Ø\U0001f529",
        "x" * 20_000,
    ]
    texts += [
        "".join(rng.choices('a ,"\\\t\0' + line_breaks, k=rng.randint(1, 5)))
        for _ in range(2000)
    ]
    rows = [
        (text, rng.random() * 10 ** rng.randint(-9, 20), date(2018, 7, 1), text)
        for text in texts
    ]
    schema = build_schema(text=TEXT, number=DOUBLE, day=DATE, last=TEXT)
    source_df = spark.createDataFrame([*rows, (None, None, None, None)], schema)
    publish_csv(source_df, tmp_path)
    assert collect_sorted_rows(
        read_csv(spark, tmp_path, schema)
    ) == collect_sorted_rows(source_df)


def test_publish_csv_overwrites_output_and_writes_header_when_empty(
    spark, pairs, tmp_path
):
    publish_csv(pairs(("a", 1)), tmp_path)
    publish_csv(pairs(), tmp_path)
    assert read_csv(spark, tmp_path, pairs().schema).isEmpty()


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "parts.csv"
    path.write_bytes(b"note,day,part\r\nx,2018-07-01,007\r\n")
    assert collect_sorted_rows(
        read_csv(spark, path, build_schema(part=TEXT, day=DATE))
    ) == [("007", date(2018, 7, 1))]
    with pytest.raises(MissingColumnsError, match="quantity"):
        read_csv(spark, path, build_schema(part=TEXT, quantity=DOUBLE))


def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    path = tmp_path / "parts.csv"
    schema = build_schema(part=TEXT)
    csv_text = "part\n" + '"1/2"", red"\n' * 9000
    path.write_text(csv_text)
    assert read_csv(spark, path, schema).rdd.getNumPartitions() > 4
    path.write_text(csv_text + '"two\nlines"\n')
    assert collect_sorted_rows(
        read_csv(spark, path, schema).groupBy("part").count()
    ) == [('1/2", red', 9000), ("two\nlines", 1)]
    with pytest.raises(ValueError, match="spans lines"):
        read_csv(spark, path, schema, multi_line=False)
