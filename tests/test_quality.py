"""Tests for test-floor data ingestion and reports. Malformed files and lines are synthetic."""

import csv
import math
from collections import defaultdict
from datetime import datetime

import pytest

from kitline.plans.quality import durations, ingest, runs
from kitline.plans.quality.exports import exports_end_to_end
from kitline.sources.csv_files import read_csv
from kitline.sources.schemas import INT, LONG, build_schema
from kitline.sources.stored import StoredTable
from tests.records import write_tables
from tests.support import assert_same_rows, collect_sorted_rows, fetch_sql_rows

HEADER = "Program,TestArea,Result,StartTime,EndTime"
ONE_PM = "1/2/2018 1:00:00 PM"


def count_stored_rows(spark, output_dir):
    return [
        StoredTable(spark, output_dir / name).read().count()
        for name in ("runs", "quarantine", "files")
    ]


@pytest.fixture
def exports(tmp_path):
    files = {
        "plain 100%+.csv": [
            HEADER,
            f'007,"Leak, ""B""",NA ,{ONE_PM},',
            "",
            HEADER,
            '"P,A,B,,',
            "P,A,B,,,",
        ],
        "reordered.csv": [
            f"EndTime,Extra,{HEADER}",
            f'{ONE_PM},x,5" P,"",Pass,,junk',
            "junk,x,P,A,Pass,,",
        ],
        "short.csv": ["Program,TestArea,result,StartTime", "P,A,Pass,"],
    }
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for name, lines in files.items():
        (export_dir / name).write_text("\r\n".join(lines))
    return export_dir


def test_parses_lines_using_per_file_headers(spark, exports, tmp_path):
    one_pm = datetime(2018, 1, 2, 13)
    null_fields = [None] * 5
    lines = collect_sorted_rows(ingest.ingest_csv_files(spark, exports, tmp_path))
    assert [
        (path.removeprefix(f"file:{exports}/"), *rest) for path, *rest in lines
    ] == [
        ("plain 100%+.csv", 2, "ok", "007", 'Leak, "B"', "NA ", one_pm, None),
        ("plain 100%+.csv", 3, "blank", *null_fields),
        ("plain 100%+.csv", 4, "header", *null_fields),
        ("plain 100%+.csv", 5, "bad_fields", *null_fields),
        ("plain 100%+.csv", 6, "bad_fields", *null_fields),
        ("reordered.csv", 2, "ok", '5" P', None, "Pass", None, one_pm),
        ("reordered.csv", 3, "bad_time", *null_fields),
        ("short.csv", 2, "missing_columns", *null_fields),
    ]
    files_df = StoredTable(spark, tmp_path / "files").read()
    assert collect_sorted_rows(files_df, "missing_columns") == [
        ([],),
        ([],),
        (["Result", "EndTime"],),
    ]


def test_ingestion_is_idempotent_after_interruption(
    spark, exports, tmp_path, stop_before_publishing
):
    with stop_before_publishing("files"):
        ingest.ingest_csv_files(spark, exports, tmp_path)
    (exports / "new.csv").write_text(f"{HEADER}\nP,A,Pass,,\nP,A,Pass,,\n")
    for _ in range(2):
        ingest.ingest_csv_files(spark, exports, tmp_path)
        assert count_stored_rows(spark, tmp_path) == [4, 6, 4]


def test_same_named_files_in_different_directories_use_their_own_headers(
    spark, tmp_path
):
    for dir_name, header in (
        ("d1", HEADER),
        ("d2", "TestArea,Program,Result,StartTime,EndTime"),
    ):
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "export.csv").write_text(
            f"{header}\nfirst,second,Pass,{ONE_PM},{ONE_PM}\n"
        )
        ingest.ingest_csv_files(spark, tmp_path / dir_name, tmp_path / "in_turn")
    ingest.ingest_csv_files(spark, tmp_path / "d*", tmp_path / "together")
    exports_end_to_end(
        spark, [tmp_path / "d2", tmp_path / "d1"], tmp_path / "end_to_end"
    )
    for output in ("in_turn", "together", "end_to_end"):
        features_df = runs.duration_features(spark, tmp_path / output)
        assert collect_sorted_rows(features_df, "program", "test_area") == [
            ("first", "second"),
            ("second", "first"),
        ]


def test_changed_file_raises_unless_reload_is_enabled(spark, exports, tmp_path):
    ingest.ingest_csv_files(spark, exports, tmp_path)
    (exports / "short.csv").write_text(f"{HEADER}\nP,A,Pass,,\n")
    with pytest.raises(ingest.ChangedFileError, match="short.csv"):
        ingest.ingest_csv_files(spark, exports, tmp_path)
    ingest.ingest_csv_files(spark, exports, tmp_path, reload_changed=True)
    assert count_stored_rows(spark, tmp_path) == [3, 5, 3]


def test_multiline_field_does_not_drop_runs(spark, tmp_path):
    record = f"P,A,Pass,{ONE_PM},{ONE_PM}"
    (tmp_path / "monday.csv").write_text(
        f'Note,{HEADER}\n"loose\ncable",{record}\nfine,{record}\n'
    )
    (tmp_path / "tuesday.csv").write_text(f"Note,{HEADER}\n,{record}\n")
    for source, count in ((tmp_path / "monday.csv", 2), (tmp_path, 3)):
        assert (
            collect_sorted_rows(
                durations.duration_distributions(spark, source), "total_tests"
            )
            == [(count,)] * 3
        )


def test_preserves_line_numbers_across_input_partitions(
    spark, scattered, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    path = tmp_path / "long.csv"
    path.write_text(
        "\n".join([HEADER, *[f"{line_no},A,Pass,," for line_no in range(2, 2000)]])
    )
    lines_df = ingest.ingest_csv_files(spark, path, tmp_path / "loaded")
    assert collect_sorted_rows(lines_df, "line_no", "program") == [
        (line_no, str(line_no)) for line_no in range(2, 2000)
    ]


def test_missing_header_line_is_reported_as_missing_columns(spark, tmp_path):
    plant = write_tables(
        tmp_path,
        test_csv_lines=[{"file_name": "a.csv", "line_no": 2, "line_text": HEADER}],
    )
    assert collect_sorted_rows(ingest.ingest_csv_lines(spark, plant), "status") == [
        ("missing_columns",)
    ]


def parse_with_stdlib(header, line):
    columns = header.split(",")
    records = list(csv.reader([line, "next"]))
    if not set(runs.EXPORT_COLUMNS) <= set(columns):
        return ["missing_columns"]
    if line in ("", header):
        return ["header" if line else "blank"]
    if len(records) != 2 or len(records[0]) != len(columns):
        return ["bad_fields"]
    values = [
        records[0][columns.index(column)] or None for column in runs.EXPORT_COLUMNS
    ]
    try:
        timestamps = [
            value and datetime.strptime(value, "%m/%d/%Y %I:%M:%S %p")
            for value in values[3:]
        ]
    except ValueError:
        return ["bad_time"]
    return ["ok", *values[:3], *timestamps]


def test_sample_export_parsing_matches_stdlib(spark, medium_plant):
    lines = fetch_sql_rows(
        medium_plant, "SELECT file_name, line_no, line_text FROM test_csv_lines"
    )
    headers = {file_name: text for file_name, line_no, text in lines if line_no == 1}
    expected = [
        (file_name, line_no, *parse_with_stdlib(headers[file_name], text), *[None] * 5)[
            :8
        ]
        for file_name, line_no, text in lines
        if line_no > 1
    ]
    assert_same_rows(ingest.ingest_csv_lines(spark, medium_plant).collect(), expected)


def test_publishes_distributions_per_grain_with_invalid_timestamp_count(
    spark, small_plant, tmp_path
):
    quarterly_df = durations.duration_distributions(spark, small_plant, tmp_path).where(
        "grain = 'quarter'"
    )
    published_df = read_csv(
        spark,
        tmp_path / "quarterly",
        build_schema(test_year=INT, quarter=INT, total_tests=LONG),
    )
    assert collect_sorted_rows(published_df) == collect_sorted_rows(
        quarterly_df, "test_year", "period_no", "total_tests"
    )
    invalid_count_df = read_csv(
        spark, tmp_path / "unreadable_times", build_schema(without_start_or_end=LONG)
    )
    null_duration_query = (
        "SELECT count(*) FROM {{typed_runs}} WHERE duration_seconds IS NULL"
    )
    assert collect_sorted_rows(invalid_count_df) == fetch_sql_rows(
        small_plant, null_duration_query
    )


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, medium_plant):
    groups = defaultdict(list)
    duration_query = "SELECT test_area, test_year, duration_minutes FROM {{duration_features}} ORDER BY 3"
    for area, year, minutes in fetch_sql_rows(medium_plant, duration_query):
        if area is not None and minutes is not None:
            groups[area, year].append(minutes)
            groups[area, 0].append(minutes)

    estimates = collect_sorted_rows(
        durations.approx_duration_percentiles(spark, medium_plant)
    )
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for area, year, count, *percentiles in estimates:
        values = groups[area, year]
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count) + 1
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, count) - 1]
            )


def test_preview_returns_five_typed_rows(spark, small_plant):
    preview_df = runs.run_preview(spark, small_plant)
    assert (
        preview_df.count() == 5
        and dict(preview_df.dtypes)["start_time"] == "timestamp_ntz"
    )
