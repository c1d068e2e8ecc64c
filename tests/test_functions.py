"""Tests for column expressions, checked against Python's datetime and csv modules. Edge-case strings are synthetic."""

import csv
import random
from datetime import date, datetime, timedelta

from pyspark.sql.functions import length, transform

from kitline.functions import dates, text

VALID_TIMESTAMPS = {
    "1/2/2024 1:05:09 pm": datetime(2024, 1, 2, 13, 5, 9),
    "01/02/2024 12:00:00 AM": datetime(2024, 1, 2),
    "12/12/2012 12:12:12 Pm": datetime(2012, 12, 12, 12, 12, 12),
    "2/29/2016 11:59:59 PM": datetime(2016, 2, 29, 23, 59, 59),
    "3/11/2018 02:30:00 aM": datetime(2018, 3, 11, 2, 30),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-01-02 13:05:09",
    "2/29/2017 1:00:00 AM",
    "13/1/2024 1:00:00 AM",
    "0/1/2024 1:00:00 AM",
    "1/2/0000 1:00:00 AM",
    "1/2/24 1:00:00 AM",
    "1/2/2024 0:30:00 AM",
    "1/2/2024 13:00:00 PM",
    "1/2/2024 1:00:60 AM",
    "1/2/2024 1:5:09 PM",
    " 1/2/2024 1:05:09 PM",
    "1/2/2024 1:05:09 PM\n",
    "１/2/2024 1:05:09 PM",
]


def evaluate(spark, expression, values, schema="value string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_parse_tester_time_accepts_only_valid_timestamps(spark):
    parsed = evaluate(
        spark,
        dates.parse_tester_time("value"),
        [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS],
    )
    assert parsed == [*VALID_TIMESTAMPS.values(), *[None] * len(INVALID_TIMESTAMPS)]


def test_seconds_between_ignores_dst_transition(spark):
    dst_intervals = [(datetime(2018, 3, 11, 1, 30), datetime(2018, 3, 11, 3, 30))]
    seconds = evaluate(
        spark,
        dates.seconds_between("a", "b"),
        dst_intervals,
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert seconds == [7200]


def test_sunday_count_includes_both_endpoints(spark):
    days = [date(1969, 12, 20) + timedelta(days=offset) for offset in range(24)]
    date_ranges = [(start, end) for start in days for end in days if start <= end]
    expected = [
        sum(day.weekday() == 6 for day in days if start <= day <= end)
        for start, end in date_ranges
    ]
    assert (
        evaluate(spark, dates.sunday_count("a", "b"), date_ranges, "a date, b date")
        == expected
    )


def test_month_end_sequence_starts_in_given_month(spark):
    month_ends = evaluate(
        spark, dates.month_end_sequence("value", 3), [date(2024, 1, 1)], "value date"
    )
    assert month_ends == [[date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31)]]


def test_make_month_start_returns_null_for_invalid_input(spark):
    year_months = [(2018, 2), (2018, 13), (None, 1)]
    month_starts = evaluate(
        spark, dates.make_month_start("a", "b"), year_months, "a int, b int"
    )
    assert month_starts == [date(2018, 2, 1), None, None]


def test_normalize_part_number_preserves_leading_spaces_accents_tabs_and_nbsp(spark):
    normalized = evaluate(
        spark, text.normalize_part_number("value"), [" DÜSE-I  ", "A\t", "B\u00a0"]
    )
    assert normalized == [" düse-i", "a\t", "b\u00a0"]


def test_split_csv_line_matches_stdlib_reader(spark):
    def split_with_stdlib(line):
        # An unclosed quote makes the reader merge both lines into one record.
        records = list(csv.reader([line, "next"]))
        return records[0] if len(records) == 2 else None

    rng = random.Random(5)
    lines = [
        "".join(rng.choices('a,,"" \\', k=rng.randrange(1, 12))) for _ in range(3000)
    ]
    assert evaluate(spark, text.split_csv_line("value"), lines) == [
        split_with_stdlib(line) for line in lines
    ]


def test_split_csv_line_does_not_truncate_long_lines(spark):
    line = '"' + 'x""' * 200_000 + '"' + ",y" * 50_000
    lengths = transform(text.split_csv_line("value"), lambda field: length(field))
    assert evaluate(spark, lengths, [line]) == [[400_000] + [1] * 50_000]
