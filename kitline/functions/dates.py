"""Date and time expressions. Timestamps are timezone-naive, so the session time zone has no effect."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_sub,
    datediff,
    dayofweek,
    expr,
    last_day,
    lit,
    make_date,
    make_dt_interval,
    regexp_replace,
    sequence,
    transform,
    trunc,
    weekday,
    when,
)

from kitline.functions.numbers import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

# Tester timestamp format, M/D/YYYY h:mm:ss AM or PM. Capture groups: month, day, year, hour, mm:ss.
_TESTER_TIME_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4}) (0?[1-9]|1[0-2]):([0-5]\d:[0-5]\d) [AaPp][Mm]\z"


def parse_tester_time(text: ColumnOrName) -> Column:
    """Parse ``1/2/2024 1:05:09 pm``. Any other format, or a day that does not exist, gives null."""
    text = as_column(text)
    timestamp_12h = regexp_replace(
        text, _TESTER_TIME_PATTERN, "$3-$1-$2 $4:$5"
    ).try_cast("timestamp_ntz")
    half_day_offset = text.rlike("[Pp]").cast("int") - text.contains(" 12:").cast("int")
    return when(
        text.rlike(_TESTER_TIME_PATTERN),
        timestamp_12h + make_dt_interval(hours=half_day_offset * 12),
    )


def timestamp_ntz_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal; a date is treated as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds between two timezone-naive timestamps, ignoring daylight saving."""
    return (as_column(end) - as_column(start)).cast("long")


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def make_month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the given year and month, or null if either is out of range."""
    is_valid = as_column(year).between(1, 9999) & as_column(month).between(1, 12)
    return when(is_valid, make_date(year, month, lit(1)))


def month_end_sequence(day: ColumnOrName, count: int) -> Column:
    """Return an array of ``count`` consecutive month ends, starting with the month of ``day``."""
    return transform(
        sequence(lit(0), lit(count - 1)),
        lambda offset: last_day(add_months(day, offset)),
    )


def sunday_on_or_after(day: ColumnOrName) -> Column:
    """Return the Sunday that ends the Monday-to-Sunday week of ``day``."""
    return date_add(day, 6 - weekday(day))


def sunday_on_or_before(day: ColumnOrName) -> Column:
    """Return the latest Sunday on or before ``day``."""
    return date_sub(day, dayofweek(day) - 1)


def sunday_count(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the Sundays from ``start`` to ``end``, inclusive."""
    return (datediff(sunday_on_or_before(end), sunday_on_or_after(start)) / 7 + 1).cast(
        "int"
    )


def weekly_date_sequence(day: ColumnOrName, count: Column | int) -> Column:
    """Return an array of ``count`` weekly dates starting at ``day``. ``count`` must be at least 1."""
    return sequence(day, date_add(day, (count - 1) * 7), expr("INTERVAL 7 DAYS"))
