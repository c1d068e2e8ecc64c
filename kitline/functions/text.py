"""String expressions. Outside this module, strings are compared exactly, by code point."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    transform,
    when,
)

from kitline.functions.numbers import ColumnOrName, as_column

# A CSV field: quoted with inner quotes doubled, unquoted, or empty. Possessive quantifiers never backtrack, so
# matching takes linear time and constant stack space on lines of any length.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+|'
_QUOTED_FIELD = r'(?s)\A"([^"]*+(?:""[^"]*+)*+)"(.*)'


def rtrimmed_length(text: ColumnOrName) -> Column:
    """Return the length excluding trailing spaces, matching the planning database's behaviour."""
    return length(rtrim(text))


def normalize_part_number(text: ColumnOrName) -> Column:
    """Trim trailing spaces and lowercase using Unicode rules, regardless of the system locale."""
    return collate(lower(collate(rtrim(text), "UNICODE")), "UTF8_BINARY")


def equals_ignore_case(text: ColumnOrName, expected: str) -> Column:
    """Check whether ``text`` equals ``expected``, ignoring case and surrounding spaces. Null returns false."""
    return coalesce(
        as_column(text).rlike(rf"(?i)\A *{re.escape(expected)} *\z"), lit(False)
    )


def split_csv_line(line: ColumnOrName) -> Column:
    """Split one CSV record into an array of unquoted fields, or return null if it has an unclosed quote.

    Unlike ``from_csv`` this needs no schema, so it works when headers differ between files.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),"))
    unquoted = when(~has_unclosed_quote(line), transform(fields, _unquote))
    return when(as_column(line).contains('"'), unquoted).otherwise(split(line, ","))


def has_unclosed_quote(line: ColumnOrName) -> Column:
    """Check whether a CSV line ends inside a quoted field."""
    return as_column(line).contains('"') & ~concat(line, lit(",")).rlike(
        rf"\A(?:(?:{_CSV_FIELD}),)*+\z"
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
