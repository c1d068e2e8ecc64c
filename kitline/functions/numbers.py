"""Numeric expressions that keep quantities and monetary amounts exact until they are reported."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the sum, or zero for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, since decimal division can reduce the scale to six. Division by zero returns null."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def exact_mean(value: ColumnOrName) -> Column:
    """Compute the mean of decimals or integers from their exact sum, so it is independent of row order."""
    return safe_divide(F.sum(value), count(value))


def extended_cost(quantity: ColumnOrName, unit_cost: ColumnOrName) -> Column:
    """Multiply quantity by unit cost, preserving all nine decimal places.

    Spark reduces the scale when a product's precision would exceed 38, so a quantity whose type has been widened by
    a sum is first cast back to a narrower decimal.
    """
    return as_column(quantity).cast("decimal(19,4)") * as_column(unit_cost)
