"""Numeric column expressions for totals, shares and counts."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return zero_if_null(F.sum(value))


def share_of_group_total(value_col: str, *group_cols: str) -> Column:
    """Return each row's share of its group total, or null if the total is 0. Intended for pre-aggregated tables."""
    return F.try_divide(
        value_col, F.sum(value_col).over(Window.partitionBy(*group_cols))
    )


def parse_count(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint. Return 0 for any other input."""
    return F.when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("bigint")).otherwise(0)
