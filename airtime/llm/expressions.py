"""Helpers for operators implemented entirely as native Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def split_on_whitespace(text: Column) -> Column:
    """Split text into non-empty tokens on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride takes O(n log n), whereas appending would take O(n^2)."""

    def scan(items: Column) -> Column:
        passes = F.sequence(
            F.lit(0),
            F.floor(F.log2(F.greatest(F.size(items) - 1, F.lit(1)))).cast("int"),
        )
        return F.aggregate(
            F.transform(passes, lambda n: F.pow(2, n).cast("int")),
            items,
            combine_at_stride,
        )

    def combine_at_stride(items: Column, stride: Column) -> Column:
        return F.transform(
            items,
            lambda item, i: F.when(i < stride, item).otherwise(
                combine(items[i - stride], item)
            ),
        )

    return let(values, scan)
