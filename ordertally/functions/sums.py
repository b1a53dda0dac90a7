"""Sums of whole numbers that never overflow."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST, SMALLEST = Decimal((1 << 63) - 1), Decimal(-(1 << 63))


def exact_sum(value: Column | str) -> Column:
    """The exact sum of a long column, as a decimal.

    The upper and lower halves of the numbers are summed apart, each as a long,
    so the aggregation keeps the speed of long sums.
    """
    value = F.col(value) if isinstance(value, str) else value
    value = value.cast("long")
    upper = F.sum(F.shiftright(value, 32)).cast("decimal(19,0)")
    lower = F.sum(value.bitwiseAND(F.lit(0xFFFFFFFF))).cast("decimal(19,0)")
    return upper * F.lit(Decimal(1 << 32)) + lower


def long_sum(value: Column | str) -> Column:
    """The sum of a long column as a long; a sum that doesn't fit becomes the largest or smallest long."""
    total = exact_sum(value)
    return F.when(total > F.lit(LARGEST), F.lit(LARGEST)).when(total < F.lit(SMALLEST), F.lit(SMALLEST)).otherwise(total).cast("long")


def long_add(a: Column, b: Column) -> Column:
    """``a + b`` of two longs, kept within a long like :func:`long_sum`."""
    return F.coalesce(F.try_add(a, b), F.when(b > 0, F.lit((1 << 63) - 1)).when(b < 0, F.lit(-(1 << 63))))
