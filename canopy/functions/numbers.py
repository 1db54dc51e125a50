"""Numeric helpers that keep results exact and independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(c: Column) -> Column:
    """Sum of doubles through a wide decimal, so totals do not depend on order."""
    return F.sum(c.cast("decimal(38,12)")).cast("double")


def exact_mean(c: Column) -> Column:
    """Mean of non-NULL doubles from an exact decimal sum, independent of row order.

    A double sum depends on the order rows are added in, which can move a
    rounded mean across a rounding tie; a wide decimal sum does not.
    """
    return F.try_divide(F.sum(c.cast("decimal(38,12)")).cast("double"), F.count(c).cast("double"))
