"""Counts and sums for reports. Amounts and conditions are SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(amount: str, where: str = "true") -> Column:
    """Sum `amount` over the rows matching `where`, ignoring nulls. Return 0 if there is nothing to sum."""
    return F.expr(f"coalesce(sum(IF({where}, {amount}, NULL)), 0)")


def count_where(condition: str) -> Column:
    return F.expr(f"count_if({condition})")


def floor_divide(amount: str, divisor: int) -> Column:
    """Divide `amount` by `divisor` and round down, using integer arithmetic."""
    return F.expr(f"({amount} - pmod({amount}, {divisor})) div {divisor}")
