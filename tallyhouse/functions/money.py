"""Monetary arithmetic with totals that are independent of partitioning.

Amounts are stored as doubles, and floating-point sums depend on the order of addition. Whole
numbers add exactly up to 2**53, so totals are computed in cents. This costs no more than a plain
sum and, unlike decimals, cannot overflow on an outlier. Totals are exact up to 90 trillion; larger
totals are rounded, and their last digits may vary between runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column) -> Column:
    """Convert ``amount`` to cents; whole cents are exact and fractional cents are preserved."""
    scaled = amount * 100
    rounded = F.rint(scaled)
    return F.when(rounded / 100 == amount, rounded).otherwise(scaled)


def round_cents(amount_in_cents: Column) -> Column:
    """Round to whole cents, with ties rounded away from zero."""
    # The inner round removes floating-point error, so an amount like 1.005 is treated as a tie.
    rounded = F.round(F.round(amount_in_cents, 6))
    return F.when(
        amount_in_cents == F.rint(amount_in_cents), amount_in_cents
    ).otherwise(rounded)


def to_money(amount_in_cents: Column) -> Column:
    """Convert cents to an amount rounded to two decimal places."""
    return round_cents(amount_in_cents) / 100


def net_revenue() -> Column:
    """Return a purchase's revenue minus its discount; may be negative, and null if either is."""
    return F.col("revenue") - F.col("discount_amount")


def net_cents() -> Column:
    """Return :func:`net_revenue` in cents for aggregation."""
    return cents(F.col("revenue")) - cents(F.col("discount_amount"))
