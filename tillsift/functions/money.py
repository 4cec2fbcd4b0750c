"""Column expressions for order totals and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def order_total() -> Column:
    """Return unit price times quantity, unrounded, or null if either is null.

    The 32-bit price is widened first, so the result is a double with or without ANSI mode.
    """
    return col("valor_unitario").cast("double") * col("quantidade")


def is_finite(amount: Column) -> Column:
    """Return whether an amount is finite. False for NaN, which Spark orders above infinity."""
    return F.abs(amount) < float("inf")


def is_positive(amount: Column) -> Column:
    """Return whether an amount is finite and greater than zero."""
    return (amount > 0) & is_finite(amount)


def cents(amount: Column) -> Column:
    """Convert to integer cents, rounding half away from zero; null if non-finite or on bigint overflow."""
    return F.round(amount.cast("double") * 100).try_cast("bigint")
