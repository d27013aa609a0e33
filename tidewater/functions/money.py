"""Exact money arithmetic.

Prices arrive as 32-bit floats.  Each is taken as its nearest two-decimal value
(a DECIMAL), products and sums stay exact, and only the final, rounded figure
becomes a DOUBLE.  That makes totals independent of partitioning and summation
order, which floating-point sums are not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_TYPE = "decimal(18,2)"


def cents(price: Column | str) -> Column:
    """A price as its nearest two-decimal value (NULL if it cannot be held)."""
    c = F.col(price) if isinstance(price, str) else price
    return c.try_cast(CENTS_TYPE)


def line_value(price: Column | str, quantity: Column | str) -> Column:
    """Exact price times quantity."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return cents(price) * q


def money(amount: Column) -> Column:
    """Round an exact amount half away from zero to cents and return a DOUBLE."""
    return F.round(amount, 2).cast("double")


def exact_mean(amount: Column) -> Column:
    """Mean of the non-null values of an exact column: exact sum over count."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))
