"""Exact money and quantity arithmetic.

Quantities and money are stored as doubles.  Summing doubles gives results that depend on
the order rows arrive in, so 1.1 + 2.2 would not use up a lot of 3.3 and a total could
change with the partitioning.  Every sum here first takes each stored value to six decimal
places; a product of two such values is exact at twelve places, and sums of those are exact
whatever the order.  Results are returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUE = "decimal(18,6)"
# Sums of products are kept at twelve places; 26 integer digits is far beyond any ledger.
TOTAL = "decimal(38,12)"


def dec(c: Column | str) -> Column:
    """A stored double as an exact six-place decimal."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(VALUE)


def times(a: Column | str, b: Column | str) -> Column:
    """Exact product of two stored doubles (twelve decimal places)."""
    return (dec(a) * dec(b)).cast(TOTAL)


def total_times(total: Column, price: Column | str) -> Column:
    """Exact product of a sum of stored quantities and a stored price (twelve decimal places).

    A product keeps all its places only if both sides have at most 37 digits together, so the
    sum is taken with 19; a larger one is an error, not a rounded result.
    """
    return (total.cast("decimal(19,6)") * dec(price)).cast(TOTAL)


def exact_sum(c: Column) -> Column:
    """Sum of exact decimals, kept exact; ``0`` instead of null for an empty group is up to the caller."""
    return F.sum(c.cast(TOTAL)).cast(TOTAL)


def zero() -> Column:
    return F.lit(0).cast(TOTAL)


def minus(a: Column, b: Column) -> Column:
    return (a.cast(TOTAL) - b.cast(TOTAL)).cast(TOTAL)


def as_double(c: Column) -> Column:
    return c.cast("double")
