"""Cent-exact money arithmetic.

Amounts arrive as doubles with two decimals. Summing doubles depends on the order of addition,
which changes with partitioning, so sums are taken over ``decimal(18,2)`` and only the result is
turned back into a double. Results are then identical at any partition count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"
# Unit prices are multiplied at this scale before a line is rounded to cents.
_PRICE = "decimal(24,8)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: str | Column) -> Column:
    """The amount rounded to cents as an exact decimal."""
    return _col(c).cast(CENTS)


def cent_sum(c: str | Column) -> Column:
    """Exact cent sum of the non-NULL amounts as a double; NULL when there are none."""
    return F.sum(cents(c)).cast("double")


def cent_mean(c: str | Column) -> Column:
    """Cent sum divided by the number of non-NULL amounts; NULL when there are none."""
    return F.try_divide(cent_sum(c), F.count(_col(c)))


def line_amount(price: str | Column, quantity: str | Column) -> Column:
    """Price times quantity in exact decimals, rounded to cents with halves away from zero."""
    return F.round(_col(price).cast(_PRICE) * _col(quantity).cast("decimal(20,0)"), 2).cast(CENTS)


def cent_line_amount(price: str | Column, quantity: str | Column) -> Column:
    """As :func:`line_amount`, with the price first taken at cents."""
    return F.round(cents(price) * _col(quantity).cast("decimal(20,0)"), 2).cast(CENTS)
