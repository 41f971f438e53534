"""Business rules shared by the marts.

A predicate whose input is NULL falls through to the next branch, as in SQL
``CASE``.  Thresholds default to the shop's published tiers and can be
overridden per call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.money import zero_fill

# Order statuses counted as fulfilled revenue.
FULFILLED_STATUSES = ("completed", "shipped")

# Customer value tiers, highest first, and margin tiers, highest first.
CUSTOMER_TIERS = ("VIP", "Regular", "Occasional", "Prospect")
MARGIN_TIERS = ("High Margin", "Medium Margin", "Standard Margin")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_fulfilled(status: Column | str) -> Column:
    """True for completed or shipped orders; NULL status is not fulfilled."""
    return _col(status).isin(*FULFILLED_STATUSES)


def net_order_revenue(status: Column | str, gross: Column | str, refunded: Column | str) -> Column:
    """Gross minus refunds for fulfilled orders, else 0.  Paid state is ignored; may be negative."""
    return (
        F.when(is_fulfilled(status), zero_fill(gross) - zero_fill(refunded))
        .otherwise(F.lit(0))
    )


def is_paid(paid: Column | str) -> Column:
    """True when a positive amount was collected; never NULL."""
    return zero_fill(paid) > 0


def customer_tier(
    net: Column | str,
    n_orders: Column | str,
    vip_at: float = 500,
    regular_at: float = 150,
) -> Column:
    """VIP, Regular, Occasional (any order, even cancelled) or Prospect."""
    net_c, n_c = zero_fill(net), zero_fill(n_orders)
    return (
        F.when(net_c >= vip_at, F.lit("VIP"))
        .when(net_c >= regular_at, F.lit("Regular"))
        .when(n_c > 0, F.lit("Occasional"))
        .otherwise(F.lit("Prospect"))
    )


def margin_tier(pct: Column | str, high_at: float = 50, medium_at: float = 30) -> Column:
    """High, Medium or Standard Margin from the rounded percentage; NULL is Standard."""
    p = _col(pct)
    return (
        F.when(p >= high_at, F.lit("High Margin"))
        .when(p >= medium_at, F.lit("Medium Margin"))
        .otherwise(F.lit("Standard Margin"))
    )
