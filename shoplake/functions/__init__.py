"""Column expressions shared by the models: text cleaning, money, time and business rules."""

from shoplake.functions.money import (
    MONEY,
    MONEY_SUM,
    ratio_half_away,
    zero_fill,
)
from shoplake.functions.rules import (
    FULFILLED_STATUSES,
    customer_tier,
    is_fulfilled,
    is_paid,
    margin_tier,
    net_order_revenue,
)
from shoplake.functions.text import clean_lower, clean_upper, trim_text
from shoplake.functions.time import month_label, seconds_between

__all__ = [
    "FULFILLED_STATUSES",
    "MONEY",
    "MONEY_SUM",
    "clean_lower",
    "clean_upper",
    "customer_tier",
    "is_fulfilled",
    "is_paid",
    "margin_tier",
    "month_label",
    "net_order_revenue",
    "ratio_half_away",
    "seconds_between",
    "trim_text",
    "zero_fill",
]
