"""Staging models: one cleaned row out per raw row.

Each model is a single projection with no filter, join or deduplication.
The projections are kept as SQL select lists so the same definition both
builds a DataFrame (``selectExpr``) and publishes a persistent view over the
raw layer (``CREATE VIEW ... AS SELECT``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplake.functions.text import trim_sql


STAGING_SELECTS: dict[str, list[str]] = {
    "stg_customers": [
        "customer_id",
        f"{trim_sql('first_name')} AS first_name",
        f"{trim_sql('last_name')} AS last_name",
        f"lower({trim_sql('email')}) AS email",
        f"upper({trim_sql('country')}) AS country",
        "signup_date",
    ],
    "stg_products": [
        "product_id",
        f"{trim_sql('product_name')} AS product_name",
        f"{trim_sql('category')} AS category",
        "CAST(price AS DECIMAL(18,2)) AS price",
        "CAST(cost AS DECIMAL(18,2)) AS cost",
        "CAST(price - cost AS DECIMAL(38,2)) AS gross_margin_per_unit",
        # The quotient is rounded to 9 places before scaling, as the warehouse
        # does, then rounded half away from zero to 2 places.
        "CAST(round(round(try_divide(price - cost, price), 9) * 100, 2) AS DECIMAL(38,2))"
        " AS margin_percentage",
        "created_at",
    ],
    "stg_orders": [
        "order_id",
        "customer_id",
        f"lower({trim_sql('order_status')}) AS order_status",
        "order_timestamp",
        "to_date(order_timestamp) AS order_date",
    ],
    "stg_order_items": [
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "CAST(unit_price AS DECIMAL(18,2)) AS unit_price",
        "CAST(quantity * unit_price AS DECIMAL(38,2)) AS line_total",
    ],
    "stg_payments": [
        "payment_id",
        "order_id",
        f"lower({trim_sql('payment_method')}) AS payment_method",
        "CAST(amount AS DECIMAL(18,2)) AS payment_amount",
        f"lower({trim_sql('payment_status')}) AS payment_status",
        "payment_timestamp",
        "to_date(payment_timestamp) AS payment_date",
    ],
}

# The raw table each staging model reads.
STAGING_SOURCES: dict[str, str] = {
    "stg_customers": "raw_customers",
    "stg_products": "raw_products",
    "stg_orders": "raw_orders",
    "stg_order_items": "raw_order_items",
    "stg_payments": "raw_payments",
}


def staging_sql(model: str, source_relation: str) -> str:
    """``SELECT`` text of a staging model over a named raw relation."""
    cols = ",\n  ".join(STAGING_SELECTS[model])
    return f"SELECT\n  {cols}\nFROM {source_relation}"


def stg_customers(raw: DataFrame) -> DataFrame:
    """Trimmed names, trimmed lower-case email, trimmed upper-case country."""
    return raw.selectExpr(*STAGING_SELECTS["stg_customers"])


def stg_products(raw: DataFrame) -> DataFrame:
    """Trimmed name and category (case kept), unit margin and rounded margin percentage."""
    return raw.selectExpr(*STAGING_SELECTS["stg_products"])


def stg_orders(raw: DataFrame) -> DataFrame:
    """Trimmed lower-case status and the UTC calendar date of the order."""
    return raw.selectExpr(*STAGING_SELECTS["stg_orders"])


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Each line's total from its own quantity and unit price, exact to the cent."""
    return raw.selectExpr(*STAGING_SELECTS["stg_order_items"])


def stg_payments(raw: DataFrame) -> DataFrame:
    """Trimmed lower-case method and status, amount renamed, UTC payment date."""
    return raw.selectExpr(*STAGING_SELECTS["stg_payments"])


STAGING_BUILDERS = {
    "stg_customers": stg_customers,
    "stg_products": stg_products,
    "stg_orders": stg_orders,
    "stg_order_items": stg_order_items,
    "stg_payments": stg_payments,
}


def stage_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All five staging models from the raw tables, keyed by model name."""
    return {m: STAGING_BUILDERS[m](raw[src]) for m, src in STAGING_SOURCES.items()}
