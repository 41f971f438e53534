"""What the shop's raw layer and models declare: schemas, keys, freshness and checks.

These are the pipeline's configuration.  Jobs read them as plain Python data;
nothing here touches Spark beyond building ``StructType``s.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _field(name, dtype, description=None, synthetic=False):
    meta = {}
    if description:
        meta["description"] = description
    if synthetic:
        meta["is_synthetic"] = True
    return StructField(name, dtype, True, meta)


# The five raw extracts, in load order, with their fixed schemas.
RAW_SCHEMAS: dict[str, StructType] = {
    "raw_products": StructType([
        _field("product_id", StringType(), "Identifies a product"),
        _field("product_name", StringType(), "Display name"),
        _field("category", StringType(), "Product category"),
        _field("price", MONEY, "List price"),
        _field("cost", MONEY, "Unit cost"),
        _field("created_at", TimestampNTZType(), "When the product was listed (UTC)"),
    ]),
    "raw_customers": StructType([
        _field("customer_id", StringType(), "Identifies an account"),
        _field("first_name", StringType(), "Given name", synthetic=True),
        _field("last_name", StringType(), "Family name", synthetic=True),
        _field("email", StringType(), "Mailbox at a reserved example domain", synthetic=True),
        _field("country", StringType(), "ISO alpha-2 country code"),
        _field("signup_date", TimestampNTZType(), "Registration time (UTC)"),
    ]),
    "raw_orders": StructType([
        _field("order_id", StringType(), "Identifies an order"),
        _field("customer_id", StringType(), "Buyer"),
        _field("order_status", StringType(), "Order status"),
        _field("order_timestamp", TimestampNTZType(), "When the order was placed (UTC)"),
        _field("ingested_at", TimestampNTZType(), "When the row reached the export (UTC)"),
    ]),
    "raw_order_items": StructType([
        _field("order_item_id", StringType(), "Identifies a line of an order"),
        _field("order_id", StringType(), "Order of the line"),
        _field("product_id", StringType(), "Product sold"),
        _field("quantity", LongType(), "Units"),
        _field("unit_price", MONEY, "Price charged per unit"),
    ]),
    "raw_payments": StructType([
        _field("payment_id", StringType(), "Identifies a payment attempt"),
        _field("order_id", StringType(), "Order paid"),
        _field("payment_method", StringType(), "Payment method"),
        _field("amount", MONEY, "Amount"),
        _field("payment_status", StringType(), "Payment status"),
        _field("payment_timestamp", TimestampNTZType(), "When the payment happened (UTC)"),
        _field("ingested_at", TimestampNTZType(), "When the row reached the export (UTC)"),
    ]),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Primary key of each raw table; staging models keep the same key.
RAW_KEYS: dict[str, str] = {
    "raw_products": "product_id",
    "raw_customers": "customer_id",
    "raw_orders": "order_id",
    "raw_order_items": "order_item_id",
    "raw_payments": "payment_id",
}

# Columns a loaded row must fill.  ingested_at is carried along but not required.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    name: tuple(f.name for f in schema.fields if f.name != "ingested_at")
    for name, schema in RAW_SCHEMAS.items()
}

TABLE_DESCRIPTIONS: dict[str, str] = {
    "raw_customers": "Shop accounts as exported, one row per delivery; an account can arrive again with changes",
    "raw_products": "Everything the shop has listed for sale, with list price and purchase cost",
    "raw_orders": "Order headers in the order they reached the export, later status changes as further rows",
    "raw_order_items": "What was bought: product, units and charged price for each line of an order",
    "raw_payments": "Every attempt to pay or refund, whether it worked or not",
    "stg_customers": "raw_customers with stray white space and letter case removed",
    "stg_products": "raw_products plus what one unit earns, in money and in percent of the price",
    "stg_orders": "raw_orders with a comparable status and the UTC day of the order",
    "stg_order_items": "raw_order_items plus units times charged price",
    "stg_payments": "raw_payments with comparable method and status and the UTC day of payment",
    "fct_orders": "What each order contained, what was paid and paid back, and what it earned",
    "fct_daily_revenue": "How many orders a day brought, how they ended and what they earned",
    "dim_customers": "Who the buyers are, how much and how recently they bought, and their value tier",
    "fct_customer_lifetime_value": "What the customers who joined in a month in a country have brought in since",
    "dim_products": "The catalog with each product sorted into a margin tier",
    "fct_product_performance": "How well each product sells and how often it comes back",
}

# What the columns of staging views and marts hold; a name means the same in each of them.
COLUMN_DESCRIPTIONS: dict[str, str] = {
    "customer_id": "Account that registered or bought",
    "first_name": "Given name, invented",
    "last_name": "Family name, invented",
    "email": "Mailbox in lower case, invented",
    "country": "Country code in upper case",
    "signup_date": "When the account was registered (UTC)",
    "product_id": "Product in the catalog",
    "product_name": "Name shown to buyers",
    "category": "Shelf the product belongs to",
    "price": "List price of one unit",
    "cost": "What one unit costs the shop",
    "gross_margin_per_unit": "List price less cost",
    "margin_percentage": "Margin in percent of the list price",
    "margin_tier": "High, medium or standard margin",
    "created_at": "When the product was listed (UTC)",
    "order_id": "Order of a buyer",
    "order_status": "How the order stands, in lower case",
    "order_timestamp": "When the order was placed (UTC)",
    "order_date": "UTC day on which the order was placed",
    "order_item_id": "Line of an order",
    "quantity": "Units on the line",
    "unit_price": "Price charged for one unit",
    "line_total": "Units times charged price",
    "payment_id": "Attempt to pay or refund",
    "payment_method": "Means of payment, in lower case",
    "payment_status": "How the attempt ended, in lower case",
    "payment_amount": "Money moved by the attempt",
    "payment_timestamp": "When the attempt was made (UTC)",
    "payment_date": "UTC day of the attempt",
    "net_order_revenue": "Gross less refunds of a fulfilled order, else 0",
    "is_paid": "Whether any payment succeeded",
    "average_order_value": "Net revenue per fulfilled order of the day",
    "customer_tier": "Value tier by lifetime net spend",
    "signup_cohort_month": "Month in which the customers registered",
    "return_rate_percentage": "Units returned in percent of units ordered",
}

SYNTHETIC_COLUMNS = ("first_name", "last_name", "email")


@dataclass(frozen=True)
class FreshnessRule:
    """A source's loaded-at column and its warn and error limits in days."""

    source: str
    loaded_at: str
    warn_days: float
    error_days: float


# Declared freshness limits; raw_order_items declares none.
FRESHNESS_RULES: tuple[FreshnessRule, ...] = (
    FreshnessRule("raw_customers", "signup_date", 7, 30),
    FreshnessRule("raw_products", "created_at", 730, 1000),
    FreshnessRule("raw_orders", "order_timestamp", 2, 7),
    FreshnessRule("raw_payments", "payment_timestamp", 2, 7),
)


@dataclass(frozen=True)
class CheckSpec:
    """One declared data check: ``unique``, ``not_null`` or ``accepted_values``.

    ``on_failure`` is its status when it finds something: ``fail`` keeps models
    downstream from being built, ``warn`` does not.
    """

    table: str
    column: str
    check: str
    values: tuple[str, ...] = ()
    on_failure: str = "fail"

    @property
    def node_name(self) -> str:
        return f"check__{self.table}__{self.column}__{self.check}"


def _key_checks(table: str, column: str) -> list[CheckSpec]:
    return [CheckSpec(table, column, "unique"), CheckSpec(table, column, "not_null")]


# The 35 declared checks: keys of raw tables and staging views, then the marts.
MODEL_CHECKS: tuple[CheckSpec, ...] = tuple(
    [c for t, k in RAW_KEYS.items() for c in _key_checks(t, k)]
    + [c for t, k in RAW_KEYS.items() for c in _key_checks("stg_" + t[len("raw_"):], k)]
    + _key_checks("fct_orders", "order_id")
    + [CheckSpec("fct_orders", "customer_id", "not_null")]
    + _key_checks("fct_daily_revenue", "order_date")
    + _key_checks("dim_customers", "customer_id")
    + [CheckSpec("dim_customers", "customer_tier", "accepted_values",
                 ("VIP", "Regular", "Occasional", "Prospect"))]
    + [CheckSpec("fct_customer_lifetime_value", "signup_cohort_month", "not_null"),
       CheckSpec("fct_customer_lifetime_value", "country", "not_null")]
    + _key_checks("dim_products", "product_id")
    + [CheckSpec("dim_products", "margin_tier", "accepted_values",
                 ("High Margin", "Medium Margin", "Standard Margin"))]
    + _key_checks("fct_product_performance", "product_id")
)

# Model dependency graph: each staging view and mart with the nodes it reads.
MODEL_PARENTS: dict[str, tuple[str, ...]] = {
    "stg_customers": ("raw_customers",),
    "stg_products": ("raw_products",),
    "stg_orders": ("raw_orders",),
    "stg_order_items": ("raw_order_items",),
    "stg_payments": ("raw_payments",),
    "fct_orders": ("stg_orders", "stg_order_items", "stg_payments"),
    "fct_daily_revenue": ("fct_orders",),
    "dim_customers": ("stg_customers", "fct_orders"),
    "fct_customer_lifetime_value": ("dim_customers",),
    "dim_products": ("stg_products",),
    "fct_product_performance": ("dim_products", "stg_order_items", "stg_orders"),
}

# Domain tag of each mart.
MODEL_TAGS: dict[str, tuple[str, ...]] = {
    "fct_orders": ("finance",),
    "fct_daily_revenue": ("finance",),
    "dim_customers": ("marketing",),
    "fct_customer_lifetime_value": ("marketing",),
    "dim_products": ("operations",),
    "fct_product_performance": ("operations",),
}

STAGING_MODELS: tuple[str, ...] = tuple(m for m in MODEL_PARENTS if m.startswith("stg_"))
MART_MODELS: tuple[str, ...] = tuple(m for m in MODEL_PARENTS if not m.startswith("stg_"))

# Layer names: <prefix>_<layer>.
DEFAULT_PREFIX = "ecommerce"
