"""DuckDB SQL for the reports, as a second engine's answer over the raw views."""

from shoplake.operators.marts_sql import select_from_models
from shoplake.operators.staging_sql import trim_ws

_KEYS = {
    "raw_products": "product_id",
    "raw_customers": "customer_id",
    "raw_orders": "order_id",
    "raw_order_items": "order_item_id",
    "raw_payments": "payment_id",
}
_COLUMNS = {
    "raw_products": ["product_id", "product_name", "category", "price", "cost", "created_at"],
    "raw_customers": ["customer_id", "first_name", "last_name", "email", "country", "signup_date"],
    "raw_orders": ["order_id", "customer_id", "order_status", "order_timestamp", "ingested_at"],
    "raw_order_items": ["order_item_id", "order_id", "product_id", "quantity", "unit_price"],
    "raw_payments": ["payment_id", "order_id", "payment_method", "amount", "payment_status",
                     "payment_timestamp", "ingested_at"],
}


def _union(parts):
    return "\nUNION ALL\n".join(parts)


CUSTOMER_TIER_COUNTS = select_from_models("""
SELECT t.customer_tier, CAST(count(d.customer_tier) AS BIGINT) AS customers
FROM (VALUES ('VIP'), ('Regular'), ('Occasional'), ('Prospect')) t(customer_tier)
LEFT JOIN dim_customers d ON d.customer_tier = t.customer_tier
GROUP BY t.customer_tier
""")

MARGIN_TIER_COUNTS = select_from_models("""
SELECT t.margin_tier, CAST(count(d.margin_tier) AS BIGINT) AS products
FROM (VALUES ('High Margin'), ('Medium Margin'), ('Standard Margin')) t(margin_tier)
LEFT JOIN dim_products d ON d.margin_tier = t.margin_tier
GROUP BY t.margin_tier
""")

UNSOLD_PRODUCTS = select_from_models("""
SELECT product_id, min(category) AS category
FROM stg_products
WHERE product_id NOT IN (SELECT product_id FROM items_with_order_status WHERE product_id IS NOT NULL)
GROUP BY product_id
""")

DUPLICATE_KEYS_REPORT = _union([
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS n_records FROM {t} "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in _KEYS.items()
])

NULL_VALUES_REPORT = _union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, cols in _COLUMNS.items() for c in cols
])

_KNOWN = [
    ("raw_orders", "order_status", "lower", "'completed', 'shipped', 'cancelled', 'returned'"),
    ("raw_payments", "payment_status", "lower", "'success', 'refunded'"),
    ("raw_payments", "payment_method", "lower", "'credit_card', 'paypal', 'bank_transfer', 'apple_pay'"),
    ("raw_customers", "country", "upper", "'US', 'CA', 'GB', 'DE', 'FR', 'AU', 'JP'"),
]

UNEXPECTED_VALUES_REPORT = _union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, v AS value, count(*) AS n_records "
    f"FROM (SELECT {fn}({trim_ws(c)}) AS v FROM {t}) WHERE v IS NOT NULL AND v NOT IN ({known}) "
    f"GROUP BY v"
    for t, c, fn, known in _KNOWN
])

CONFLICTING_DUPLICATES_REPORT = _union([
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS n_records, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t} x WHERE x.{k} = g.{k})) AS BIGINT) "
    f"AS n_versions FROM {t} g WHERE {k} IS NOT NULL GROUP BY {k} "
    f"HAVING (SELECT count(*) FROM (SELECT DISTINCT * FROM {t} x WHERE x.{k} = g.{k})) > 1"
    for t, k in _KEYS.items()
])

REPEATED_ROWS_SUMMARY = _union([
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(DISTINCT {k}) FROM {t}) AS distinct_keys"
    for t, k in _KEYS.items()
])

_REFS = [
    ("raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_order_items", "product_id", "raw_products", "product_id"),
    ("raw_payments", "order_id", "raw_orders", "order_id"),
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
]

ORPHAN_REFERENCES_REPORT = _union([
    f"SELECT '{c}.{col}' AS relation, count(*) AS rows_checked, "
    f"count(*) FILTER (WHERE {col} IS NULL) AS null_references, "
    f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN "
    f"(SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL)) AS orphan_rows FROM {c}"
    for c, col, p, pcol in _REFS
])

ORDERS_BEFORE_SIGNUP = """
WITH s AS (SELECT customer_id, min(signup_date) AS signup_date FROM raw_customers
           WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT o.order_id, o.customer_id, min(o.order_timestamp) AS order_timestamp, s.signup_date
FROM raw_orders o JOIN s ON o.customer_id = s.customer_id
WHERE o.order_timestamp < s.signup_date
GROUP BY o.order_id, o.customer_id, s.signup_date
"""

LATE_ARRIVALS_REPORT = _union([
    f"SELECT '{t}' AS table_name, CAST(ingested_at AS DATE) AS arrival_date, count(*) AS rows, "
    f"count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us({ev}) > 86400000000) AS late_rows, "
    f"max((epoch_us(ingested_at) - epoch_us({ev})) / 1e6) AS max_delay_seconds "
    f"FROM {t} GROUP BY 2"
    for t, ev in (("raw_orders", "order_timestamp"), ("raw_payments", "payment_timestamp"))
])

PAYMENT_RECONCILIATION = select_from_models("""
SELECT order_id, order_status, gross_order_amount, total_paid_amount, total_refunded_amount,
       CAST(total_paid_amount - gross_order_amount AS DECIMAL(38,2)) AS difference
FROM (SELECT DISTINCT * FROM fct_orders)
WHERE total_paid_amount <> gross_order_amount
   OR (order_status = 'cancelled' AND total_paid_amount > 0)
""")

_COMPARISONS = [
    ("daily_net_vs_order_net", "total_net_revenue", "fct_daily_revenue",
     "net_order_revenue", "fct_orders"),
    ("customer_net_vs_order_net", "lifetime_net_spend", "dim_customers",
     "net_order_revenue", "fct_orders"),
    ("cohort_net_vs_customer_net", "cohort_cumulative_revenue", "fct_customer_lifetime_value",
     "lifetime_net_spend", "dim_customers"),
    ("product_gross_vs_order_gross", "total_gross_sales", "fct_product_performance",
     "gross_order_amount", "fct_orders"),
    ("product_net_vs_order_net", "net_sales_amount", "fct_product_performance",
     "net_order_revenue", "fct_orders"),
]

REVENUE_CONSISTENCY_REPORT = select_from_models(
    "SELECT comparison, CAST(coalesce(l, 0) AS DECIMAL(38,2)) AS left_total,\n"
    "       CAST(coalesce(r, 0) AS DECIMAL(38,2)) AS right_total,\n"
    "       CAST(coalesce(l, 0) - coalesce(r, 0) AS DECIMAL(38,2)) AS difference\n"
    "FROM (\n" + _union([
        f"SELECT '{name}' AS comparison, (SELECT sum({lc}) FROM {lt}) AS l, "
        f"(SELECT sum({rc}) FROM {rt}) AS r"
        for name, lc, lt, rc, rt in _COMPARISONS
    ]) + "\n) t"
)

MONTHLY_REVENUE_BY_COUNTRY = select_from_models("""
SELECT strftime(f.order_date, '%Y-%m') AS order_month, c.country,
       count(*) AS orders,
       CAST(sum(f.gross_order_amount) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(sum(f.net_order_revenue) AS DECIMAL(38,2)) AS net_revenue
FROM fct_orders f
LEFT JOIN (SELECT DISTINCT customer_id, country FROM stg_customers WHERE customer_id IS NOT NULL) c
  ON f.customer_id = c.customer_id
GROUP BY 1, 2
""")

CATEGORY_PERFORMANCE = select_from_models("""
SELECT category, count(*) AS products,
       CAST(sum(total_units_ordered) AS BIGINT) AS total_units_ordered,
       CAST(sum(total_units_returned) AS BIGINT) AS total_units_returned,
       CAST(sum(total_gross_sales) AS DECIMAL(38,2)) AS total_gross_sales,
       CAST(sum(net_sales_amount) AS DECIMAL(38,2)) AS net_sales_amount,
       round(CAST(sum(total_units_returned) AS DOUBLE) / nullif(sum(total_units_ordered), 0) * 100, 2)
           AS return_rate_percentage
FROM fct_product_performance GROUP BY category
""")

DAILY_PAYMENTS_BY_METHOD = select_from_models("""
SELECT payment_date, payment_method, count(*) AS payments,
       CAST(sum(CASE WHEN payment_status = 'success' THEN coalesce(payment_amount, 0) ELSE 0 END)
            AS DECIMAL(38,2)) AS paid_amount,
       CAST(sum(CASE WHEN payment_status = 'refunded' THEN coalesce(payment_amount, 0) ELSE 0 END)
            AS DECIMAL(38,2)) AS refunded_amount
FROM stg_payments GROUP BY 1, 2
""")

MONTHLY_ORDER_STATUS_MIX = select_from_models("""
SELECT strftime(order_date, '%Y-%m') AS order_month, order_status, count(*) AS orders
FROM stg_orders GROUP BY 1, 2
""")

TOP_PRODUCTS_BY_NET_SALES = select_from_models("""
SELECT CAST(row_number() OVER (ORDER BY net_sales_amount DESC NULLS LAST, product_id) AS INTEGER)
           AS rank, product_id, net_sales_amount, total_units_ordered
FROM product_sales_metrics
ORDER BY rank LIMIT 10
""")

TOP_CUSTOMERS_BY_NET_SPEND = select_from_models("""
SELECT CAST(row_number() OVER (ORDER BY lifetime_net_spend DESC NULLS LAST, customer_id) AS INTEGER)
           AS rank, customer_id, lifetime_net_spend, lifetime_orders_count
FROM customer_order_history WHERE customer_id IS NOT NULL
ORDER BY rank LIMIT 100
""")

CUSTOMER_TIER_BY_COUNTRY = select_from_models("""
SELECT country, customer_tier, count(*) AS customers,
       CAST(sum(lifetime_net_spend) AS DECIMAL(38,2)) AS lifetime_net_spend
FROM dim_customers GROUP BY 1, 2
""")
