"""DuckDB SQL for the final state of each stream after everything has arrived.

A stream's final table depends only on the rows read, not on how they were
split into micro-batches, so a batch query over the whole extract states it.
"""

from shoplake.operators.marts_sql import model_ctes
from shoplake.operators.staging_sql import trim_ws

STREAM_INGEST_ORDERS = """
SELECT order_id, customer_id, order_status, order_timestamp, ingested_at FROM raw_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL
  AND order_timestamp IS NOT NULL
"""

STREAM_INGEST_PAYMENTS = """
SELECT payment_id, order_id, payment_method, amount, payment_status, payment_timestamp, ingested_at
FROM raw_payments
WHERE payment_id IS NOT NULL AND order_id IS NOT NULL AND payment_method IS NOT NULL
  AND amount IS NOT NULL AND payment_status IS NOT NULL AND payment_timestamp IS NOT NULL
"""

# Latest version per key: newest ingested_at, then the greatest cleaned status, then the
# remaining columns in table order; NULL sorts least.
_DEDUP = f"""
dedup_orders AS (
  SELECT order_id, customer_id, order_status, order_timestamp, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      ingested_at DESC NULLS LAST, lower({trim_ws('order_status')}) DESC NULLS LAST,
      customer_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST,
      order_timestamp DESC NULLS LAST) AS rn
    FROM raw_orders WHERE order_id IS NOT NULL) WHERE rn = 1
),
dedup_items AS (
  SELECT order_item_id, order_id, product_id, quantity, unit_price FROM (
    SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY
      order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
      unit_price DESC NULLS LAST) AS rn
    FROM raw_order_items WHERE order_item_id IS NOT NULL) WHERE rn = 1
),
dedup_payments AS (
  SELECT payment_id, order_id, payment_method, amount, payment_status, payment_timestamp, ingested_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY
      ingested_at DESC NULLS LAST, lower({trim_ws('payment_status')}) DESC NULLS LAST,
      order_id DESC NULLS LAST, payment_method DESC NULLS LAST, amount DESC NULLS LAST,
      payment_status DESC NULLS LAST, payment_timestamp DESC NULLS LAST) AS rn
    FROM raw_payments WHERE payment_id IS NOT NULL) WHERE rn = 1
)"""

STREAM_MODELS = model_ctes(_DEDUP.strip(), raw_orders="dedup_orders",
                            raw_order_items="dedup_items", raw_payments="dedup_payments")

STREAM_ORDER_FACTS_UPSERT = f"{STREAM_MODELS}\nSELECT * FROM fct_orders"

STREAM_DAILY_REVENUE = f"{STREAM_MODELS}\nSELECT * FROM fct_daily_revenue"

STREAM_CUSTOMER_SPEND = f"""{STREAM_MODELS}
SELECT customer_id, count(*) AS lifetime_orders_count,
       CAST(sum(net_order_revenue) AS DECIMAL(38,2)) AS lifetime_net_spend,
       max(order_date) AS most_recent_order_date,
       CASE WHEN sum(net_order_revenue) >= 500 THEN 'VIP'
            WHEN sum(net_order_revenue) >= 150 THEN 'Regular'
            ELSE 'Occasional' END AS customer_tier
FROM fct_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

STREAM_HOURLY_ORDER_COUNTS = """
WITH first AS (
  SELECT order_id, order_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at NULLS LAST,
                                 order_timestamp NULLS FIRST) AS rn
    FROM raw_orders WHERE order_id IS NOT NULL) WHERE rn = 1
)
SELECT date_trunc('hour', order_timestamp)::TIMESTAMP AS window_start, count(*) AS orders
FROM first WHERE order_timestamp IS NOT NULL GROUP BY 1
"""

STREAM_SOURCE_FRESHNESS = """
WITH s AS (
  SELECT 'raw_orders' AS source_name, max(order_timestamp) AS max_loaded_at, count(*) AS rows_read,
         2 AS warn_days, 7 AS error_days FROM raw_orders
  UNION ALL
  SELECT 'raw_payments', max(payment_timestamp), count(*), 2, 7 FROM raw_payments
)
SELECT source_name, max_loaded_at, rows_read,
       CASE WHEN max_loaded_at IS NULL
                 OR epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max_loaded_at)
                    > CAST(error_days AS BIGINT) * 86400 * 1000000 THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max_loaded_at)
                    > CAST(warn_days AS BIGINT) * 86400 * 1000000 THEN 'warn'
            ELSE 'pass' END AS status
FROM s
"""
