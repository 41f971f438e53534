"""What orders looked like earlier: every status with its period, and months as they stood when they ended.

Sources deliver an order again whenever it changes, so its rows in order of
``ingested_at`` are its history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import MONEY_SUM, clean_lower, is_fulfilled, zero_fill
from shoplake.operators.staging_sql import trim_ws


def status_changes(raw_orders: DataFrame) -> DataFrame:
    """``order_id``, cleaned ``order_status`` and ``ingested_at`` of every delivered order row."""
    return raw_orders.select("order_id", clean_lower("order_status").alias("order_status"), "ingested_at")


def order_status_history(changes: DataFrame) -> DataFrame:
    """One row per order and status it had: ``valid_from``, ``valid_to`` and whether it is current.

    Rows of one order delivered together count as their greatest status.  A
    missing status is a status of its own, and going back to an earlier one
    starts a new period.  Repeated rows change nothing.
    """
    # Copies are merged before the shuffle, so a window holds one row per delivery of an order.
    deliveries = changes.groupBy("order_id", "ingested_at").agg(F.max("order_status").alias("order_status"))
    in_order = Window.partitionBy("order_id").orderBy("ingested_at")
    before = F.lag(F.struct("order_status")).over(in_order)
    starts = deliveries.withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("before.order_status").eqNullSafe(F.col("order_status")))
    valid_to = F.lead("ingested_at").over(in_order)
    return starts.select("order_id", "order_status", F.col("ingested_at").alias("valid_from"),
                         valid_to.alias("valid_to"), F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"))


def extend_history(stored: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A stored history after a later delivery, and the rows that came too late for it.

    Closed versions stay as they were stored.  Rows newer than an order's
    current version go on from it.  An older row changes nothing; where it tells
    of another status than the history has for that time it is late, and comes
    back as ``order_id``, ``order_status`` and ``ingested_at``.
    """
    current = stored.where("is_current").select(F.col("order_id").alias("_order"), F.col("valid_from").alias("_since"))
    deliveries = changes.groupBy("order_id", "ingested_at").agg(F.max("order_status").alias("order_status"))
    known = deliveries.join(current, F.col("order_id").eqNullSafe(F.col("_order")), "left")
    is_newer = F.col("_since").isNull() | (F.col("ingested_at") > F.col("_since"))
    columns = ["order_id", "order_status", "ingested_at"]
    going_on = stored.where("is_current").withColumnRenamed("valid_from", "ingested_at").select(columns)
    history = stored.where("not is_current").unionByName(
        order_status_history(going_on.unionByName(known.where(is_newer).select(columns))))

    then = stored.select(F.col("order_id").alias("_order"), F.col("order_status").alias("_status"), "valid_from", "valid_to")
    older = known.where(~is_newer).select(columns)
    as_stored = older.join(then, F.col("order_id").eqNullSafe(F.col("_order")) & F.col("order_status").eqNullSafe(F.col("_status"))
                           & (F.col("ingested_at") >= F.col("valid_from"))
                           & (F.col("valid_to").isNull() | (F.col("ingested_at") < F.col("valid_to"))), "left_anti")
    return history, as_stored


def _month(column: str) -> Column:
    return F.date_format(column, "yyyy-MM")


def _versions(rows: DataFrame, key: str, precedence: list[str]) -> DataFrame:
    """Per key and month of arrival the latest row, with the arrival month of the version that replaced it.

    ``precedence`` breaks ties.  At the end of month ``m`` the version with
    ``since <= m < until`` was the current one.
    """
    latest = rows.groupBy(key, _month("ingested_at").alias("since")).agg(
        F.max(F.struct("ingested_at", *precedence)).alias("row"))
    until = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
    return latest.select(key, "row.*", "since", until.alias("until"))


def month_end_restatements(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order month: orders and net revenue when the month ended, now, and the change in revenue.

    ``orders``, ``items`` and ``payments`` are staged rows, the first and last
    with ``ingested_at``.  Each order, line and payment counts once, in its
    latest version at either time.  Lines carry no time of arrival and count
    the same both times.
    """
    month = _month("order_timestamp")
    orders = _versions(orders, "order_id", ["order_status", "customer_id", "order_timestamp"]).select(
        "order_id", "order_status", month.alias("order_month"),
        F.col("until").isNull().alias("now"),
        ((F.col("since") <= month) & (F.col("until").isNull() | (month < F.col("until")))).alias("then"),
    ).where("now or then")
    gross = items.groupBy("order_item_id").agg(F.max(F.struct("order_id", "line_total")).alias("line")).groupBy(
        F.col("line.order_id").alias("order_id")).agg(F.sum("line.line_total").alias("gross"))
    refunds = _versions(payments, "payment_id", ["payment_status", "order_id", "payment_amount"]).where(
        "payment_status = 'refunded'").groupBy("order_id", "since", "until").agg(F.sum("payment_amount").alias("amount"))

    # One row per order and month it was ever dated to, with what was refunded by either time.
    known_then = (F.col("since") <= F.col("order_month")) & (F.col("until").isNull() | (F.col("order_month") < F.col("until")))
    refunded = orders.select("order_id", "order_month").distinct().join(refunds, "order_id").groupBy(
        "order_id", "order_month").agg(
        F.sum(F.when(known_then, F.col("amount"))).alias("refunded_then"),
        F.sum(F.when(F.col("until").isNull(), F.col("amount"))).alias("refunded_now"))
    facts = orders.join(gross, "order_id", "left").join(refunded, ["order_id", "order_month"], "left")

    def net(state: str) -> Column:
        earned = zero_fill("gross") - zero_fill(f"refunded_{state}")
        total = F.sum(F.when(F.col(state) & is_fulfilled(F.col("order_status")), earned))
        return F.coalesce(total, F.lit(0)).cast(MONEY_SUM)

    totals = facts.groupBy("order_month").agg(
        F.count_if("then").alias("orders_at_month_end"), F.count_if("now").alias("orders_now"),
        net("then").alias("net_at_month_end"), net("now").alias("net_now"))
    return totals.withColumn("net_change", (F.col("net_now") - F.col("net_at_month_end")).cast(MONEY_SUM))


# The same results in DuckDB over the raw views.
ORDER_STATUS_HISTORY_SQL = f"""
WITH deliveries AS (
    SELECT order_id, ingested_at, max(lower({trim_ws('order_status')})) AS order_status
    FROM raw_orders GROUP BY ALL),
starts AS (
    SELECT * FROM deliveries
    WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at)
    QUALIFY row_number() OVER w = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER w)
SELECT order_id, order_status, ingested_at AS valid_from,
       lead(ingested_at) OVER w AS valid_to, lead(ingested_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at)
"""

# Works out the whole state at every month's end, month by month.
MONTH_END_RESTATEMENTS_SQL = f"""
WITH o AS (SELECT *, lower({trim_ws('order_status')}) AS status, strftime(order_timestamp, '%Y-%m') AS m FROM raw_orders),
p AS (SELECT *, lower({trim_ws('payment_status')}) AS status FROM raw_payments),
ends AS (SELECT DISTINCT m, date_trunc('month', order_timestamp) + INTERVAL 1 MONTH AS at FROM o
         UNION ALL SELECT 'now', TIMESTAMP '9999-01-01'),
orders AS (
    SELECT ends.m AS state, o.* FROM ends JOIN o ON o.ingested_at < ends.at
    QUALIFY row_number() OVER (PARTITION BY ends.m, order_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
                               customer_id DESC NULLS LAST, order_timestamp DESC) = 1),
refunds AS (
    SELECT state, order_id, sum(amount) AS refunded FROM (
        SELECT ends.m AS state, p.* FROM ends JOIN p ON p.ingested_at < ends.at
        QUALIFY row_number() OVER (PARTITION BY ends.m, payment_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
                                   order_id DESC, amount DESC NULLS LAST) = 1)
    WHERE status = 'refunded' GROUP BY ALL),
lines AS (SELECT order_id, sum(quantity * unit_price) AS gross
          FROM (SELECT DISTINCT ON (order_item_id) * FROM raw_order_items) GROUP BY ALL),
facts AS (SELECT state, m, CASE WHEN status IN ('completed', 'shipped')
                 THEN coalesce(gross, 0) - coalesce(refunded, 0) ELSE 0 END AS net
          FROM orders LEFT JOIN lines USING (order_id) LEFT JOIN refunds USING (state, order_id)
          WHERE state IN (m, 'now'))
SELECT m AS order_month, count(*) FILTER (state = m) AS orders_at_month_end, count(*) FILTER (state = 'now') AS orders_now,
       coalesce(sum(net) FILTER (state = m), 0) AS net_at_month_end, coalesce(sum(net) FILTER (state = 'now'), 0) AS net_now,
       coalesce(sum(net) FILTER (state = 'now'), 0) - coalesce(sum(net) FILTER (state = m), 0) AS net_change
FROM facts GROUP BY m
"""
