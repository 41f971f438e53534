"""Reports over the raw tables and the marts: data oddities, rollups and rankings.

Every report aggregates before it joins where it can, so hot keys (the
guest-checkout customer, the best-selling product) combine map-side instead
of gathering in one task.  Rankings use Spark's distributed top-k
(``orderBy().limit()``), which keeps only k rows per partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.functions import (
    MONEY_SUM,
    clean_lower,
    clean_upper,
    month_label,
    zero_fill,
)
from shoplake.functions.rules import CUSTOMER_TIERS, MARGIN_TIERS
from shoplake.sources.declarations import RAW_KEYS

# Known values of the coded columns, after cleaning.
KNOWN_VALUES = {
    ("raw_orders", "order_status"): ("completed", "shipped", "cancelled", "returned"),
    ("raw_payments", "payment_status"): ("success", "refunded"),
    ("raw_payments", "payment_method"): ("credit_card", "paypal", "bank_transfer", "apple_pay"),
    ("raw_customers", "country"): ("US", "CA", "GB", "DE", "FR", "AU", "JP"),
}

# Foreign keys checked by the orphan report: (child, column, parent, parent column).
REFERENCES = (
    ("raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_order_items", "product_id", "raw_products", "product_id"),
    ("raw_payments", "order_id", "raw_orders", "order_id"),
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _label_counts(spark: SparkSession, counts: DataFrame, col: str, labels, out: str) -> DataFrame:
    """Counts per label over a fixed label list, 0 for absent labels."""
    all_labels = spark.createDataFrame([(x,) for x in labels], f"{col} string")
    return F.broadcast(all_labels).join(counts, col, "left").select(
        col, zero_fill(out).cast("bigint").alias(out)
    )


def customer_tier_counts(customer_dim: DataFrame) -> DataFrame:
    """Customer rows per value tier, every tier listed."""
    counts = customer_dim.groupBy("customer_tier").agg(F.count(F.lit(1)).alias("customers"))
    return _label_counts(customer_dim.sparkSession, counts, "customer_tier", CUSTOMER_TIERS, "customers")


def margin_tier_counts(product_dim: DataFrame) -> DataFrame:
    """Catalog rows per margin tier, every tier listed."""
    counts = product_dim.groupBy("margin_tier").agg(F.count(F.lit(1)).alias("products"))
    return _label_counts(product_dim.sparkSession, counts, "margin_tier", MARGIN_TIERS, "products")


def unsold_products(products: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Catalog products with no line attached to an existing order.

    ``products``, ``items`` and ``orders`` are staged.  When a product's rows
    disagree on category the least by code point is shown.
    """
    # One row per sold product (combined map-side): the anti join's right side
    # cannot be split by AQE, so a best-seller's lines must not reach it row by row.
    sold = items.select("order_id", "product_id").join(
        orders.select("order_id").distinct(), "order_id", "left_semi"
    ).select("product_id").distinct()
    catalog = products.groupBy("product_id").agg(F.min("category").alias("category"))
    return catalog.join(sold, "product_id", "left_anti")


def duplicate_keys_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Each non-null primary-key value occurring on two or more rows of its raw table."""
    frames = []
    for table, key in RAW_KEYS.items():
        frames.append(
            raw[table].where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1)
            .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "n_records")
        )
    return union_all(frames)


def null_values_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows and NULL rows of every column of every raw table, one scan per table."""
    frames = []
    for table, df in raw.items():
        aggs = [F.count(F.lit(1)).alias("__rows")] + [
            F.count_if(F.col(c).isNull()).alias(c) for c in df.columns
        ]
        stack = "stack({n}, {pairs}) AS (column_name, null_rows)".format(
            n=len(df.columns), pairs=", ".join(f"'{c}', `{c}`" for c in df.columns)
        )
        frames.append(
            df.agg(*aggs).selectExpr(f"'{table}' AS table_name", "__rows AS total_rows", stack)
            .select("table_name", "column_name", "total_rows", "null_rows")
        )
    return union_all(frames)


def unexpected_values_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Cleaned coded values outside their known lists, with how many rows carry them."""
    frames = []
    for (table, column), known in KNOWN_VALUES.items():
        cleaned = clean_upper(column) if column == "country" else clean_lower(column)
        frames.append(
            raw[table].select(cleaned.alias("value"))
            .where(F.col("value").isNotNull() & ~F.col("value").isin(*known))
            .groupBy("value").agg(F.count(F.lit(1)).alias("n_records"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "n_records")
        )
    return union_all(frames)


def _versions(df: DataFrame, key: str) -> DataFrame:
    """Per distinct full row: its key and how many rows it has (NULLs compare equal)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n")).select(key, "__n")


def conflicting_duplicates_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Primary keys whose rows differ in some column, with row and version counts."""
    frames = []
    for table, key in RAW_KEYS.items():
        frames.append(
            _versions(raw[table], key).where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.sum("__n").cast("bigint").alias("n_records"),
                 F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_versions") > 1)
            .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
                    "n_records", "n_versions")
        )
    return union_all(frames)


def repeated_rows_summary(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct full rows and distinct non-null keys."""
    frames = []
    for table, key in RAW_KEYS.items():
        frames.append(
            _versions(raw[table], key).agg(
                F.sum("__n").cast("bigint").alias("total_rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count_distinct(key).alias("distinct_keys"),
            ).select(F.lit(table).alias("table_name"), "total_rows", "distinct_rows",
                     zero_fill("distinct_keys").cast("bigint").alias("distinct_keys"))
        )
    return union_all(frames)


def orphan_references_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per relation: child rows, NULL references and non-null references without a parent.

    Child references are counted per distinct value before the join, so a hot
    reference value travels as one row.
    """
    frames = []
    for child, col, parent, pcol in REFERENCES:
        refs = raw[child].groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
        parents = raw[parent].select(F.col(pcol).alias("__parent")).where(
            F.col("__parent").isNotNull()
        ).distinct()
        joined = refs.join(parents, refs[col] == parents["__parent"], "left")
        frames.append(joined.agg(
            F.sum("__n").alias("rows_checked"),
            F.sum(F.when(F.col(col).isNull(), F.col("__n")).otherwise(0)).alias("null_references"),
            F.sum(F.when(F.col(col).isNotNull() & F.col("__parent").isNull(), F.col("__n"))
                  .otherwise(0)).alias("orphan_rows"),
        ).select(
            F.lit(f"{child}.{col}").alias("relation"),
            zero_fill("rows_checked").cast("bigint").alias("rows_checked"),
            zero_fill("null_references").cast("bigint").alias("null_references"),
            zero_fill("orphan_rows").cast("bigint").alias("orphan_rows"),
        ))
    return union_all(frames)


def orders_before_signup(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders placed before the earliest signup of their registered customer."""
    first_signup = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("signup_date").alias("signup_date")
    )
    # Repeated order rows collapse before the join, which can then split a hot customer.
    earliest = orders.where(F.col("customer_id").isNotNull()).groupBy("order_id", "customer_id").agg(
        F.min("order_timestamp").alias("order_timestamp"))
    return earliest.join(first_signup, "customer_id").where(
        F.col("order_timestamp") < F.col("signup_date")
    ).select("order_id", "customer_id", "order_timestamp", "signup_date")


def _seconds_between(later: str, earlier: str) -> F.Column:
    # timestamp_diff on timestamp_ntz ignores the session time zone, so a DST
    # change in that zone cannot add or remove an hour.
    return F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later)).cast("double") / 1e6


def late_arrivals_report(orders: DataFrame, payments: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per source and arrival day: rows, rows delayed beyond a day, and the largest delay."""
    frames = []
    for table, df, event in (("raw_orders", orders, "order_timestamp"),
                             ("raw_payments", payments, "payment_timestamp")):
        delay = _seconds_between("ingested_at", event)
        frames.append(
            df.select(F.to_date("ingested_at").alias("arrival_date"), delay.alias("__delay"))
            .groupBy("arrival_date").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("__delay") > late_after_hours * 3600).alias("late_rows"),
                F.max("__delay").alias("max_delay_seconds"),
            ).select(F.lit(table).alias("table_name"), "arrival_date", "rows", "late_rows",
                     "max_delay_seconds")
        )
    return union_all(frames)


def payment_reconciliation(order_facts: DataFrame) -> DataFrame:
    """Orders whose successful payments differ from their gross, or paid though cancelled.

    Each distinct order-fact row counts once, so an exact repeat of an order
    row is reported once while copies that differ in any column each appear.
    """
    return (
        order_facts.distinct()
        .select("order_id", "order_status", "gross_order_amount", "total_paid_amount",
                "total_refunded_amount")
        .where((F.col("total_paid_amount") != F.col("gross_order_amount")) |
               ((F.col("order_status") == "cancelled") & (F.col("total_paid_amount") > 0)))
        .withColumn("difference",
                    (F.col("total_paid_amount") - F.col("gross_order_amount")).cast(MONEY_SUM))
    )


def monthly_revenue_by_country(order_facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, gross and net revenue per order month and buyer country.

    Orders are summed per (month, customer) first, so the join to countries
    carries one row per buyer and month.  A customer with several cleaned
    countries counts under each; unknown buyers fall under a NULL country.
    """
    per_buyer = order_facts.groupBy(month_label("order_date").alias("order_month"), "customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("gross_order_amount").alias("gross_revenue"),
        F.sum("net_order_revenue").alias("net_revenue"),
    )
    countries = customers.select("customer_id", "country").where(
        F.col("customer_id").isNotNull()).distinct()
    return (
        per_buyer.join(countries, "customer_id", "left")
        .groupBy("order_month", "country").agg(
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("gross_revenue").cast(MONEY_SUM).alias("gross_revenue"),
            F.sum("net_revenue").cast(MONEY_SUM).alias("net_revenue"),
        )
    )


def category_performance(product_perf: DataFrame) -> DataFrame:
    """Product performance rolled up to the trimmed category (case kept)."""
    agg = product_perf.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("total_units_ordered").cast("bigint").alias("total_units_ordered"),
        F.sum("total_units_returned").cast("bigint").alias("total_units_returned"),
        F.sum("total_gross_sales").cast(MONEY_SUM).alias("total_gross_sales"),
        F.sum("net_sales_amount").cast(MONEY_SUM).alias("net_sales_amount"),
    )
    return agg.withColumn(
        "return_rate_percentage",
        F.round(F.try_divide(F.col("total_units_returned").cast("double"),
                             F.col("total_units_ordered").cast("double")) * 100, 2),
    )


def daily_payments_by_method(payments: DataFrame) -> DataFrame:
    """Per payment date and cleaned method: count, collected and refunded amounts."""
    status, amount = F.col("payment_status"), zero_fill("payment_amount")
    return payments.groupBy("payment_date", "payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.when(status == "success", amount).otherwise(0)).cast(MONEY_SUM).alias("paid_amount"),
        F.sum(F.when(status == "refunded", amount).otherwise(0)).cast(MONEY_SUM).alias("refunded_amount"),
    )


def monthly_order_status_mix(orders: DataFrame) -> DataFrame:
    """Order rows per order month and cleaned status."""
    return orders.groupBy(month_label("order_date").alias("order_month"), "order_status").agg(
        F.count(F.lit(1)).alias("orders")
    )


def top_k(df: DataFrame, k: int, sort_key: list, columns: list[str]) -> DataFrame:
    """The first ``k`` rows by ``sort_key`` with their 1-based ``rank``.

    Spark's distributed top-k keeps at most ``k`` rows per partition; the
    survivors are ranked by sorting one array of at most ``k`` structs, so no
    window or join runs over the data.
    """
    keys = [F.col(c).alias(f"_k{i}") if isinstance(c, str) else c.alias(f"_k{i}")
            for i, c in enumerate(sort_key)]
    top = df.select(*keys, *columns).orderBy(*[f"_k{i}" for i in range(len(keys))]).limit(k)
    packed = F.struct(*[F.col(f"_k{i}") for i in range(len(keys))], *[F.col(c) for c in columns])
    ranked = top.agg(F.sort_array(F.collect_list(packed)).alias("rows")).select(
        F.posexplode("rows").alias("pos", "row"))
    return ranked.select((F.col("pos") + 1).cast("int").alias("rank"),
                         *[F.col(f"row.{c}").alias(c) for c in columns])


def top_products_by_net_sales(sales_metrics: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest fulfilled net sales (NULL last), ties by product id."""
    net = F.col("net_sales_amount")
    return top_k(sales_metrics, k, [net.isNull(), -net, F.col("product_id")],
                 ["product_id", "net_sales_amount", "total_units_ordered"])


def top_customers_by_net_spend(history: DataFrame, k: int = 100) -> DataFrame:
    """The k customer ids with the highest lifetime net spend, ties by id."""
    net = F.col("lifetime_net_spend")
    return top_k(history.where(F.col("customer_id").isNotNull()), k,
                 [net.isNull(), -net, F.col("customer_id")],
                 ["customer_id", "lifetime_net_spend", "lifetime_orders_count"])


def customer_tier_by_country(customer_dim: DataFrame) -> DataFrame:
    """Customer rows and lifetime net spend per cleaned country and tier."""
    return customer_dim.groupBy("country", "customer_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lifetime_net_spend").cast(MONEY_SUM).alias("lifetime_net_spend"),
    )


def _share(gross: F.Column | str) -> F.Column:
    """The refund's part for this much of the order's gross, to the cent."""
    gross = F.col(gross) if isinstance(gross, str) else gross
    return F.round(F.col("refund").cast("decimal(18,2)") * gross.cast("decimal(18,2)") / F.col("order_gross"), 2)


def refunds_by_category(order_facts: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Refunded amounts attributed to product categories through the orders containing them.

    An order's refunds are split over the categories on its lines in
    proportion to each category's share of the order's line totals.  Orders
    with refunds but no priced lines are reported under a NULL category.
    Refunds are taken per distinct order id (repeated order rows carry the
    same totals and count once).  Attributed amounts are rounded to cents.
    """
    refunds = order_facts.where(F.col("total_refunded_amount") > 0) \
        .groupBy("order_id").agg(F.max("total_refunded_amount").alias("refund"))
    category = products.groupBy("product_id").agg(F.min("category").alias("category"))
    per_cat = (
        items.select("order_id", "product_id", "line_total")
        .join(refunds.select("order_id"), "order_id", "left_semi")
        .join(category, "product_id", "left")
        .groupBy("order_id", "category").agg(F.sum("line_total").alias("cat_gross"))
    )
    order_gross = per_cat.groupBy("order_id").agg(F.sum("cat_gross").alias("order_gross"))
    in_order = Window.partitionBy("order_id").orderBy(F.col("category").asc_nulls_first())
    upto = per_cat.withColumn("gross_upto", F.sum("cat_gross").over(in_order))
    shares = upto.join(order_gross, "order_id").where(F.col("order_gross") > 0)
    attributed = refunds.join(shares, "order_id", "left").select(
        "order_id",
        F.when(F.col("order_gross").isNull(), F.lit(None).cast("string")).otherwise(F.col("category"))
        .alias("category"),
        F.when(F.col("order_gross").isNull(), F.col("refund"))
        .otherwise(_share("gross_upto") - _share(F.col("gross_upto") - F.col("cat_gross")))
        .alias("attributed"),
    )
    return attributed.groupBy("category").agg(
        F.count_distinct("order_id").alias("orders_with_refunds"),
        F.sum("attributed").cast(MONEY_SUM).alias("refunded_amount"),
    )


def revenue_consistency_report(
    daily: DataFrame, order_facts: DataFrame, customer_dim: DataFrame,
    cohorts: DataFrame, product_perf: DataFrame,
) -> DataFrame:
    """Reconciles revenue totals across marts; differences come from orphans, repeats and refunds."""
    def total(df, col, comparison, side):
        return df.agg(F.sum(col).cast(MONEY_SUM).alias("v")).select(
            F.lit(comparison).alias("comparison"), F.lit(side).alias("side"), "v")

    parts = [
        total(daily, "total_net_revenue", "daily_net_vs_order_net", "l"),
        total(order_facts, "net_order_revenue", "daily_net_vs_order_net", "r"),
        total(customer_dim, "lifetime_net_spend", "customer_net_vs_order_net", "l"),
        total(order_facts, "net_order_revenue", "customer_net_vs_order_net", "r"),
        total(cohorts, "cohort_cumulative_revenue", "cohort_net_vs_customer_net", "l"),
        total(customer_dim, "lifetime_net_spend", "cohort_net_vs_customer_net", "r"),
        total(product_perf, "total_gross_sales", "product_gross_vs_order_gross", "l"),
        total(order_facts, "gross_order_amount", "product_gross_vs_order_gross", "r"),
        total(product_perf, "net_sales_amount", "product_net_vs_order_net", "l"),
        total(order_facts, "net_order_revenue", "product_net_vs_order_net", "r"),
    ]
    side = F.col("side")
    out = union_all(parts).groupBy("comparison").agg(
        F.sum(F.when(side == "l", zero_fill("v"))).cast(MONEY_SUM).alias("left_total"),
        F.sum(F.when(side == "r", zero_fill("v"))).cast(MONEY_SUM).alias("right_total"),
    )
    return out.withColumn("difference", (F.col("left_total") - F.col("right_total")).cast(MONEY_SUM))
