"""Marketing marts: the customer dimension and cohort lifetime value.

Order history is aggregated per customer before the join, so the join is
many-to-one and the guest-checkout account's many orders combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import MONEY_SUM, customer_tier, month_label, ratio_half_away, zero_fill


def customer_order_history(order_facts: DataFrame) -> DataFrame:
    """Per customer id on the orders: first and last order date, count, gross and net.

    Orders of every status count; all orders with a NULL customer id form one
    group with a NULL key.
    """
    return order_facts.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
        F.count(F.lit(1)).alias("lifetime_orders_count"),
        F.sum("gross_order_amount").cast(MONEY_SUM).alias("lifetime_gross_spend"),
        F.sum("net_order_revenue").cast(MONEY_SUM).alias("lifetime_net_spend"),
    )


def customers_with_history(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Left join that keeps customers without orders (prospects)."""
    return customers.join(history, "customer_id", "left")


def dim_customers(customers: DataFrame, order_facts: DataFrame) -> DataFrame:
    """Each staged customer row with order history, lifetime spend and value tier.

    Ids match exactly; orders of unregistered customers appear nowhere here.
    """
    joined = customers_with_history(customers, customer_order_history(order_facts))
    n = zero_fill("lifetime_orders_count").cast("bigint")
    net = zero_fill("lifetime_net_spend").cast(MONEY_SUM)
    return joined.select(
        "customer_id", "first_name", "last_name", "email", "country", "signup_date",
        "first_order_date", "most_recent_order_date",
        n.alias("lifetime_orders_count"),
        zero_fill("lifetime_gross_spend").cast(MONEY_SUM).alias("lifetime_gross_spend"),
        net.alias("lifetime_net_spend"),
        customer_tier(net, n).alias("customer_tier"),
    )


def cohort_totals(customer_dim: DataFrame) -> DataFrame:
    """Size, buyers, VIPs and summed net spend per signup month and country."""
    return customer_dim.groupBy(
        month_label("signup_date").alias("signup_cohort_month"), "country"
    ).agg(
        F.count(F.lit(1)).alias("cohort_total_customers"),
        F.count_if(F.col("lifetime_orders_count") > 0).alias("cohort_active_buyers_count"),
        F.count_if(F.col("customer_tier") == "VIP").alias("cohort_vip_count"),
        F.sum("lifetime_net_spend").cast(MONEY_SUM).alias("cohort_cumulative_revenue"),
    )


def fct_customer_lifetime_value(customer_dim: DataFrame) -> DataFrame:
    """Per signup month and country: cohort size, buyers, VIPs, revenue and two averages.

    "Cumulative" revenue is the plain group sum.  The per-buyer average is
    NULL for cohorts without buyers.
    """
    return cohort_totals(customer_dim).select(
        "signup_cohort_month", "country", "cohort_total_customers",
        "cohort_active_buyers_count", "cohort_vip_count", "cohort_cumulative_revenue",
        ratio_half_away("cohort_cumulative_revenue", "cohort_total_customers")
        .alias("average_clv_per_registered_user"),
        ratio_half_away("cohort_cumulative_revenue", "cohort_active_buyers_count")
        .alias("average_clv_per_active_buyer"),
    )
