"""Model jobs over a folder of raw extracts (``<tables_dir>/<table>.parquet``).

Each function reads only the raw tables it needs and returns the model as a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import finance, lineage, marketing, operations, profit, reports, staging, tiers
from shoplake.plans.session import write_and_reread
from shoplake.sources.declarations import MODEL_TAGS
from shoplake.sources.tables import read_source


def _staged(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    src = staging.STAGING_SOURCES[model]
    return staging.STAGING_BUILDERS[model](read_source(spark, tables_dir, src))


def stg_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned customer registrations, one row per raw row."""
    return _staged(spark, tables_dir, "stg_customers")


def stg_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned catalog with unit margin and margin percentage."""
    return _staged(spark, tables_dir, "stg_products")


def stg_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned order headers with the UTC order date."""
    return _staged(spark, tables_dir, "stg_orders")


def stg_order_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with their line totals."""
    return _staged(spark, tables_dir, "stg_order_items")


def stg_payments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned payments with the UTC payment date."""
    return _staged(spark, tables_dir, "stg_payments")


def order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order facts: line, payment and revenue totals per order row."""
    return finance.fct_orders(
        _staged(spark, tables_dir, "stg_orders"),
        _staged(spark, tables_dir, "stg_order_items"),
        _staged(spark, tables_dir, "stg_payments"),
    )


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily order counts, gross and net revenue and average order value."""
    return finance.fct_daily_revenue(order_facts(spark, tables_dir))


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with order history, lifetime spend and tier."""
    return marketing.dim_customers(
        _staged(spark, tables_dir, "stg_customers"), order_facts(spark, tables_dir)
    )


def lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort lifetime value per signup month and country."""
    return marketing.fct_customer_lifetime_value(customers(spark, tables_dir))


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned catalog with margin tiers."""
    return operations.dim_products(_staged(spark, tables_dir, "stg_products"))


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, returns, gross and net sales and return rate per catalog row."""
    return operations.fct_product_performance(
        products(spark, tables_dir),
        _staged(spark, tables_dir, "stg_order_items"),
        _staged(spark, tables_dir, "stg_orders"),
    )


def _stored(spark: SparkSession, name: str, mart: DataFrame) -> DataFrame:
    """Replace the mart table ``name`` as a whole and return it as stored."""
    from shoplake.plans.pipeline import default_store

    store = default_store(spark)
    version = store.publish_table(mart, name, "marts", tags=MODEL_TAGS[name])
    return store.read_version(name, "marts", version)


def fct_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``order_facts``, written as the mart table ``fct_orders``."""
    return _stored(spark, "fct_orders", order_facts(spark, tables_dir))


def fct_daily_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``daily_revenue``, written as the mart table ``fct_daily_revenue``."""
    return _stored(spark, "fct_daily_revenue", daily_revenue(spark, tables_dir))


def dim_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``customers``, written as the mart table ``dim_customers``."""
    return _stored(spark, "dim_customers", customers(spark, tables_dir))


def fct_customer_lifetime_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lifetime_value``, written as the mart table ``fct_customer_lifetime_value``."""
    return _stored(spark, "fct_customer_lifetime_value", lifetime_value(spark, tables_dir))


def dim_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``products``, written as the mart table ``dim_products``."""
    return _stored(spark, "dim_products", products(spark, tables_dir))


def fct_product_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``product_performance``, written as the mart table ``fct_product_performance``."""
    return _stored(spark, "fct_product_performance", product_performance(spark, tables_dir))


def order_item_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units and gross per order id found on the lines."""
    return finance.order_item_totals(_staged(spark, tables_dir, "stg_order_items"))


def order_payment_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid and refunded amounts per order id found on the payments."""
    return finance.order_payment_totals(_staged(spark, tables_dir, "stg_payments"))


def customer_order_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order history per customer id found on the orders."""
    return marketing.customer_order_history(order_facts(spark, tables_dir))


def items_with_order_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines paired with the status of each order row of their order id."""
    return operations.items_with_order_status(
        _staged(spark, tables_dir, "stg_order_items"), _staged(spark, tables_dir, "stg_orders")
    )


def product_sales_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product sold on lines with an order: lines, units, gross, returns, net."""
    return operations.product_sales_metrics(
        _staged(spark, tables_dir, "stg_order_items"), _staged(spark, tables_dir, "stg_orders")
    )


# Reports over raw tables and marts.

def _raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    from shoplake.sources.tables import read_raw_tables

    return read_raw_tables(spark, tables_dir)


def customer_tier_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows per value tier."""
    return reports.customer_tier_counts(customers(spark, tables_dir))


def margin_tier_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows per margin tier."""
    return reports.margin_tier_counts(products(spark, tables_dir))


def unsold_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog products with no line on an existing order."""
    return reports.unsold_products(
        _staged(spark, tables_dir, "stg_products"),
        _staged(spark, tables_dir, "stg_order_items"),
        _staged(spark, tables_dir, "stg_orders"),
    )


def duplicate_keys_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated primary-key values of the raw tables."""
    return reports.duplicate_keys_report(_raw(spark, tables_dir))


def null_values_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every raw column."""
    return reports.null_values_report(_raw(spark, tables_dir))


def unexpected_values_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned coded values outside their known lists."""
    return reports.unexpected_values_report(_raw(spark, tables_dir))


def conflicting_duplicates_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary keys repeated with differing contents."""
    return reports.conflicting_duplicates_report(_raw(spark, tables_dir))


def orphan_references_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References to missing orders, products and customers."""
    return reports.orphan_references_report(_raw(spark, tables_dir))


def repeated_rows_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows and distinct keys per raw table."""
    return reports.repeated_rows_summary(_raw(spark, tables_dir))


def orders_before_signup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders placed before their customer's earliest signup."""
    return reports.orders_before_signup(
        read_source(spark, tables_dir, "raw_orders"), read_source(spark, tables_dir, "raw_customers")
    )


def late_arrivals_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rows per source and arrival day."""
    return reports.late_arrivals_report(
        read_source(spark, tables_dir, "raw_orders"), read_source(spark, tables_dir, "raw_payments")
    )


def payment_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose payments do not match their gross."""
    return reports.payment_reconciliation(order_facts(spark, tables_dir))


def revenue_consistency_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue totals reconciled across the marts."""
    facts = write_and_reread(order_facts(spark, tables_dir), "order-facts")
    buyers = write_and_reread(
        marketing.dim_customers(_staged(spark, tables_dir, "stg_customers"), facts), "customers")
    return reports.revenue_consistency_report(
        finance.fct_daily_revenue(facts), facts, buyers,
        marketing.fct_customer_lifetime_value(buyers),
        product_performance(spark, tables_dir),
    )


def monthly_revenue_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per order month and buyer country."""
    return reports.monthly_revenue_by_country(
        order_facts(spark, tables_dir), _staged(spark, tables_dir, "stg_customers")
    )


def category_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product performance per category."""
    return reports.category_performance(product_performance(spark, tables_dir))


def daily_payments_by_method_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per day and method."""
    return reports.daily_payments_by_method(_staged(spark, tables_dir, "stg_payments"))


def monthly_order_status_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows per month and status."""
    return reports.monthly_order_status_mix(_staged(spark, tables_dir, "stg_orders"))


def top_products_by_net_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products with the highest fulfilled net sales."""
    return reports.top_products_by_net_sales(product_sales_metrics_job(spark, tables_dir))


def top_customers_by_net_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hundred customers with the highest lifetime net spend."""
    return reports.top_customers_by_net_spend(customer_order_history_job(spark, tables_dir))


def customer_tier_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and spend per country and tier."""
    return reports.customer_tier_by_country(customers(spark, tables_dir))


def refunds_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds attributed to product categories."""
    return reports.refunds_by_category(
        order_facts(spark, tables_dir),
        _staged(spark, tables_dir, "stg_order_items"),
        _staged(spark, tables_dir, "stg_products"),
    )


# Lineage graph jobs.

def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplake.sources.tables import read_table

    return read_table(spark, tables_dir, "lineage_edges")


def lineage_downstream_closure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model depending on each node, with the shortest distance."""
    return lineage.downstream_closure(_edges(spark, tables_dir))


def lineage_upstream_closure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table or model each node depends on, with the shortest distance."""
    return lineage.upstream_closure(_edges(spark, tables_dir))


def models_skipped_after_failure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models to skip when the raw orders source fails its checks."""
    return lineage.models_skipped_after_failure(_edges(spark, tables_dir))


def lineage_cycles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes on a dependency cycle with the shortest cycle length."""
    return lineage.lineage_cycles(_edges(spark, tables_dir))


def lineage_build_levels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build level of each node; NULL on or after a cycle."""
    return lineage.lineage_build_levels(_edges(spark, tables_dir))


def lineage_node_degrees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct inputs and readers per node."""
    return lineage.lineage_node_degrees(_edges(spark, tables_dir))


# Pipeline stages that write into the layered store.

def load_raw_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and load the five extracts into the raw layer."""
    from shoplake.plans import pipeline

    return pipeline.load_raw_tables(pipeline.default_store(spark), tables_dir)


def build_staging_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the staging views over the raw layer."""
    from shoplake.plans import pipeline

    return pipeline.staging_views_from_extracts(spark, tables_dir)


def refresh_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every model with its checks, skipping dependents of failures."""
    from shoplake.plans import pipeline

    return pipeline.refresh_from_extracts(spark, tables_dir, resume=False)


def rebuild_from_redeliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every model from the current version of each delivered record."""
    from shoplake.plans.redeliveries import rebuild_from_redeliveries

    return rebuild_from_redeliveries(spark, tables_dir)


def _settled_models(spark: SparkSession, tables_dir: str, *models: str) -> list[DataFrame]:
    """Staging models over the current version of each delivered record."""
    from shoplake.plans.redeliveries import settled_tables

    sources = [staging.STAGING_SOURCES[m] for m in models]
    settled = settled_tables(spark, tables_dir, *sources)
    return [staging.STAGING_BUILDERS[m](settled[source]) for m, source in zip(models, sources)]


def order_line_profit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each order line earned after its share of refunds and its product's cost."""
    return profit.order_line_profit(*_settled_models(
        spark, tables_dir, "stg_orders", "stg_order_items", "stg_payments", "stg_products"))


def customer_tier_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each customer rose to or fell from a value tier."""
    return tiers.customer_tier_history(*_settled_models(
        spark, tables_dir, "stg_orders", "stg_order_items", "stg_payments"))


def resume_refresh_after_stop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish the stopped refresh of every shop, reusing marts it already committed for the same inputs."""
    from shoplake.plans import pipeline

    return pipeline.resume_shops(spark, tables_dir)


def recorded_lineage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each model of every shop read in its last refresh, with row counts."""
    from shoplake.plans import pipeline

    return pipeline.recorded_lineage(spark, tables_dir)


def source_freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staleness of each declared source at the default time."""
    from shoplake.plans import pipeline

    return pipeline.freshness(spark, tables_dir)


def run_quality_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 35 checks, stored as their own result table."""
    from shoplake.plans import pipeline

    return pipeline.run_quality_checks(spark, tables_dir, pipeline.default_store(spark))


def profile_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profile of the raw tables, stored as its own table."""
    from shoplake.plans import pipeline

    return pipeline.profile(spark, tables_dir, pipeline.default_store(spark))


def nightly_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshness, refresh, profile and catalog export per shop, each stopping at its first failure."""
    from shoplake.plans import pipeline

    return pipeline.nightly_runs(spark, tables_dir)


# Approximate dashboards.

def approx_daily_distinct_buyers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buyers per order date."""
    from shoplake.operators import approx

    return approx.approx_daily_distinct_buyers(_staged(spark, tables_dir, "stg_orders"))


def approx_order_value_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated quantiles of fulfilled order gross per month."""
    from shoplake.operators import approx

    return approx.approx_order_value_quantiles(order_facts(spark, tables_dir))


def approx_top_products_by_units_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter products by units sold."""
    from shoplake.operators import approx

    return approx.approx_top_products_by_units(
        _staged(spark, tables_dir, "stg_order_items"), _staged(spark, tables_dir, "stg_orders"))


# Streaming jobs: each processes what has arrived and returns the stored result.

def _stream_store(spark: SparkSession):
    from shoplake.plans.pipeline import default_store

    return default_store(spark)


def stream_ingest_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows appended to the raw layer, incomplete rows quarantined."""
    from shoplake.sources.tables import table_path
    from shoplake.streaming.ingest import ingest_stream

    return ingest_stream(spark, table_path(tables_dir, "raw_orders"), "raw_orders", _stream_store(spark))


def stream_ingest_payments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment rows appended to the raw layer, incomplete rows quarantined."""
    from shoplake.sources.tables import table_path
    from shoplake.streaming.ingest import ingest_stream

    return ingest_stream(spark, table_path(tables_dir, "raw_payments"), "raw_payments", _stream_store(spark))


def _order_facts_stream(spark: SparkSession, tables_dir: str):
    from shoplake.sources.tables import table_path
    from shoplake.streaming.order_facts import OrderFactsStream

    stream = OrderFactsStream(spark, _stream_store(spark), table_path(tables_dir, "raw_orders"),
                              table_path(tables_dir, "raw_order_items"),
                              table_path(tables_dir, "raw_payments"))
    stream.run()
    return stream


def stream_order_facts_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order facts upserted to each order's latest version as rows arrive."""
    return _order_facts_stream(spark, tables_dir).table("order_facts")


def stream_daily_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue revised as orders, lines and payments arrive."""
    return _order_facts_stream(spark, tables_dir).table("daily_revenue")


def stream_customer_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyer order counts, net spend and tier kept current."""
    return _order_facts_stream(spark, tables_dir).table("customer_spend")


def stream_hourly_order_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per hour of order time, late rows included."""
    from shoplake.sources.tables import table_path
    from shoplake.streaming.hourly import hourly_order_counts_stream

    return hourly_order_counts_stream(spark, table_path(tables_dir, "raw_orders"), _stream_store(spark))


def stream_source_freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest event time and staleness of the order and payment streams."""
    from shoplake.sources.tables import table_path
    from shoplake.streaming.freshness import stream_source_freshness

    paths = {t: table_path(tables_dir, t) for t in ("raw_orders", "raw_payments")}
    return stream_source_freshness(spark, paths, _stream_store(spark))


# Predictive marts.

def return_risk_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the return-risk model on settled orders and score every open order.

    Each row also carries how well the model ranked settled orders it had not
    seen: an area under ROC near 0.5 means the scores say little.
    """
    from shoplake.operators import models

    features = write_and_reread(models.order_features(_raw(spark, tables_dir)), "return-risk-features")
    result = models.train_return_risk(features)
    return models.score_open_orders(result.model, features).withColumn("held_out_auc", F.lit(result.held_out_auc))


def customer_spend_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the spend forecast on order history and forecast each buyer's next three months."""
    from shoplake.operators import models

    facts = models.current_order_facts(_raw(spark, tables_dir))
    facts = write_and_reread(facts, "spend-facts")
    features = write_and_reread(models.panel_features(models.monthly_panel(facts)), "spend-features")
    result = models.train_spend_forecast(features, holdout=0)
    return models.forecast_customers(result.model, features, facts)


def cohort_repeat_purchase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers of each first-order month who order again in later months."""
    from shoplake.operators import retention

    return retention.cohort_repeat_purchase(order_facts(spark, tables_dir))


def product_pair_affinity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought together on at least two orders."""
    from shoplake.operators import affinity

    return affinity.product_pair_affinity(
        read_source(spark, tables_dir, "raw_orders"), read_source(spark, tables_dir, "raw_order_items"))


def order_status_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status of every order, added to the history stored from earlier deliveries to this folder.

    Rows too late for the stored history go to the table ``late_order_statuses`` beside it.
    """
    from shoplake.operators import history
    from shoplake.plans.pipeline import default_store
    from shoplake.sources.tables import table_path
    from shoplake.streaming.common import stream_layer

    store, name = default_store(spark), "order_status_history"
    layer = stream_layer("history", [table_path(tables_dir, "raw_orders")])
    changes = history.status_changes(read_source(spark, tables_dir, "raw_orders"))
    if store.current(layer, name) is None:
        found = history.order_status_history(changes)
    else:
        found, late = history.extend_history(store.read(name, layer), changes)
        if store.current(layer, "late_order_statuses") is not None:
            late = late.unionByName(store.read("late_order_statuses", layer)).distinct()
        store.publish_table(late, "late_order_statuses", layer)
    version = store.publish_table(found, name, layer)
    return store.read_version(name, layer, version)


def month_end_restatements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and net revenue of each month when it ended and now."""
    from shoplake.functions import clean_lower
    from shoplake.operators import history

    orders = read_source(spark, tables_dir, "raw_orders")
    payments = read_source(spark, tables_dir, "raw_payments")
    return history.month_end_restatements(
        orders.withColumn("order_status", clean_lower("order_status")), _staged(spark, tables_dir, "stg_order_items"),
        payments.withColumn("payment_status", clean_lower("payment_status")).withColumnRenamed("amount", "payment_amount"))
