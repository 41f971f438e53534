"""Order facts, customers and product performance worked out row by row in plain Python.

They serve as tables of these names for DuckDB SQL that builds on them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal
from functools import lru_cache

import duckdb
import pyarrow as pa

MONEY = pa.decimal128(38, 2)
FULFILLED = ("completed", "shipped")
NOTHING = Decimal("0.00")


def order_facts(orders, items, payments):
    lines, paid, refunded = defaultdict(list), defaultdict(lambda: NOTHING), defaultdict(lambda: NOTHING)
    for item in items:
        lines[item["order_id"]].append(item)
    for payment in payments:
        side = {"success": paid, "refunded": refunded}.get(payment["payment_status"])
        if side is not None:
            side[payment["order_id"]] += payment["payment_amount"] or 0
    rows = []
    for order in orders:
        key = order["order_id"]
        own = lines[key] if key is not None else []
        gross = sum((line["line_total"] or NOTHING for line in own), NOTHING)
        back, got = (refunded[key], paid[key]) if key is not None else (NOTHING, NOTHING)
        rows.append({
            **{name: order[name] for name in ("order_id", "customer_id", "order_status", "order_date", "order_timestamp")},
            "total_items_count": sum(line["order_item_id"] is not None for line in own),
            "total_units_count": sum(line["quantity"] or 0 for line in own),
            "gross_order_amount": gross, "total_paid_amount": got, "total_refunded_amount": back,
            "net_order_revenue": gross - back if order["order_status"] in FULFILLED else NOTHING,
            "is_paid": got > 0})
    return rows


def customers(registered, facts):
    history = defaultdict(list)
    for fact in facts:
        if fact["customer_id"] is not None:
            history[fact["customer_id"]].append(fact)
    rows = []
    for customer in registered:
        own = history.get(customer["customer_id"], [])
        net = sum((fact["net_order_revenue"] for fact in own), NOTHING)
        if net >= 500:
            tier = "VIP"
        elif net >= 150:
            tier = "Regular"
        else:
            tier = "Occasional" if own else "Prospect"
        dates = [fact["order_date"] for fact in own if fact["order_date"] is not None]
        rows.append({
            **customer, "first_order_date": min(dates, default=None), "most_recent_order_date": max(dates, default=None),
            "lifetime_orders_count": len(own),
            "lifetime_gross_spend": sum((fact["gross_order_amount"] for fact in own), NOTHING),
            "lifetime_net_spend": net, "customer_tier": tier})
    return rows


def product_performance(products, items, orders):
    statuses, sold = defaultdict(list), defaultdict(list)
    for order in orders:
        statuses[order["order_id"]].append(order["order_status"])
    for item in items:
        if item["order_id"] is not None and item["product_id"] is not None:
            sold[item["product_id"]] += [(item, status) for status in statuses.get(item["order_id"], [])]
    rows = []
    for product in products:
        own = sold.get(product["product_id"], [])
        units = sum(item["quantity"] or 0 for item, _ in own)
        returned = sum(item["quantity"] or 0 for item, status in own if status == "returned")
        rows.append({
            **{name: product[name] for name in ("product_id", "product_name", "category", "margin_tier", "price", "cost")},
            "total_units_ordered": units, "total_units_returned": returned,
            "total_gross_sales": sum((item["line_total"] or NOTHING for item, _ in own), NOTHING),
            "net_sales_amount": sum((item["line_total"] or NOTHING for item, s in own if s in FULFILLED), NOTHING),
            "return_rate_percentage": math.floor(returned / units * 10_000 + 0.5) / 100 if units else None})
    return rows


def as_table(rows, like: pa.Schema, new: dict[str, pa.DataType]) -> pa.Table:
    fields = [pa.field(name, new[name]) if name in new else like.field(name) for name in rows[0]] if rows else [
        *like, *[pa.field(*one) for one in new.items()]]
    return pa.Table.from_pylist(rows, pa.schema(fields))


@lru_cache(maxsize=8)
def plain_models(tables_dir: str, views: tuple[tuple[str, str], ...], staging: str) -> dict[str, pa.Table]:
    """The three tables over ``views``, staged by the ``WITH`` clause ``staging``."""
    con = duckdb.connect()
    for name, path in views:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    staged = {name: con.sql(f"{staging} SELECT * FROM {name}").arrow().read_all() for name in (
        "stg_orders", "stg_order_items", "stg_payments", "stg_customers", "dim_products")}
    rows = {name: table.to_pylist() for name, table in staged.items()}
    facts = order_facts(rows["stg_orders"], rows["stg_order_items"], rows["stg_payments"])
    return {
        "fct_orders": as_table(facts, staged["stg_orders"].schema, {
            "total_items_count": pa.int64(), "total_units_count": pa.int64(), "is_paid": pa.bool_(),
            **dict.fromkeys(("gross_order_amount", "total_paid_amount", "total_refunded_amount", "net_order_revenue"), MONEY)}),
        "dim_customers": as_table(customers(rows["stg_customers"], facts), staged["stg_customers"].schema, {
            "first_order_date": pa.date32(), "most_recent_order_date": pa.date32(), "lifetime_orders_count": pa.int64(),
            "lifetime_gross_spend": MONEY, "lifetime_net_spend": MONEY, "customer_tier": pa.string()}),
        "fct_product_performance": as_table(
            product_performance(rows["dim_products"], rows["stg_order_items"], rows["stg_orders"]), staged["dim_products"].schema, {
                "total_units_ordered": pa.int64(), "total_units_returned": pa.int64(), "total_gross_sales": MONEY,
                "net_sales_amount": MONEY, "return_rate_percentage": pa.float64()}),
    }
