"""Line profit and tier history against plain computations over the settled rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D
from fractions import Fraction
from math import floor

import pytest

from shoplake.operators import staging
from shoplake.plans import jobs
from shoplake.plans.redeliveries import settled_tables
from tests.shop import ROWS, T0, ts, write_shop

FULFILLED = ("completed", "shipped")


@pytest.fixture()
def busy_shop(spark):
    """Made-up orders: refunds that leave cents over, free lines, late refunds, an unknown product."""
    return write_shop(spark, ROWS | {
        "raw_orders": ROWS["raw_orders"] + [
            ("O6", "U1", "shipped", ts("2024-03-01 09:00:00"), T0), ("O7", "U1", "completed", ts("2024-03-05 10:00:00"), T0),
            ("O8", "U4", "completed", ts("2024-03-05 10:00:00"), T0), ("O1", "U1", "Completed", ts("2024-03-01 10:00:00"), T0)],
        "raw_order_items": ROWS["raw_order_items"] + [
            (f"J{i}", "O6", "P5", 1, D("0.10")) for i in range(7)] + [(f"K{i}", "O7", "gone", 2, D("0.00")) for i in range(3)]
        + [("L1", "O8", "P3", 3, D("200.01")), ("L2", "O8", "P1", 1, D("33.33"))],
        "raw_payments": ROWS["raw_payments"] + [
            ("Z1", "O6", "paypal", D("0.52"), "refunded", ts("2024-03-02 00:00:00"), T0),
            ("Z2", "O7", "paypal", D("0.05"), "refunded", ts("2024-03-01 00:00:00"), T0),
            ("Z3", "O8", "paypal", D("400.00"), "refunded", ts("2024-04-01 00:00:00"), T0),
            ("Z4", "O8", "paypal", D("150.00"), "Refunded", ts("2024-05-01 00:00:00"), T0)]})


def settled_rows(spark, folder):
    settled = settled_tables(spark, folder, *staging.STAGING_SOURCES.values())
    return {model: staging.STAGING_BUILDERS[model](settled[source]).collect()
            for model, source in staging.STAGING_SOURCES.items()}


def plain_profit(rows):
    orders = {o.order_id: o.order_status for o in rows["stg_orders"]}
    costs = {p.product_id: p.cost for p in rows["stg_products"]}
    refunds, lines = defaultdict(D), defaultdict(list)
    for p in rows["stg_payments"]:
        refunds[p.order_id] += p.payment_amount if p.payment_status == "refunded" else 0
    for line in rows["stg_order_items"]:
        lines[line.order_id].append(line)
    found = set()
    for order in orders.keys() & lines.keys():
        whole = sum(line.line_total for line in lines[order])
        exact = {line.order_item_id: Fraction(refunds[order]) * 100 * (
            Fraction(line.line_total) / Fraction(whole) if whole else Fraction(1, len(lines[order]))) for line in lines[order]}
        cents = {i: floor(e) for i, e in exact.items()}
        for i in sorted(exact, key=lambda i: (cents[i] - exact[i], i))[:int(refunds[order] * 100) - sum(cents.values())]:
            cents[i] += 1
        for line in lines[order]:
            share = D(cents[line.order_item_id]) / 100
            net = cost = D(0)
            if orders[order] in FULFILLED:
                net = line.line_total - share
                cost = line.quantity * costs[line.product_id] if line.product_id in costs else None
            found.add((line.order_item_id, order, line.product_id, orders[order], line.line_total, share, net, cost,
                       None if cost is None else net - cost))
    return found


def plain_history(rows):
    gross, events = defaultdict(D), defaultdict(lambda: defaultdict(D))
    for line in rows["stg_order_items"]:
        gross[line.order_id] += line.line_total
    orders = {o.order_id: o for o in rows["stg_orders"]}
    for o in orders.values():
        events[o.customer_id][o.order_timestamp] += gross[o.order_id] if o.order_status in FULFILLED else 0
    for p in rows["stg_payments"]:
        o = orders.get(p.order_id)
        if o and o.order_status in FULFILLED and p.payment_status == "refunded":
            events[o.customer_id][max(p.payment_timestamp, o.order_timestamp)] -= p.payment_amount
    found = set()
    for customer, changes in events.items():
        spend, periods = D(0), []
        for moment in sorted(changes):
            spend += changes[moment]
            tier = "VIP" if spend >= 500 else "Regular" if spend >= 150 else "Occasional"
            if not periods or periods[-1][0] != tier:
                periods.append((tier, moment, spend))
        ends = [moment for _, moment, _ in periods[1:]] + [None]
        found |= {(customer, tier, start, end, net) for (tier, start, net), end in zip(periods, ends)}
    return found


@pytest.mark.parametrize("job,plain", [(jobs.order_line_profit_job, plain_profit),
                                       (jobs.customer_tier_history_job, plain_history)], ids=["profit", "tiers"])
@pytest.mark.parametrize("shop", ["busy_shop", "odd", "sf0001"])
def test_matches_a_plain_computation(spark, request, job, plain, shop):
    folder = request.getfixturevalue(shop)
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert len(set(got)) == len(got) > 0
    assert set(got) == plain(settled_rows(spark, folder))


def test_tiers_rise_and_fall(spark, busy_shop):
    got = jobs.customer_tier_history_job(spark, busy_shop).where("customer_id = 'U4'").orderBy("valid_from").collect()
    assert [(r.customer_tier, r.net_spend) for r in got] == [("VIP", D("633.36")), ("Regular", D("233.36")), ("Occasional", D("83.36"))]
    assert [r.valid_to for r in got] == [dt.datetime(2024, 4, 1), dt.datetime(2024, 5, 1), None]
