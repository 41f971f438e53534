"""Hot keys: one product on a third of the lines, one order id on many order rows.

The pre-aggregated product metrics must equal the pairwise definition
(each line paired with every order row of its id), computed here by brute force
over rows the test builds, including NULL quantities and totals.
"""

from collections import defaultdict
from decimal import Decimal as D

from shoplake.operators import operations


def test_product_metrics_equal_brute_force_with_hot_keys(spark):
    statuses = ["completed", "returned", "shipped", "cancelled", None]
    orders = [(f"O{i}", statuses[i % 5]) for i in range(30)]
    orders += [("O0", "returned")] * 6 + [("O0", None)] * 3
    lines = []
    for i in range(90):
        product = "HOT" if i % 3 == 0 else f"P{i % 7}"
        qty = None if i % 11 == 0 else i % 4
        total = None if i % 13 == 0 else D(i) + D("0.25")
        lines.append((f"L{i}", f"O{i % 31}", product, qty, total))
    o = spark.createDataFrame(orders, "order_id string, order_status string")
    items = spark.createDataFrame(
        lines, "order_item_id string, order_id string, product_id string, quantity bigint, line_total decimal(38,2)")
    got = {r.product_id: tuple(r)[1:] for r in operations.product_sales_metrics(items, o).collect()}

    acc = defaultdict(lambda: {"n": 0, "q": [], "t": [], "r": [], "f": []})
    for _, oid, pid, q, t in lines:
        for ooid, status in orders:
            if ooid != oid:
                continue
            a = acc[pid]
            a["n"] += 1
            a["q"].append(q)
            a["t"].append(t)
            a["r"].append(q if status == "returned" else 0)
            a["f"].append(t if status in ("completed", "shipped") else 0)

    def total(values):
        present = [v for v in values if v is not None]
        return sum(present) if present else None

    expected = {p: (a["n"], total(a["q"]), total(a["t"]), total(a["r"]), total(a["f"])) for p, a in acc.items()}
    assert got == expected
    assert got["HOT"][0] > 30
