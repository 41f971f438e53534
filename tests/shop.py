"""A small hand-built shop (made up for tests) and helpers to store it as Parquet extracts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from shoplake.sources.declarations import RAW_SCHEMAS


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


T0 = ts("2024-01-01 00:00:00")

ROWS = {
    "raw_products": [
        ("P1", "Lamp", "Home", D("100.00"), D("50.00"), T0),
        ("P2", "Mug", "Home", D("50.00"), D("35.00"), T0),
        ("P3", "Desk", "Home", D("200.01"), D("100.01"), T0),
        ("P4", "Gift", "Home", D("0.00"), D("1.00"), T0),
        ("P5", "Pen", "Office", D("10.00"), D("8.00"), T0),
    ],
    "raw_customers": [
        ("U1", "Ann", "Lee", "a@example.com", "US", ts("2024-01-05 00:00:00")),
        ("U2", "Bo", "Kim", "b@example.com", " us ", ts("2024-01-31 23:59:59")),
        ("U3", "Cy", "Ng", "c@example.com", "DE", ts("2024-02-01 00:00:00")),
        ("U4", "Di", "Ito", "d@example.com", "FR", ts("2024-02-10 00:00:00")),
    ],
    "raw_orders": [
        ("O1", "U1", " Completed ", ts("2024-03-01 10:00:00"), T0),
        ("O2", "U2", "shipped", ts("2024-03-01 23:59:59"), T0),
        ("O3", "U3", "cancelled", ts("2024-03-02 00:00:00"), T0),
        ("O4", "U3", "returned", ts("2024-03-02 12:00:00"), T0),
        ("O5", "U2", "completed", ts("2024-03-01 08:00:00"), T0),
    ],
    "raw_order_items": [
        ("I1", "O1", "P1", 3, D("100.00")),
        ("I2", "O1", "P2", 4, D("50.00")),
        ("I3", "O2", "P1", 2, D("100.00")),
        ("I4", "O3", "P5", 2, D("10.00")),
        ("I5", "O4", "P5", 1, D("10.00")),
        ("I6", "O9", "P2", 1, D("50.00")),
    ],
    "raw_payments": [
        ("Y1", "O1", "paypal", D("300.00"), "success", T0, T0),
        ("Y2", "O1", "paypal", D("200.00"), "SUCCESS", T0, T0),
        ("Y3", "O2", "paypal", D("200.00"), "success", T0, T0),
        ("Y4", "O2", "paypal", D("50.00"), "refunded", T0, T0),
        ("Y5", "O4", "paypal", D("10.00"), "refunded", T0, T0),
        ("Y6", "O5", "paypal", D("99.00"), "failed", T0, T0),
    ],
}


def shop_frames(spark, rows=None):
    rows = rows or ROWS
    return {name: spark.createDataFrame(r, RAW_SCHEMAS[name]) for name, r in rows.items()}


def write_shop(spark, rows=None) -> str:
    """Write the shop as ``<dir>/<table>.parquet`` extracts in a fresh folder; returns the folder."""
    folder = tempfile.mkdtemp(prefix="shop-")
    for name, df in shop_frames(spark, rows).items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
