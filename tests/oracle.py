"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from shoplake.streaming.streaming_sql import STREAM_MODELS
from tests.plain_models import plain_models

BUILT_PLAINLY = ("fct_orders", "dim_customers", "fct_product_performance")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", str(Decimal(repr(round(v, 6))).normalize()) if v != 0 else "0")
    if isinstance(v, int):
        return ("n", str(Decimal(v).normalize()) if v != 0 else "0")
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)
