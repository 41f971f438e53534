"""Bounded samples to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fixed third, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def sample_per_class(rows: DataFrame, label: str, most: int, doc_id: str = "doc_id") -> tuple[DataFrame, dict]:
    """About ``most`` rows of each class at most, and the share taken of each class.

    Rows are picked by a hash of their id, so reruns take the same ones.  There
    must be few classes: their counts go through the driver.
    """
    counts = {value: n for value, n in rows.groupBy(label).count().collect() if value is not None}
    shares = {value: min(1.0, most / n) for value, n in counts.items()}
    if not shares:
        return rows.limit(0), {}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col(label)]
    draw = F.pmod(F.xxhash64(F.lit("sample"), doc_id), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(draw < share), shares
