"""Calendar helpers on UTC wall-clock timestamps.

Timestamps are ``timestamp_ntz`` holding UTC, so dates, month labels and
differences do not move with the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(c: Column | str) -> Column:
    """``yyyy-MM`` label of a UTC timestamp or date."""
    return F.date_format(_col(c), "yyyy-MM")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, fractions kept, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)).cast("double") / 1e6


def utc_literal(moment: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal for a UTC wall-clock time."""
    text = moment.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(moment, dt.datetime) else moment
    return F.to_timestamp_ntz(F.lit(text))
