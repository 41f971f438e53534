"""Declared raw sources, their schemas and rules, and the layered table store."""

from shoplake.sources.declarations import (
    FRESHNESS_RULES,
    MODEL_CHECKS,
    RAW_KEYS,
    RAW_SCHEMAS,
    RAW_TABLES,
    REQUIRED_COLUMNS,
    CheckSpec,
    FreshnessRule,
)
from shoplake.sources.tables import read_raw_tables, read_source

__all__ = [
    "FRESHNESS_RULES",
    "MODEL_CHECKS",
    "RAW_KEYS",
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "REQUIRED_COLUMNS",
    "CheckSpec",
    "FreshnessRule",
    "read_raw_tables",
    "read_source",
]
