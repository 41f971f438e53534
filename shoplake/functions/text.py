"""Text cleaning.

Spark's default ``trim`` strips only the ASCII space, while shop extracts
carry tabs, newlines, no-break and em spaces.  These helpers strip every
character with the Unicode ``White_Space`` property by passing that set to
``trim``, which needs no regular expression and stays inside whole-stage
codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property: controls 9-13, space, NEL,
# no-break space, ogham space mark, U+2000-U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CODE_POINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
WHITE_SPACE = "".join(chr(c) for c in WHITE_SPACE_CODE_POINTS)
# The same set as a Spark SQL string literal of unicode escapes.
WHITE_SPACE_SQL = "'" + "".join(f"\\u{c:04X}" for c in WHITE_SPACE_CODE_POINTS) + "'"


def trim_sql(column: str) -> str:
    """Spark SQL expression stripping outer Unicode white space from ``column``."""
    return f"trim(BOTH {WHITE_SPACE_SQL} FROM {column})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Remove outer Unicode white space; inner characters and case are kept, NULL stays NULL."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def clean_lower(c: Column | str) -> Column:
    """Trim, then lower-case with full Unicode case mapping (statuses, methods, emails)."""
    return F.lower(trim_text(c))


def clean_upper(c: Column | str) -> Column:
    """Trim, then upper-case with full Unicode case mapping (country codes)."""
    return F.upper(trim_text(c))
