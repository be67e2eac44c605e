"""Date parameters given as text plus a database-style pattern.

Jobs write patterns the way the target database does (``DD-MM-YYYY``).  They
are translated to Spark datetime patterns token by token; only ``YYYY``,
``MM``, ``MON`` and ``DD`` are accepted, separated by non-letters, and any
other token is an error rather than a silent misparse (Spark would read
``YY`` ``95`` as 2095).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Database pattern tokens and the Spark pattern letters they become.
PATTERN_TOKENS = {"YYYY": "yyyy", "MON": "MMM", "MM": "MM", "DD": "dd"}

_TOKEN = re.compile(r"YYYY|MON|MM|DD|[^A-Za-z']+")


def spark_date_pattern(pattern: str) -> str:
    """Translate a database date pattern to a Spark one, rejecting unknown tokens."""
    if not pattern:
        raise ValueError("empty date pattern")
    out, pos = [], 0
    while pos < len(pattern):
        m = _TOKEN.match(pattern, pos)
        if m is None:
            raise ValueError(f"unsupported token in date pattern {pattern!r} at {pos}")
        tok = m.group(0)
        out.append(PATTERN_TOKENS.get(tok, tok))
        pos = m.end()
    return "".join(out)


def date_literal(value: str, pattern: str) -> Column:
    """A DATE literal parsed from ``value`` with a database-style ``pattern``."""
    return F.to_date(F.lit(value), spark_date_pattern(pattern))


# Database pattern tokens and the Python strptime directives they become.
STRPTIME_TOKENS = {"YYYY": "%Y", "MON": "%b", "MM": "%m", "DD": "%d"}


def parse_date_text(value: str, pattern: str):
    """Parse a date value on the driver, for binding it as a statement parameter."""
    import datetime as dt

    spark_date_pattern(pattern)
    out, pos = [], 0
    while pos < len(pattern):
        m = _TOKEN.match(pattern, pos)
        tok = m.group(0)
        out.append(STRPTIME_TOKENS.get(tok, tok.replace("%", "%%")))
        pos = m.end()
    return dt.datetime.strptime(value, "".join(out)).date()
