"""Lenient wall-clock parsing.

Suppliers write times in their own pattern, often followed by extra text such as
fractional seconds. Like a lenient date parser we read the leading text that fits the
pattern and ignore the rest; a value whose start does not fit is null. Results are
``timestamp_ntz`` (wall clock, no zone).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event-time pattern of each supplier format: (regex for the leading text, Spark pattern).
EVENT_TIME_PATTERNS = {
    "EMIS": (r"^\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"),
    "EMISCUSTOM": (r"^\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"),
    "TPP": (r"^\d{2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2}", "dd MMM yyyy HH:mm:ss"),
    "VISION": (r"^\d{8}", "yyyyMMdd"),
    "ADASTRA": (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "yyyy-MM-dd HH:mm:ss"),
    "BHRUT": (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}", "dd/MM/yyyy HH:mm:ss"),
    "BARTS": (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}", "dd/MM/yyyy HH:mm:ss"),
    "HOMERTON": (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", "yyyy-MM-dd'T'HH:mm:ss"),
}


def parse_strict(text: Column, pattern: str) -> Column:
    """Parse the whole text with a Spark datetime pattern; null when it does not fit."""
    return F.try_to_timestamp(text, F.lit(pattern)).cast("timestamp_ntz")


def parse_prefix(text: Column, prefix_regex: str, pattern: str) -> Column:
    """Parse the leading part of ``text`` that matches ``prefix_regex`` with ``pattern``."""
    head = F.regexp_extract(text, "^(" + prefix_regex.lstrip("^") + ")", 1)
    return parse_strict(F.nullif(head, F.lit("")), pattern)


def parse_event_time(text: Column, fmt: Column) -> Column:
    """Event time of a payload cell in its supplier format's pattern (null if unparsable)."""
    expr = None
    for name, (regex, pattern) in EVENT_TIME_PATTERNS.items():
        expr = (F.when(fmt == name, parse_prefix(text, regex, pattern)) if expr is None
                else expr.when(fmt == name, parse_prefix(text, regex, pattern)))
    return expr


def midnight(ts: Column) -> Column:
    """Start of the day of a wall-clock time."""
    return F.to_date(ts).cast("timestamp_ntz")


def identifier_text(ts: Column) -> Column:
    """Batch identifier text of a batch time, ``yyyy-MM-dd'T'HH.mm.ss``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH.mm.ss")
