"""Text helpers: UTF-8 byte widths, region codes and device platforms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def byte_length(c: Column | str) -> Column:
    """Length of a string in UTF-8 bytes (declared widths count bytes)."""
    return F.octet_length(F.col(c) if isinstance(c, str) else c)


def region_of(location: Column | str) -> Column:
    """Text after the last comma, trimmed; null without a comma.

    'Oak Hill, NX-QO' gives 'NX-QO'.
    """
    loc = F.col(location) if isinstance(location, str) else location
    tail = F.substring_index(loc, ",", -1)
    return F.when(F.instr(loc, ",") > 0, trim_space(tail))


def trim_space(c: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")


# Device platforms, tested in this order as case-sensitive substrings of the
# user agent; the first hit wins.
PLATFORM_MARKERS = [
    ("iPhone", "iOS"),
    ("Android", "Android"),
    ("Windows", "Windows"),
    ("Macintosh", "Mac"),
    ("Linux", "Linux"),
]


def platform_of(user_agent: Column | str) -> Column:
    """Platform name from a user agent: first marker found, else 'Other'."""
    ua = F.col(user_agent) if isinstance(user_agent, str) else user_agent
    expr = F.when(ua.isNull(), F.lit("Unknown"))
    for marker, name in PLATFORM_MARKERS:
        expr = expr.when(F.instr(ua, marker) > 0, F.lit(name))
    return expr.otherwise(F.lit("Other"))
