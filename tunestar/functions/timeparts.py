"""Calendar functions over epoch-second event times.

Event times are whole epoch seconds in UTC.  They are turned into
``TIMESTAMP_NTZ`` values (a wall clock with no time zone), so results never
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written as text: a Python datetime literal would pass through the session time zone.
_EPOCH = "1970-01-01 00:00:00"


def _epoch() -> Column:
    return F.lit(_EPOCH).cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(c: Column | str, unit: str = "s") -> Column:
    """1970-01-01 00:00:00 plus ``c`` seconds (or milliseconds) as TIMESTAMP_NTZ."""
    c = _col(c)
    if unit == "s":
        return F.timestamp_add("SECOND", c.cast("long"), _epoch())
    if unit == "ms":
        return F.timestamp_add("MILLISECOND", c.cast("long"), _epoch())
    raise ValueError(f"unit must be 's' or 'ms', not {unit!r}")


def epoch_to_date(c: Column | str, unit: str = "s") -> Column:
    """The UTC calendar date of an epoch value."""
    per_day = 86400 if unit == "s" else 86400000
    return F.date_from_unix_date(F.floor(_col(c).cast("long") / F.lit(per_day)).cast("int"))


def epoch_hour_start(c: Column | str) -> Column:
    """The epoch-second value truncated to its UTC hour, as TIMESTAMP_NTZ."""
    c = _col(c).cast("long")
    return epoch_to_timestamp(c - F.pmod(c, F.lit(3600)))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or NTZ timestamp."""
    return F.trunc(_col(d).cast("date"), "month")


def part_hour(c: Column | str) -> Column:
    return F.hour(_col(c)).cast("smallint")


def part_day(c: Column | str) -> Column:
    return F.dayofmonth(_col(c)).cast("smallint")


def part_week(c: Column | str) -> Column:
    """ISO-8601 week number, 1-53."""
    return F.weekofyear(_col(c)).cast("smallint")


def part_month(c: Column | str) -> Column:
    return F.month(_col(c)).cast("smallint")


def part_year(c: Column | str) -> Column:
    """Calendar year (not the ISO week-numbering year)."""
    return F.year(_col(c)).cast("int")


def part_weekday(c: Column | str) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return (F.dayofweek(_col(c)) - 1).cast("smallint")


def week_monday(d: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(d).cast("date")
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))
