"""Numeric conversions used by the warehouse's declared types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The warehouse declares DECIMAL without precision; it is stored as a
# whole-number decimal(18,0), rounded half away from zero.
WHOLE = "decimal(18,0)"


def whole_number(c: Column | str, scale: int = 0) -> Column:
    """Round half away from zero to ``scale`` decimals, as decimal(18,scale).

    The default scale 0 is the warehouse's declared type; ``scale=5`` keeps
    lengths, durations and coordinates as exact as the sources give them.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, scale).try_cast(f"decimal(18,{scale})")
