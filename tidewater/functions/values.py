"""Value helpers: rounding and lenient reading of feed values sent as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON number, also when the feed sends it quoted ("12.5").
NUMBER_PATTERN = r"^\s*-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def round2(c: Column) -> Column:
    """Round half away from zero to two decimals (null stays null)."""
    return F.round(c, 2)


def lenient_double(c: Column) -> Column:
    """Text of a JSON number or of a quoted number to double; other text to null."""
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def lenient_boolean(c: Column) -> Column:
    """``true``/``false`` in any case, quoted or not, to boolean; others to null."""
    lowered = F.lower(c)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))
