"""Typed parsing of feed text.

The feeds write every value as text: ids sometimes as float text
(``"1002180.0"``), counts as ``"90.0"``, decimals as ``"0.4171"``. These
helpers turn such text into numbers with one rule everywhere: text that,
trimmed of white space, reads as a decimal number becomes a number; integers
drop any fraction toward zero; anything else (``"NaN"``, junk, empty) is NULL.

Every helper uses ``try_cast`` so the result never depends on the session's
ANSI setting: bad text becomes NULL instead of failing the job.

The expressions are kept short. A table has a dozen of them and Spark puts them
all into one Java method, twice where rows are filtered by them; a method of over
8000 bytes is never compiled by the JVM, and interpreting it takes several times as long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_WHOLE = r"^[+-]?[0-9]+(\.[0-9]*)?$"  # nearly all ids and counts of the feeds
_FRACTION = r"^[+-]?\.[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def to_long(c: Column | str) -> Column:
    """Decimal text to a 64-bit integer, fraction dropped toward zero; NULL if it overflows.

    The fraction is cut off the text, so no rounding can carry into the whole part.
    """
    text, trimmed = _col(c), F.trim(_col(c))
    return (F.when(trimmed.rlike(_WHOLE), F.substring_index(text, ".", 1).try_cast("bigint"))
            .when(trimmed.rlike(_FRACTION), F.lit(0).cast("bigint"))
            .when(trimmed.rlike(_NUMBER + "$"), text.try_cast("double").try_cast("bigint")))


def to_int(c: Column | str) -> Column:
    """Decimal text to a 32-bit integer, fraction dropped; NULL if it overflows."""
    return to_long(c).try_cast("int")


def to_double(c: Column | str) -> Column:
    """Decimal text to a double. ``NaN`` and infinities become NULL.

    The cast alone would also take type suffixes (``1d``), hexadecimal numbers
    and control characters at the ends.
    """
    number = _col(c).try_cast("double")
    return F.when(F.trim(_col(c)).rlike(_NUMBER + r"\z") & (F.abs(number) != F.lit(float("inf"))), number)
