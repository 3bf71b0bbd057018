"""Words of a text as column expressions, shared by the operators that count them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of characters other than the blank and the control characters
# tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BREAK_PATTERN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, unchanged and in order; none for a NULL text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _BREAK_PATTERN), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
