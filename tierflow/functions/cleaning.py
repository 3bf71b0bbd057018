"""Lenient conversions from landed text to typed columns.

Every converter returns NULL for a value it cannot convert, instead of failing
the job: raw feeds are dirty and the silver tier keeps the row with a NULL.
All converters are built-in Spark expressions, so they stay inside whole-stage
code generation and work the same under ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A plain decimal number: optional sign, digits with an optional fraction.
# No exponent, no thousands separators, no currency signs.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Day, English month abbreviation and two-digit year, as in 07-Mar-21.
DAY_MON_YY = "dd-MMM-yy"
# Day, month and four-digit year, as in 07-03-2021.
DAY_MONTH_YYYY = "dd-MM-yyyy"
# Day, month and two-digit year, as in 07-03-21.
DAY_MONTH_YY = "dd-MM-yy"
ISO_DATE = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed at both ends of a value: blank, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_blanks(c: Column | str) -> Column:
    """Remove white space at both ends of a text value."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITE_SPACE))


def to_int(c: Column | str) -> Column:
    """Text or number to int, truncating decimals toward zero.

    ' 42 ' gives 42, '2.7' gives 2, '-3.5' gives -3. Text that is not a plain
    decimal number ('n/a', '1e12', '$4') or a value outside int gives NULL.
    One pattern match validates the text; the whole part is then the text
    before the decimal point.
    """
    s = strip_blanks(c)
    whole = F.substring_index(s, ".", 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(s.rlike(PLAIN_DECIMAL), whole.try_cast("int"))


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Plain decimal text to decimal(precision, scale), rounding half up.

    Text that is not a plain decimal number, or a value with more than
    precision - scale integer digits, gives NULL.
    """
    s = strip_blanks(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(DecimalType(precision, scale)))


def to_double(c: Column | str) -> Column:
    """Plain decimal text to double; anything else gives NULL."""
    s = strip_blanks(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def parse_date(c: Column | str, pattern: str) -> Column:
    """Text in a date pattern to date; other text or an impossible date gives NULL.

    Month names match in any case; a two-digit year means 2000 + yy.
    """
    return F.try_to_date(_col(c).cast("string"), pattern)


def iso_date(c: Column | str) -> Column:
    """ISO yyyy-MM-dd text (blanks trimmed) to date; anything else gives NULL."""
    return F.try_to_date(strip_blanks(c), ISO_DATE)


def fails_to_convert(raw: Column | str, converted: Column) -> Column:
    """True when a non-NULL raw value converts to NULL."""
    return _col(raw).isNotNull() & converted.isNull()
