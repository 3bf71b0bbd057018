"""Masking functions for governed reads.

`mask_suffix` keeps the last two characters of a value and stars the rest;
`mask_characters` replaces letters and digits by their class. Both are pure
built-in expressions. `register_mask_suffix` stores the same rule as a SQL
function in the catalog so stored views can call it.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# SQL body of the stored masking function: all but the last two characters
# become '*'; values of fewer than three characters pass through.
MASK_SUFFIX_SQL_BODY = (
    "CASE WHEN length(x) >= 3 "
    "THEN concat(repeat('*', length(x) - 2), right(x, 2)) ELSE x END"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_suffix(c: Column | str) -> Column:
    """Star all but the last two characters; shorter values and NULL pass through."""
    x = _col(c)
    n = F.length(x)
    return F.when(n >= 3, F.concat(F.repeat(F.lit("*"), n - 2), F.right(x, F.lit(2)))).otherwise(x)


def mask_characters(c: Column | str) -> Column:
    """Upper-case letters to 'X', lower-case to 'x', digits to 'n'; others kept.

    Letters outside ASCII count too ('é' gives 'x'); the length is kept.
    """
    return F.mask(_col(c), F.lit("X"), F.lit("x"), F.lit("n"))


def register_mask_suffix(spark: SparkSession, name: str) -> str:
    """Create (or replace) a stored SQL function `name(x STRING) RETURNS STRING`."""
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {name}(x STRING) RETURNS STRING "
        f"RETURN {MASK_SUFFIX_SQL_BODY}"
    )
    return name
