import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierflow.functions.cleaning import DAY_MON_YY, DAY_MONTH_YY, iso_date, parse_date, to_decimal, to_int
from tierflow.functions.masking import mask_characters, mask_suffix, register_mask_suffix


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_to_int_truncates_and_nulls_junk(spark):
    values = ["7", "2.7", "x", "3000000000", " 42 ", "-3.5", "1e12", "", None, "010835", "+5", ".9", "#REF!", "N/A"]
    assert one_col(spark, values, to_int) == [7, 2, None, None, 42, -3, None, None, None, 10835, 5, 0, None, None]


def test_to_decimal_rounds_half_up_and_rejects_overflow(spark):
    values = ["1.005", "1000000000", "1539.705", "$400", "1,250.00", "n/a", " 12.5 ", "-1.005", "99999999.99"]
    got = one_col(spark, values, lambda c: to_decimal(c, 10, 2))
    assert got == [Decimal("1.01"), None, Decimal("1539.71"), None, None, None, Decimal("12.50"), Decimal("-1.01"), Decimal("99999999.99")]


def test_iso_date_is_strict(spark):
    values = ["2019-09-20", "20-Sep-19", " 2019-09-20 ", "2023-02-30", "2019-9-20", "soon", None]
    assert one_col(spark, values, iso_date) == [dt.date(2019, 9, 20), None, dt.date(2019, 9, 20), None, None, None, None]


def test_day_month_name_year_dates(spark):
    values = ["21-SEP-22", "01-Jan-95", "31-Feb-22", "1-Sep-22", "07-mar-21", " 07-Mar-21", "07-Mar-2021"]
    got = one_col(spark, values, lambda c: parse_date(c, DAY_MON_YY))
    assert got == [dt.date(2022, 9, 21), dt.date(2095, 1, 1), None, None, dt.date(2021, 3, 7), None, None]


def test_day_month_year_reads_the_month_not_minutes(spark):
    assert one_col(spark, ["15-08-23", "32-01-23"], lambda c: parse_date(c, DAY_MONTH_YY)) == [dt.date(2023, 8, 15), None]


def test_mask_characters_keeps_length(spark):
    got = one_col(spark, ["AbC 12-é", None, ""], mask_characters)
    assert got == ["XxX nn-x", None, ""]


def test_mask_suffix_column_and_stored_function_agree(spark):
    values = ["sensitive data", "ab", "a", "", None, "éàü"]
    expected = ["************ta", "ab", "a", "", None, "*àü"]
    assert one_col(spark, values, mask_suffix) == expected
    name = register_mask_suffix(spark, "default.test_mask_suffix")
    assert one_col(spark, values, lambda c: F.expr(f"{name}(x)")) == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=20))
def test_masks_keep_the_length(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select("x", mask_characters(F.col("x")).alias("m"), mask_suffix(F.col("x")).alias("s"),
                     F.length("x").alias("n"), F.length(mask_characters(F.col("x"))).alias("nm"),
                     F.length(mask_suffix(F.col("x"))).alias("ns")).collect()
    for r in rows:
        assert (r.m is None) == (r.x is None) and (r.s is None) == (r.x is None)
        if r.x is not None:
            assert r.n == r.nm == r.ns
            assert r.s[-2:] == r.x[-2:] if r.n >= 3 else r.s == r.x
