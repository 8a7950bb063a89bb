"""Cleaning rules on small rows built here, including odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from palletwise.functions.cleaning import (
    canonical_key,
    clean_money,
    clean_quantity,
    date_style,
    parse_date,
    reject_reason,
)


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_date_styles_and_parsing(spark):
    values = ["2024-06-07", "01/05/2024", "March 05, 2024", "March 5, 2024", "31/02/2024", "1/5/2024",
              "Mar 5, 2024", None, " March 5, 2024", "2024-02-30", "n/a", ""]
    styles = one_col(spark, values, date_style)
    assert styles == ["iso", "slash", "long", "long", "slash", "long", "long", "long", "long", "iso", "long", "long"]
    dates = one_col(spark, values, parse_date)
    assert dates[:4] == [dt.date(2024, 6, 7), dt.date(2024, 5, 1), dt.date(2024, 3, 5), dt.date(2024, 3, 5)]
    assert dates[4:] == [None] * 8


def test_canonical_key_ignores_case_punctuation_and_order(spark):
    keys = one_col(spark, ["Grapes - Red", "red grapes ", "RED GRAPES", "Crème\tPear", "a a b", None, "---"], canonical_key)
    assert keys[:3] == ["grapes red"] * 3
    assert keys[3] == "cr me pear"  # non-ASCII letters separate words
    assert keys[4] == "a a b"  # repeated words are kept
    assert keys[5] is None
    assert keys[6] == ""


def test_money_is_lossy_on_purpose(spark):
    values = ["RM 1,250.00", "45.50", "50", "", "(45.50)", "RM. 50", "1.2.3", "RM", "12,50", None, "0050.125", "-"]
    got = one_col(spark, values, clean_money)
    want = ["1250.00", "45.50", "50.00", None, "45.50", "0.50", None, None, "1250.00", None, "50.13", None]
    assert got == [None if w is None else Decimal(w) for w in want]


def test_quantity_truncates_toward_zero(spark):
    values = ["12.0", "12.7", "-3", "ten", "0", "NaN", "", None, " 12 ", "1e2", "12 ctn", "-3.9", "Infinity"]
    assert one_col(spark, values, clean_quantity) == [12, 12, -3, None, 0, None, None, None, 12, 100, None, -3, None]


def test_reject_reason_order_and_leading_pipe(spark):
    rows = [(1, 1, dt.date(2024, 1, 1)), (1, 1, None), (None, None, None), (None, 1, dt.date(2024, 1, 1)), (1, None, dt.date(2024, 1, 1))]
    df = spark.createDataFrame(rows, "q int, p long, d date")
    got = [r[0] for r in df.select(reject_reason(F.col("q"), F.col("p"), F.col("d"))).collect()]
    assert got == ["", "|bad_date", "null_qty|unmatched_product|bad_date", "null_qty", "|unmatched_product"]


def test_long_dates_have_a_short_day_and_a_plain_year(spark):
    # Deliberately malformed dates beside two good ones.
    texts = ["March 005, 2024", "March 5, +12024", "March 5, 2024", "March 05, 2024"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    assert [str(r[0]) for r in df.select(parse_date("d")).collect()] == ["None", "None", "2024-03-05", "2024-03-05"]
