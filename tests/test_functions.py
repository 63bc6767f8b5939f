"""Column functions: month labels, hand-typed amounts and display formatting."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions.amounts import coerce_amount
from ledgerloom.functions.formatting import money, percent, sign_class, signed_percent
from ledgerloom.functions.months import label_long, label_slash, parse_month_label


def _one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_month_labels(spark):
    got = _one_col(spark, ["Jan/68", "Jan/69", "Jan/95", "jan/24", "DEC/99", "Jan/00", "Sept-24", "Total",
                           "Jan/24 ", "Feb/1", None], "string", parse_month_label)
    assert got == [dt.date(2068, 1, 1), dt.date(1969, 1, 1), dt.date(1995, 1, 1), dt.date(2024, 1, 1),
                   dt.date(1999, 12, 1), dt.date(2000, 1, 1), None, None, None, None, None]


def test_amount_coercion(spark):
    got = _one_col(spark, ["12", "1e3", "(5)", "$5", "-", "", None, "1,200", "0.00005", "0.00015", "-7.5",
                           "123456789012345"], "string", coerce_amount)
    assert got == [Decimal("12"), Decimal("1000"), 0, 0, 0, 0, 0, 0, Decimal("0"), Decimal("0.0002"),
                   Decimal("-7.5"), 0]


def test_money_and_percent(spark):
    assert _one_col(spark, [2.5, 1234.5, -15.0, 1234567.0, None], "double", money) == [
        "$2k", "$1,234k", "$-15k", "$1,234,567k", None]
    assert _one_col(spark, [0.0625, 0.0, -0.0001, 12.3456, None], "double", signed_percent) == [
        "+6.2%", "+0.0%", "-0.0%", "+1234.6%", None]
    assert _one_col(spark, [0.123, -0.04, None], "double", percent) == ["12.3%", "-4.0%", None]
    assert _one_col(spark, [0.0, -1e-9, None], "double", sign_class) == ["pos", "neg", "neg"]


def test_period_labels(spark):
    got = [tuple(r) for r in spark.createDataFrame([(dt.date(2024, 9, 1),), (dt.date(1999, 12, 1),)], "d date")
           .select(label_slash(F.col("d")), label_long(F.col("d"))).collect()]
    assert got == [("Sep/24", "September 2024"), ("Dec/99", "December 1999")]
