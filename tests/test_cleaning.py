from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from cardflow.functions import cleaning as C


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_parse_amount_rules(spark):
    got = _one(spark, C.parse_amount, ["$134.09", "$-77.00", "$1.005", "$1,234.50", "", "N/A", "NaN", " $12.34 ",
                                       "12.34", "$12.345", "$12.340", None, "$-0.005", "1e3"])
    assert got == [Decimal("134.09"), Decimal("-77.00"), Decimal("1.01"), None, None, None, None, Decimal("12.34"),
                   Decimal("12.34"), Decimal("12.35"), Decimal("12.34"), None, Decimal("-0.01"), None]


def test_abs_amount(spark):
    assert _one(spark, C.abs_amount, ["$-77.00", "$5", "NaN", " "]) == [77.0, 5.0, None, None]


def test_date_text_and_flags(spark):
    df = spark.createDataFrame([("5", "1", "2024", "Yes"), (None, "1", "2024", "yes"), ("5", "01", "2024", None)],
                               "d string, m string, y string, f string")
    rows = df.select(C.format_txn_date("d", "m", "y").alias("t"), C.flag_fraud("f").alias("x")).collect()
    assert [(r.t, r.x) for r in rows] == [("5/1/2024", 1), (None, 0), ("5/01/2024", 0)]


def test_event_time(spark):
    rows = [("2024", "1", "5", "06:21"), ("2024", "2", "30", "10:00"), ("2024", "1", "5", "24:01"),
            ("2024", "1", "5", "6:21"), ("2024", "01", "05", "06:21:59"), ("2024", "1", "", "06:21"),
            ("2024", "1", "5", "06:60")]
    df = spark.createDataFrame(rows, "y string, m string, d string, t string")
    got = [r[0] for r in df.select(C.event_time("y", "m", "d", "t")).collect()]
    assert got == [datetime(2024, 1, 5, 6, 21), None, None, datetime(2024, 1, 5, 6, 21),
                   datetime(2024, 1, 5, 6, 21), None, None]


def test_feature_flags(spark):
    assert _one(spark, C.hour_of_day, ["06:21", "6:21", "23:00", "24:00", None]) == [6, None, 23, None, None]
    assert _one(spark, C.flag_error, ["", None, "Technical Glitch", "  "]) == [0, 0, 1, 0]
    assert _one(spark, C.flag_chip, ["Yes", "yes", "Swipe Transaction", None]) == [1, 0, 0, 0]
    assert _one(spark, C.state_or_unknown, ["CA", "", "  ", None]) == ["CA", "UNKNOWN", "UNKNOWN", "UNKNOWN"]


def test_parse_quote(spark):
    got = _one(spark, C.parse_quote, ["25,410.90", "-", "N/A", "24,372.16 ", "-0.5", None, "NaN"])
    assert got == [25410, None, None, 24372, 0, None, None]


def test_a_time_ends_with_its_digits(spark):
    from pyspark.sql import functions as F

    from cardflow.functions.cleaning import event_time

    times = spark.createDataFrame([("06:21",), ("06:21\n",)], "t string")
    found = [r[0] for r in times.select(event_time(F.lit("2024"), F.lit("1"), F.lit("2"), "t")).collect()]
    assert found[0] is not None and found[1] is None
