import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise import functions as fn


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col.alias("r")).first().r


def test_parse_number_reads_thousands_separators_and_misreads_decimal_comma(spark):
    assert one(spark, fn.parse_number("v"), "1,234.50") == Decimal("1234.5")
    assert one(spark, fn.parse_number("v"), "1.234,5") == Decimal("1.2345")
    for bad in ("abc", "NA", "-", "s/d", "", None):
        assert one(spark, fn.parse_number("v"), bad) is None
    assert one(spark, fn.parse_number("v"), "-1,234") == Decimal("-1234")


def test_parse_dmy_date(spark):
    assert one(spark, fn.parse_dmy_date("v"), "3-1-2021") == dt.date(2021, 1, 3)
    assert one(spark, fn.parse_dmy_date("v"), "03-01-2021") == dt.date(2021, 1, 3)
    for bad in ("31-02-2021", "15/03/2024", "2024-03-15", None):
        assert one(spark, fn.parse_dmy_date("v"), bad) is None


def test_normalize_barcode(spark):
    cases = {"0075": "75", "75.0": "75", "75": "75", "000": "0", "No Definido": None,
             " 75": None, "7.5": None, None: None}
    for raw, want in cases.items():
        assert one(spark, fn.normalize_barcode("v"), raw) == want


def test_positive_int(spark):
    assert one(spark, fn.positive_int("v"), "17") == 17
    for bad in ("No Definido", "0", None, "-3", "1.5"):
        assert one(spark, fn.positive_int("v"), bad) is None


def test_trailing_weeks_roll_over_the_year(spark):
    w3, w2 = fn.trailing_weeks("v", (3, 2))
    df = spark.createDataFrame([(dt.date(2021, 1, 11),)], "v date")
    assert df.select(w3, w2).first() == ("2020-W52", "2020-W53")


def test_business_week_is_next_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),)], "v date")
    assert df.select(fn.business_year("v"), fn.business_week("v")).first() == (2021, 1)


def test_week_label_bounds(spark):
    df = spark.createDataFrame([("Semana 03 18-01-2021 al 24-01-2021",)], "v string")
    assert df.select(fn.label_week_start("v"), fn.label_week_end("v")).first() == (
        dt.date(2021, 1, 18), dt.date(2021, 1, 24))


def test_period_last_day(spark):
    df = spark.createDataFrame([("2024-W01", "2024-03-05"), ("2020-W53", "2021-01-03")], "w string, d string")
    got = df.select(fn.period_last_day("sales", "w"), fn.period_last_day("stock", "d")).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 1, 7), dt.date(2024, 3, 5)),
                                       (dt.date(2021, 1, 3), dt.date(2021, 1, 3))]


def test_composite_key_separates_parts_and_propagates_null(spark):
    df = spark.createDataFrame([(1, 23, 4), (12, 3, 4), (1, None, 4)], "a int, b int, c int")
    keys = [r.k for r in df.select(fn.composite_key("a", "b", "c").alias("k")).collect()]
    assert keys[0] != keys[1] and keys[2] is None


def test_time_id_round_trip(spark):
    df = spark.createDataFrame([(20240107,)], "t long")
    assert df.select(fn.date_to_time_id(fn.time_id_to_date("t"))).first()[0] == 20240107
    assert df.select(F.lit(1)).count() == 1


def test_week_bounds_pair(spark):
    start, end = fn.week_bounds("v")
    df = spark.createDataFrame([("Semana 01 1-1-2024 al 7-1-2024",)], "v string")
    assert df.select(start, end).first() == (dt.date(2024, 1, 1), dt.date(2024, 1, 7))
