"""Column expressions: keys, prices, labels and time arithmetic, including odd inputs."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from staymart.functions.columns import (
    clean_label, is_blank_text, null_safe_greatest, parse_price, surrogate_key, whole_seconds_between,
)
from staymart.functions.stats import round_half_even, two_proportion_z


def test_review_key_examples(spark):
    # made-up reviews for the test
    df = spark.createDataFrame(
        [(10, dt.datetime(2025, 1, 14, 23, 59, 59), "Kim", "fine"), (10, dt.datetime(2025, 1, 15), None, "")],
        "listing_id bigint, review_date timestamp_ntz, reviewer_name string, review_text string")
    keys = [r[0] for r in df.select(surrogate_key(df, "listing_id", "review_date", "reviewer_name",
                                                  "review_text")).collect()]
    assert keys == ["c8233268a646adf405d75f9f5de57583", "ffc489c22655ea665de240bc17be2e56"]


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_keys_and_lags_ignore_session_zone(new_york):
    spark = new_york
    # 02:30 on this day does not exist in New York (daylight-saving gap)
    df = spark.createDataFrame([("2021-03-14 02:30:00", "2021-03-14 03:30:00"),
                                ("2021-03-14 01:59:59.5", "2021-11-07 01:30:00.123456")], "a string, b string") \
        .select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    rows = df.select(surrogate_key(df, "a").alias("k"), whole_seconds_between(F.col("a"), F.col("b")).alias("s"),
                     whole_seconds_between(F.col("b"), F.col("a")).alias("back")).collect()
    import hashlib
    assert rows[0].k == hashlib.md5(b"2021-03-14 02:30:00.000000").hexdigest()
    assert rows[1].k == hashlib.md5(b"2021-03-14 01:59:59.500000").hexdigest()
    assert rows[0].s == 3600 and rows[0].back == -3600
    expected = (dt.datetime(2021, 11, 7, 1, 30, 0, 123456) - dt.datetime(2021, 3, 14, 1, 59, 59, 500000))
    assert rows[1].s == int(expected.total_seconds()) and rows[1].back == -int(expected.total_seconds())


def test_price_parsing(spark):
    # made-up price texts, several deliberately malformed
    texts = ["$90.00", "$5", "$10.005", None, "$1,200.00", "$1.2.3", "$123456789", " $85.00 ", "N/A", "",
             "$1250.00", "90", "$-5.00", "$.5", "\t$5"]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(parse_price(F.col("p"))).collect()]
    d = decimal.Decimal
    assert got == [d("90.00"), d("5.00"), d("10.01"), None, None, None, None, d("85.00"), None, None,
                   d("1250.00"), d("90.00"), d("-5.00"), d("0.50"), None]


def test_labels_blank_text_and_greatest(spark):
    # made-up labels and texts with stray blanks, tabs and a full-width space
    df = spark.createDataFrame([(" Positive ", "  ", None, 1), ("positive\t", "　 ", 2, None),
                                (None, "a", 3, 4)], "s string, t string, a int, b int")
    rows = df.select(clean_label(F.col("s")), is_blank_text(F.col("t")),
                     null_safe_greatest(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in rows] == [("positive", True, None), ("positive\t", True, None), (None, False, 4)]


def test_round_half_even_and_z(spark):
    df = spark.createDataFrame([(1 / 32, 60, 100, 50, 100), (0.125, 50, 100, 60, 100), (0.5, 10, 10, 5, 5)],
                               "x double, x1 long, n1 long, x2 long, n2 long")
    rows = df.select(round_half_even(F.col("x") * 100, 2),
                     two_proportion_z(*[F.col(c) for c in ["x1", "n1", "x2", "n2"]])).collect()
    assert rows[0][0] == 3.12 and rows[1][0] == 12.5
    assert round(rows[0][1], 6) == 1.421338 and round(rows[1][1], 6) == -1.421338
    assert rows[2][1] is None


def test_skew_safe_join_equals_plain_join(spark):
    from staymart.operators.joins import skew_safe_join
    # one key holds over a third of the rows; keys 5 and 6 have two parent rows, 7 none
    big = spark.createDataFrame([(1, i) for i in range(4000)] + [(k, i) for k in range(2, 9) for i in range(300)]
                                + [(None, 1)], "k bigint, v bigint")
    small = spark.createDataFrame([(k, f"p{k}") for k in range(1, 7)] + [(5, "p5b"), (6, "p6b"), (None, "pn")],
                                  "k bigint, name string")
    for how in ["inner", "left"]:
        def key(r):
            return tuple((v is None, v if v is not None else 0) for v in r)
        plain = sorted((tuple(r) for r in big.join(small, "k", how).collect()), key=key)
        salted = sorted((tuple(r) for r in skew_safe_join(big, small, "k", how).collect()), key=key)
        assert salted == plain
