"""Golden cases for aggregates and checks on small made-up tables, covering
both the passing and the failing outcome of each check."""

import datetime as dt

from pyspark.sql import functions as F

from staymart.operators import aggregates as agg
from staymart.operators import checks as q
from staymart.operators.joins import flag_full_moon, listings_with_hosts
from staymart.plans.checks import RAW_PRICE_PATTERN
from staymart.plans.reviews import source_freshness


def test_price_summary_counts_null_prices(spark):
    # made-up listings: prices 1, 1, 2 and NULL in one room type
    df = spark.createDataFrame([("Private room", 1.0), ("Private room", 1.0), ("Private room", 2.0),
                                ("Private room", None), ("Hotel room", 5.0)], "room_type string, price double") \
        .withColumn("price", F.col("price").cast("decimal(10,2)"))
    rows = [tuple(r) for r in agg.price_summary(df).collect()]
    assert rows[0] == ("Hotel room", 5.0, 1)
    assert rows[1][0] == "Private room" and round(rows[1][1], 6) == 1.333333 and rows[1][2] == 4


def test_ztest_degenerate_groups(spark):
    # made-up mart rows: every review positive, then one group empty
    all_positive = spark.createDataFrame([("full moon", "positive"), ("not full moon", "positive")],
                                         "is_full_moon string, review_sentiment string")
    row = agg.fullmoon_ztest(all_positive).first()
    assert (row.x1, row.n1, row.x2, row.n2) == (1, 1, 1, 1) and row.z is None and row.significant is None
    one_group = spark.createDataFrame([("not full moon", "positive")], "is_full_moon string, review_sentiment string")
    assert agg.fullmoon_ztest(one_group).count() == 0


def test_full_moon_flag_is_the_day_after(spark):
    cal = spark.createDataFrame([(dt.date(2025, 1, 14),), (dt.date(2025, 1, 14),)], "full_moon_date date")
    facts = spark.createDataFrame([(1, dt.datetime(2025, 1, 13)), (2, dt.datetime(2025, 1, 14)),
                                   (3, dt.datetime(2025, 1, 15, 23, 59, 59)), (4, dt.datetime(2025, 1, 16)),
                                   (5, None)], "id int, review_date timestamp_ntz")
    got = {r.id: r.is_full_moon for r in flag_full_moon(facts, cal).collect()}
    assert got == {1: "not full moon", 2: "not full moon", 3: "full moon", 4: "not full moon", 5: "not full moon"}


def test_missing_host_keeps_listing_with_null_host_fields(spark):
    t = dt.datetime(2024, 1, 1)
    listings = spark.createDataFrame([(1, "a", "Private room", 1, None, 7, t, t), (2, "b", "Private room", 1, None, 99,
                                                                                     t, t)],
                                     "listing_id bigint, listing_name string, room_type string, minimum_nights bigint, "
                                     "price decimal(10,2), host_id bigint, created_at timestamp_ntz, "
                                     "updated_at timestamp_ntz")
    hosts = spark.createDataFrame([(7, "Ann", "t", t, dt.datetime(2024, 2, 1))],
                                  "host_id bigint, host_name string, is_superhost string, created_at timestamp_ntz, "
                                  "updated_at timestamp_ntz")
    got = {r.listing_id: (r.host_name, r.host_is_superhost, r.updated_at)
           for r in listings_with_hosts(listings, hosts).collect()}
    assert got == {1: ("Ann", "t", dt.datetime(2024, 2, 1)), 2: (None, None, None)}


def test_row_checks_both_outcomes(spark):
    df = spark.createDataFrame([(1, "a", 0), (2, None, -1), (2, "c", None), (3, "Hotel room", 5)],
                               "id bigint, v string, n bigint")
    assert q.check_not_null(df, "v").count() == 1
    assert q.check_not_null(df, "id").count() == 0
    assert [tuple(r) for r in q.check_unique(df, "id").collect()] == [(2, 2)]
    assert q.check_unique(df.where("id <> 2"), "id").count() == 0
    assert {r.value for r in q.check_accepted_values(df, "v", ["Hotel room"]).collect()} == {"a", "c"}
    assert q.check_accepted_values(df, "v", ["a", "c", "Hotel room"]).count() == 0
    assert q.check_positive(df, "n").count() == 2 and q.check_positive(df.where("id = 3"), "n").count() == 0
    assert q.check_no_nulls(df).count() == 2
    assert q.check_values_between(df, "n", 0, 10).count() == 1
    assert q.check_distinct_count(df, "v", 3).count() == 0
    assert q.check_distinct_count(df, "v", 4).first()[0] == 3


def test_aggregate_checks_both_outcomes(spark):
    empty = spark.createDataFrame([], "id bigint")
    assert [tuple(r) for r in q.check_min_row_count(empty, 1).collect()] == [(0,)]
    prices = spark.createDataFrame([(1.01,), (2.02,), (10.07,), (None,)], "p double")
    assert round(q.check_quantile_between(prices, "p", 0.99, 50, 500).first()[0], 6) == 9.909
    assert q.check_quantile_between(prices, "p", 0.99, 1, 10).count() == 0
    assert q.check_max_between(prices, "p", None, 5).first()[0] == 10.07
    assert q.check_max_between(prices, "p", None, 5000).count() == 0
    assert [tuple(r) for r in q.check_equal_row_count(prices, empty).collect()] == [(4, 0)]
    assert q.check_equal_row_count(prices, prices).count() == 0


def test_raw_price_pattern(spark):
    # made-up price texts
    df = spark.createDataFrame([("$50",), ("$1.2.3",), (None,), ("$5",), ("90.00",), ("$1,200.00",), ("",),
                                (" $85.00",)], "price string")
    bad = sorted(r.price for r in q.check_regex(df, "price", RAW_PRICE_PATTERN).collect())
    assert bad == ["", " $85.00", "$1,200.00", "$5", "90.00"]


def test_temporal_order_equality_is_a_violation(spark):
    t = dt.datetime(2024, 1, 1, 12)
    parent = spark.createDataFrame([(1, t), (2, t), (3, None)], "listing_id bigint, created_at timestamp_ntz")
    child = spark.createDataFrame([(1, t), (2, dt.datetime(2024, 1, 2)), (3, t), (1, None)],
                                  "listing_id bigint, review_date timestamp_ntz")
    got = q.check_temporal_order(parent, child, "listing_id", "created_at", "review_date").collect()
    assert [(r.listing_id, r.review_date) for r in got] == [(1, t)]


def test_freshness_boundary(spark):
    as_of = dt.datetime(2026, 7, 1)
    for newest, status in [(dt.datetime(2026, 6, 30, 23), "pass"), (dt.datetime(2026, 6, 30, 22, 59, 59), "warn")]:
        df = spark.createDataFrame([(newest,), (None,)], "date timestamp_ntz")
        row = source_freshness(df, "date", as_of, 3600).first()
        assert row.status == status
    none = spark.createDataFrame([(None,)], "date timestamp_ntz")
    row = source_freshness(none, "date", as_of, 3600).first()
    assert row.max_loaded_at is None and row.age_seconds is None and row.status == "warn"


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_checks_across_tables_neither_shuffle_nor_sort_the_large_one(spark):
    # made-up events: most belong to parent 1, one to no parent, one comes before its parent
    parents = spark.createDataFrame([(1, 0), (2, 3_000_000)], "k long, created long")
    events = spark.range(1, 3_000_001).select(F.when(F.col("id") == 7, 9).when(F.col("id") == 8, 2).otherwise(1).cast("long").alias("k"),
                                              F.col("id").alias("event"))
    orphans = q.check_relationships(events, "k", parents, "k")
    early = q.check_temporal_order(parents, events, "k", "created", "event")
    assert [tuple(r) for r in orphans.collect()] == [(9, 7)]
    assert [tuple(r) for r in early.collect()] == [(2, 8, 3_000_000)]
    for found in (orphans, early):
        assert "SortMergeJoin" not in plan_of(found) and "hashpartitioning" not in plan_of(found)


def test_keys_without_a_parent_are_sent_to_the_child_rows_whatever_spark_thinks_of_their_size(spark):
    child = spark.createDataFrame([(1, "a"), (9, "b"), (9, "b"), (None, "c")], "k long, row string")
    parents = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        orphans = q.check_relationships(child, "k", parents, "k")
        assert [tuple(r) for r in orphans.collect()] == [(9, "b"), (9, "b")]
        assert "SortMergeJoin" not in plan_of(orphans)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
