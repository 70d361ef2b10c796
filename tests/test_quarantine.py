"""Rows set aside before a build, and what follows from them."""

import datetime as dt

import pytest

from staymart.operators.quarantine import judge_hosts, judge_listings, judge_reviews, kept
from staymart.plans.build import daily_build
from staymart.plans.checks import RAW_PRICE_PATTERN, ROOM_TYPES, SENTIMENTS, SUPERHOST_FLAGS
from staymart.plans.loads import backfill_review_fact, load_review_fact_incremental
from staymart.plans.fullmoon import build_fullmoon_review_mart
from staymart.plans.quarantine import QUARANTINE_FAILING_ROWS_SQL, quarantine_failing_rows
from staymart.sources.schemas import RAW_HOSTS_DDL, RAW_LISTINGS_DDL, RAW_REVIEWS_DELIVERY_DDL, SchemaMismatch
from tests.support import assert_same_rows, data_root, duck

DAY = dt.datetime(2025, 1, 1)
LATER = dt.datetime(2025, 2, 1)


def test_a_rejected_host_takes_its_listings_and_their_reviews_along(spark):
    hosts = judge_hosts(spark.createDataFrame([(1, "Ana", "t", DAY, DAY), (2, "Ben", "yes", DAY, DAY), (3, None, None, DAY, DAY)],
                                              RAW_HOSTS_DDL), SUPERHOST_FLAGS)
    listing = lambda id, host, price="$50.00", updated=DAY, nights=1, name="Loft": (
        id, None, name, "Private room", nights, host, price, DAY, updated)
    raw = [listing(10, 1), listing(10, 1), listing(11, 2), listing(12, 3, "$1,250.00"), listing(13, 3, updated=LATER), listing(13, 3),
           listing(14, 1), listing(14, 1, name="Attic"), listing(15, 1, nights=-1), listing(16, None), listing(17, 1, nights=0)]
    listings = judge_listings(spark.createDataFrame(raw, RAW_LISTINGS_DDL), kept(hosts), ROOM_TYPES, RAW_PRICE_PATTERN)
    found = sorted((row.listing_id, row.reasons) for row in listings.collect())
    assert found == [
        (10, []), (10, ["repeated row"]), (11, ["host not kept"]), (12, ["missing value", "price text not a dollar amount"]),
        (13, []), (13, ["older row of its id"]), (14, ["one of several latest rows of its id"]), (14, ["one of several latest rows of its id"]),
        (15, ["minimum stay below one night"]), (16, ["missing value"]), (17, [])]
    reviews = [(10, LATER, "Cleo", "Good", "positive", LATER), (11, LATER, "Cleo", "Good", None, LATER), (10, DAY, None, "Bad", "mixed", LATER),
               (10, None, "Dan", "Fine", None, LATER), (10, None, "Dan", "Fine", None, LATER), (10, LATER, "Eve", None, None, LATER)]
    judged = judge_reviews(spark.createDataFrame(reviews, RAW_REVIEWS_DELIVERY_DDL), kept(listings), SENTIMENTS)
    assert sorted((row.reviewer_name or "", row.reasons) for row in judged.collect()) == [
        ("", ["reviewer missing", "sentiment not allowed", "not after its listing's creation"]), ("Cleo", []), ("Cleo", ["listing not kept"]),
        ("Dan", []), ("Dan", [])]


def test_judging_reviews_does_not_sort_them(spark):
    # made-up reviews, all of one listing
    reviews = spark.range(1_000_000).selectExpr("1L AS listing_id", "TIMESTAMP_NTZ '2025-02-01 00:00:00' AS date", "'Ana' AS reviewer_name",
                                                "CAST(id AS STRING) AS comments", "'positive' AS sentiment")
    listings = spark.range(2_000_000).selectExpr("id AS listing_id", "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS created_at")
    judged = judge_reviews(reviews, listings, SENTIMENTS)
    assert "SortMergeJoin" not in judged._jdf.queryExecution().executedPlan().toString()
    assert judged.where("size(reasons) = 0").count() == 1_000_000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_kept_and_set_aside_rows_equal_the_reference_sql(spark, scale):
    assert_same_rows(quarantine_failing_rows(spark, data_root(scale)), duck(data_root(scale)), QUARANTINE_FAILING_ROWS_SQL)


def test_the_build_goes_on_with_the_kept_rows(spark, tmp_path):
    report = daily_build(spark, data_root("odd"), warehouse=str(tmp_path)).collect()
    assert {row.status for row in report if row.step == "model"} == {"built"} and sum(row.step == "model" for row in report) == 6
    failed = {row.detail for row in report if row.step == "check" and row.status == "fail"}
    assert not {name for name in failed if not name.startswith("dim_listings_w_hosts_price")}


def test_a_date_range_does_not_cut_the_first_load(spark, tmp_path):
    build = lambda **more: {row.relation: row.rows for row in daily_build(
        spark, data_root("sf0.001"), warehouse=str(tmp_path), on_error="continue", **more).collect() if row.step == "model"}
    with_text = spark.read.parquet(data_root("sf0.001") + "/reviews.parquet").where("comments is not null").count()
    assert build(start=dt.datetime(2019, 6, 1), end=dt.datetime(2019, 7, 1))["fct_reviews"] == with_text
    assert build()["fct_reviews"] == with_text


@pytest.mark.parametrize("load", [load_review_fact_incremental, backfill_review_fact, build_fullmoon_review_mart])
def test_a_retyped_source_stops_every_load_before_it_writes(spark, tmp_path, load):
    reviews = spark.read.parquet(data_root("sf0.001") + "/reviews.parquet")
    reviews.selectExpr("cast(listing_id as string) as listing_id", *reviews.columns[1:]).write.parquet(str(tmp_path / "reviews.parquet"))
    with pytest.raises(SchemaMismatch):
        load(spark, str(tmp_path), target=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
