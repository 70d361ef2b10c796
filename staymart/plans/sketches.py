"""Fast approximate reports: price quantiles, distinct reviewers, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.functions.columns import parse_price
from staymart.operators import sketches as sk
from staymart.plans.common import raw


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price median, 90th and 99th percentile per room type."""
    prices = raw(spark, root, "listings").select("room_type", parse_price(F.col("price")).alias("price"))
    return sk.approx_quantiles(prices, ["room_type"], "price", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_distinct_reviewers_per_listing(spark: SparkSession, root: str) -> DataFrame:
    """Exact review count and estimated distinct reviewer names per listing."""
    return (raw(spark, root, "reviews").groupBy("listing_id")
            .agg(F.count(F.lit(1)).alias("reviews"), sk.distinct_sketch("reviewer_name").alias("_s"))
            .select("listing_id", "reviews", sk.sketch_estimate(F.col("_s")).alias("approx_reviewers")))


def monthly_reviewer_sketches(spark: SparkSession, root: str) -> DataFrame:
    """(review_month, reviews, reviewers_sketch): mergeable monthly sketches."""
    rows = raw(spark, root, "reviews").where(F.col("date").isNotNull() & F.col("reviewer_name").isNotNull())
    return (rows.groupBy(F.trunc("date", "month").alias("review_month"))
            .agg(F.count(F.lit(1)).alias("reviews"), sk.distinct_sketch("reviewer_name").alias("reviewers_sketch")))


def yearly_reviewers_from_months(monthly: DataFrame) -> DataFrame:
    """Roll monthly sketches up to years without re-reading any review."""
    return (monthly.groupBy(F.year("review_month").alias("review_year"))
            .agg(F.sum("reviews").alias("reviews"), sk.merge_sketches("reviewers_sketch").alias("_s"))
            .select("review_year", "reviews", sk.sketch_estimate(F.col("_s")).alias("approx_reviewers")))


def approx_monthly_distinct_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reviewers per month, from sketches that merge into years."""
    return monthly_reviewer_sketches(spark, root).select(
        "review_month", "reviews", sk.sketch_estimate(F.col("reviewers_sketch")).alias("approx_reviewers"))


def heavy_hitter_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings with at least 1% of all reviews, with approximate counts, in one pass."""
    return sk.heavy_hitters(raw(spark, root, "reviews"), "listing_id", fraction=0.01, slack=0.001)


def yearly_distinct_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reviewers per year, merged from the monthly sketches."""
    return yearly_reviewers_from_months(monthly_reviewer_sketches(spark, root))
