"""Staging and cleansing of the raw sources into dimensions and the review fact.

All functions are lazy DataFrame transforms; Catalyst inlines them into the
queries that use them and prunes the columns nobody reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.functions.columns import parse_price, surrogate_key

# Name given to hosts without a name.
ANONYMOUS_HOST = "Anonymous"

# Columns of the cleansed listing dimension, in stored order.
DIM_LISTINGS_COLUMNS = [
    "listing_id", "listing_name", "room_type", "minimum_nights", "host_id", "price", "created_at", "updated_at",
]
# Columns of the cleansed host dimension, in stored order.
DIM_HOSTS_COLUMNS = ["host_id", "host_name", "is_superhost", "created_at", "updated_at"]
# Columns of the review fact, in stored order.
REVIEW_FACT_COLUMNS = ["review_id", "listing_id", "review_date", "reviewer_name", "review_text", "review_sentiment"]


def stage_listings(raw: DataFrame) -> DataFrame:
    """Raw listings with project names: id -> listing_id, name -> listing_name, price -> price_str."""
    return raw.select(
        F.col("id").alias("listing_id"),
        F.col("name").alias("listing_name"),
        "listing_url", "room_type", "minimum_nights", "host_id",
        F.col("price").alias("price_str"),
        "created_at", "updated_at",
    )


def stage_hosts(raw: DataFrame) -> DataFrame:
    """Raw hosts with project names: id -> host_id, name -> host_name."""
    return raw.select(
        F.col("id").alias("host_id"), F.col("name").alias("host_name"),
        "is_superhost", "created_at", "updated_at",
    )


def stage_reviews(raw: DataFrame, *more: str) -> DataFrame:
    """Raw reviews with project names: date -> review_date, comments -> review_text,
    sentiment -> review_sentiment."""
    return raw.select(
        "listing_id", F.col("date").alias("review_date"), "reviewer_name",
        F.col("comments").alias("review_text"), F.col("sentiment").alias("review_sentiment"), *more,
    )


def cleanse_hosts(raw_hosts: DataFrame) -> DataFrame:
    """Host dimension: a NULL name becomes 'Anonymous'; empty names stay."""
    staged = stage_hosts(raw_hosts)
    return staged.select(
        "host_id",
        F.coalesce(F.col("host_name"), F.lit(ANONYMOUS_HOST)).alias("host_name"),
        "is_superhost", "created_at", "updated_at",
    )


def repair_minimum_nights(col) -> F.Column:
    """Old exports stored 0 for 'no minimum'; it means one night. Others stay."""
    return F.when(col == 0, F.lit(1).cast("bigint")).otherwise(col)


def cleanse_listings(raw_listings: DataFrame, *more: Column) -> DataFrame:
    """Listing dimension: parsed decimal price, 0-night minimums repaired, URL dropped.

    One row per raw row; repeated ids stay (checks report them). ``more`` adds
    columns of the staged rows.
    """
    staged = stage_listings(raw_listings)
    return staged.select(
        "listing_id", "listing_name", "room_type",
        repair_minimum_nights(F.col("minimum_nights")).alias("minimum_nights"),
        "host_id",
        parse_price(F.col("price_str")).alias("price"),
        "created_at", "updated_at", *more,
    )


def unreadable_prices(raw_listings: DataFrame) -> DataFrame:
    """Raw listing rows whose non-NULL price text does not parse (the quarantine)."""
    return raw_listings.where(F.col("price").isNotNull() & parse_price(F.col("price")).isNull()) \
        .select("id", "price")


def review_fact(raw_reviews: DataFrame, *more: str) -> DataFrame:
    """Review fact rows: reviews with text, keyed by a deterministic review_id.

    Empty or blank text stays; nothing is deduplicated, so identical reviews
    share a key. The sentiment is not part of the key. ``more`` names raw
    columns to keep besides.
    """
    staged = stage_reviews(raw_reviews, *more).where(F.col("review_text").isNotNull())
    key = surrogate_key(staged, "listing_id", "review_date", "reviewer_name", "review_text")
    return staged.select(key.alias("review_id"), *staged.columns)
