"""Judging the raw sources before a build, so that it can go on with sound rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.operators.quarantine import REASONS, judge_hosts, judge_listings, judge_reviews
from staymart.operators.staging import DIM_HOSTS_COLUMNS, DIM_LISTINGS_COLUMNS
from staymart.plans.checks import RAW_PRICE_PATTERN, ROOM_TYPES, SENTIMENTS, SUPERHOST_FLAGS
from staymart.plans.common import DIM_HOSTS_CTE, FACT_CTE, PRICE_SQL, raw
from staymart.session import join_path, new_work_dir
from staymart.sources.raw import require_raw_schemas
from staymart.sources.tables import read_current, replace_table


def judge_sources(spark: SparkSession, root: str, target: str) -> dict[str, DataFrame]:
    """Judge hosts, listings and reviews and store each below ``target``.

    A stored relation holds all its rows. ``set_aside`` parts them into folders,
    so that reading the kept ones skips the others; ``reasons`` says why.
    """
    require_raw_schemas(spark, root)

    def stored(name: str, judged: DataFrame) -> DataFrame:
        replace_table(judged.withColumn("set_aside", F.size(REASONS) > 0), join_path(target, name), partition_by=["set_aside"])
        # a relation without rows has no folder to take the column from
        schema = judged.schema.add("set_aside", "boolean")
        return read_current(spark, join_path(target, name), schema)

    hosts = stored("dim_hosts_cleansed", judge_hosts(raw(spark, root, "hosts"), SUPERHOST_FLAGS))
    listings = stored("dim_listings_cleansed", judge_listings(
        raw(spark, root, "listings"), hosts.where("not set_aside"), ROOM_TYPES, RAW_PRICE_PATTERN))
    reviews = stored("fct_reviews", judge_reviews(raw(spark, root, "reviews"), listings.where("not set_aside"), SENTIMENTS))
    return {"dim_hosts_cleansed": hosts, "dim_listings_cleansed": listings, "fct_reviews": reviews}


def kept_sources(judged: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """The kept rows in the forms that a build reads."""
    hosts, listings, reviews = (judged[name].where("not set_aside") for name in ("dim_hosts_cleansed", "dim_listings_cleansed", "fct_reviews"))
    return {
        "hosts": lambda: hosts.select(*DIM_HOSTS_COLUMNS),
        "listings": lambda: listings.select(*DIM_LISTINGS_COLUMNS),
        "raw_listings": lambda: listings.select(F.col("listing_id").alias("id"), "room_type", F.col("price_text").alias("price")),
        "reviews": lambda: reviews.select("listing_id", F.col("review_date").alias("date"), "reviewer_name",
                                          F.col("review_text").alias("comments"), F.col("review_sentiment").alias("sentiment"), "loaded_at"),
    }


def quarantine_failing_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store every relation's kept rows and those set aside; return how many there are."""
    judged = judge_sources(spark, root, target or new_work_dir(spark, "judged"))
    counts = [rows.agg(F.lit(name).alias("relation"), F.count_if(~F.col("set_aside")).alias("kept"), F.count_if("set_aside").alias("set_aside"))
              for name, rows in judged.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


QUARANTINE_FAILING_ROWS_SQL = "WITH " + DIM_HOSTS_CTE + ",\n" + FACT_CTE + rf""",
priced AS (
  SELECT id AS listing_id, name AS listing_name, room_type, CASE WHEN minimum_nights = 0 THEN 1 ELSE minimum_nights END AS minimum_nights,
         host_id, {PRICE_SQL} AS price, created_at, updated_at, price AS price_text FROM listings),
passed AS (
  SELECT DISTINCT * EXCLUDE price_text FROM priced p
  WHERE COLUMNS(*) IS NOT NULL AND minimum_nights >= 1
    AND room_type IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room')
    AND host_id IN (SELECT host_id FROM dim_hosts WHERE is_superhost IS NULL OR is_superhost IN ('t', 'f'))
    AND regexp_full_match(price_text, '\$[0-9][0-9\.]+')),
good_listings AS (
  SELECT * FROM passed p WHERE NOT EXISTS (
    SELECT 1 FROM passed o WHERE o.listing_id = p.listing_id AND o IS DISTINCT FROM p AND o.updated_at >= p.updated_at)),
good_reviews AS (
  SELECT f.* FROM fact f JOIN good_listings l ON f.listing_id = l.listing_id
  WHERE reviewer_name IS NOT NULL AND (review_sentiment IS NULL OR review_sentiment IN ('positive', 'neutral', 'negative'))
    AND (review_date IS NULL OR review_date > l.created_at)),
kept AS (
  SELECT 'dim_hosts_cleansed' AS relation, (SELECT count(*) FROM dim_hosts WHERE is_superhost IS NULL OR is_superhost IN ('t', 'f')) AS kept,
         (SELECT count(*) FROM hosts) AS n
  UNION ALL SELECT 'dim_listings_cleansed', (SELECT count(*) FROM good_listings), (SELECT count(*) FROM listings)
  UNION ALL SELECT 'fct_reviews', (SELECT count(*) FROM good_reviews), (SELECT count(*) FROM fact))
SELECT relation, kept, n - kept AS set_aside FROM kept"""
