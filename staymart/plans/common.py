"""Shared inputs of the named jobs, built lazily from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.operators.joins import flag_full_moon, listings_with_hosts
from staymart.operators.staging import cleanse_hosts, cleanse_listings, review_fact
from staymart.sources.raw import read_calendar, read_source
from staymart.session import table_path


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_source(spark, root, name)


def calendar(spark: SparkSession, root: str) -> DataFrame:
    return read_calendar(spark, table_path(root, "full_moon_dates"))


def dim_listings(spark: SparkSession, root: str) -> DataFrame:
    return cleanse_listings(raw(spark, root, "listings"))


def dim_hosts(spark: SparkSession, root: str) -> DataFrame:
    return cleanse_hosts(raw(spark, root, "hosts"))


def wide_listings(spark: SparkSession, root: str) -> DataFrame:
    return listings_with_hosts(dim_listings(spark, root), dim_hosts(spark, root))


def fact(spark: SparkSession, root: str) -> DataFrame:
    return review_fact(raw(spark, root, "reviews"))


def mart(spark: SparkSession, root: str) -> DataFrame:
    return flag_full_moon(fact(spark, root), calendar(spark, root))


# DuckDB building blocks for the reference SQL of the jobs, over views named
# after the raw tables.
FACT_CTE = """fact AS (
  SELECT md5(concat_ws('-',
           coalesce(CAST(listing_id AS VARCHAR), '<null>'),
           coalesce(strftime(date, '%Y-%m-%d %H:%M:%S.%f'), '<null>'),
           coalesce(reviewer_name, '<null>'),
           coalesce(comments, '<null>'))) AS review_id,
         listing_id, date AS review_date, reviewer_name,
         comments AS review_text, sentiment AS review_sentiment
  FROM reviews WHERE comments IS NOT NULL)"""

MART_CTE = FACT_CTE + """,
cal AS (SELECT DISTINCT full_moon_date FROM full_moon_dates WHERE full_moon_date IS NOT NULL),
mart AS (
  SELECT f.*, CASE WHEN c.full_moon_date IS NOT NULL THEN 'full moon' ELSE 'not full moon' END AS is_full_moon
  FROM fact f LEFT JOIN cal c ON CAST(f.review_date AS DATE) = c.full_moon_date + 1)"""

LABELLED_CTE = MART_CTE + """,
labelled AS (
  SELECT lower(trim(is_full_moon, ' ')) AS moon_flag, lower(trim(review_sentiment, ' ')) AS review_sentiment
  FROM mart WHERE review_sentiment IS NOT NULL)"""

PRICE_SQL = """CASE WHEN regexp_full_match(trim(replace(price, '$', ''), ' '), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
            THEN TRY_CAST(trim(replace(price, '$', ''), ' ') AS DECIMAL(10,2)) END"""

DIM_LISTINGS_CTE = f"""dim_listings AS (
  SELECT id AS listing_id, name AS listing_name, room_type,
         CASE WHEN minimum_nights = 0 THEN 1 ELSE minimum_nights END AS minimum_nights,
         host_id, {PRICE_SQL} AS price, created_at, updated_at
  FROM listings)"""

DIM_HOSTS_CTE = """dim_hosts AS (
  SELECT id AS host_id, coalesce(name, 'Anonymous') AS host_name, is_superhost, created_at, updated_at
  FROM hosts)"""

WIDE_CTE = DIM_LISTINGS_CTE + ",\n" + DIM_HOSTS_CTE + """,
wide AS (
  SELECT l.listing_id, l.listing_name, l.room_type, l.minimum_nights, l.price, l.host_id,
         h.host_name, h.is_superhost AS host_is_superhost, l.created_at,
         CASE WHEN l.updated_at IS NULL OR h.updated_at IS NULL THEN NULL
              ELSE greatest(l.updated_at, h.updated_at) END AS updated_at
  FROM dim_listings l LEFT JOIN dim_hosts h ON l.host_id = h.host_id)"""
