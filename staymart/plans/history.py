"""Listing history jobs over the daily listing feed: the type-2 snapshot and
what is read from it, plus day-over-day churn and price changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.operators import history as h
from staymart.plans.common import raw
from staymart.session import join_path, new_work_dir
from staymart.sources.tables import read_table, write_version

# Moment of the default point-in-time view.
AS_OF_DEFAULT = dt.datetime(2026, 6, 28, 12, 0, 0)

# Columns whose change without a new updated_at is a silent change.
TRACKED_COLUMNS = ["price", "minimum_nights", "room_type", "name", "host_id", "listing_url"]


def _history(spark: SparkSession, root: str, base: str | None) -> DataFrame:
    base = base or join_path(new_work_dir(spark, "history"), "scd_raw_listings")
    return h.replay_extracts(spark, raw(spark, root, "listing_extracts"), base)


def snapshot_listing_history(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Apply the feed's export days in order as type-2 history; return the newest version."""
    return _history(spark, root, base).select(*h.HISTORY_COLUMNS)


def listing_history_as_of(spark: SparkSession, root: str, at: dt.datetime = AS_OF_DEFAULT,
                          base: str | None = None) -> DataFrame:
    """Each listing's version valid at a given moment (default 2026-06-28 12:00)."""
    return h.versions_as_of(_history(spark, root, base), at).select(*h.SOURCE_COLUMNS, "valid_from", "valid_to")


def listing_history_integrity(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Ids with several open versions, overlapping or empty intervals."""
    return h.history_problems(_history(spark, root, base))


def current_listings_from_history(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """The open version of every listing still in the feed."""
    return _history(spark, root, base).where(F.col("valid_to").isNull()).select(*h.SOURCE_COLUMNS, "valid_from")


def listing_churn_by_extract(spark: SparkSession, root: str) -> DataFrame:
    """New, updated, unchanged and deleted ids per export day after the first."""
    days, today, previous = h.consecutive_days(raw(spark, root, "listing_extracts"))
    j = today.join(previous, (F.col("id") == F.col("p_id")) & (F.col("day_no") == F.col("p_day_no")), "full_outer")
    day_no = F.coalesce(F.col("day_no"), F.col("p_day_no"))
    both = F.col("id").isNotNull() & F.col("p_id").isNotNull()
    later = both & (F.col("updated_at") > F.col("p_updated_at"))
    same = both & ~(F.col("updated_at") > F.col("p_updated_at"))
    differs = None
    for c in TRACKED_COLUMNS:
        d = ~F.col(c).eqNullSafe(F.col(f"p_{c}"))
        differs = d if differs is None else (differs | d)
    counts = j.groupBy(day_no.alias("day_no")).agg(
        F.count_if(F.col("p_id").isNull()).alias("new_ids"),
        F.count_if(later).alias("updated_ids"),
        F.count_if(same).alias("unchanged_ids"),
        F.count_if(F.col("id").isNull()).alias("deleted_ids"),
        F.count_if(same & differs).alias("silent_changes"))
    out = days.where(F.col("day_no") > 1).join(counts, "day_no", "left")
    return out.select("extract_day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                                       ["new_ids", "updated_ids", "unchanged_ids", "deleted_ids", "silent_changes"]])


LISTING_CHURN_BY_EXTRACT_SQL = """WITH d AS (SELECT extract_day, row_number() OVER (ORDER BY extract_day) AS k
                FROM (SELECT DISTINCT extract_day FROM listing_extracts)),
r AS (SELECT e.*, d.k FROM listing_extracts e JOIN d USING (extract_day)),
j AS (SELECT t.id AS tid, p.id AS pid, coalesce(t.k, p.k + 1) AS k, t.updated_at > p.updated_at AS later,
             (t.price IS DISTINCT FROM p.price OR t.minimum_nights IS DISTINCT FROM p.minimum_nights
              OR t.room_type IS DISTINCT FROM p.room_type OR t.name IS DISTINCT FROM p.name
              OR t.host_id IS DISTINCT FROM p.host_id OR t.listing_url IS DISTINCT FROM p.listing_url) AS differs
      FROM r t FULL OUTER JOIN r p ON t.id = p.id AND t.k = p.k + 1),
c AS (SELECT k, count(*) FILTER (WHERE pid IS NULL) AS new_ids,
             count(*) FILTER (WHERE tid IS NOT NULL AND pid IS NOT NULL AND later) AS updated_ids,
             count(*) FILTER (WHERE tid IS NOT NULL AND pid IS NOT NULL AND NOT later) AS unchanged_ids,
             count(*) FILTER (WHERE tid IS NULL) AS deleted_ids,
             count(*) FILTER (WHERE tid IS NOT NULL AND pid IS NOT NULL AND NOT later AND differs) AS silent_changes
      FROM j GROUP BY 1)
SELECT d.extract_day, CAST(coalesce(new_ids, 0) AS BIGINT) AS new_ids,
       CAST(coalesce(updated_ids, 0) AS BIGINT) AS updated_ids,
       CAST(coalesce(unchanged_ids, 0) AS BIGINT) AS unchanged_ids,
       CAST(coalesce(deleted_ids, 0) AS BIGINT) AS deleted_ids,
       CAST(coalesce(silent_changes, 0) AS BIGINT) AS silent_changes
FROM d LEFT JOIN c USING (k) WHERE d.k > 1"""


def listing_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every day-over-day change of a listing's raw price text."""
    _, today, previous = h.consecutive_days(raw(spark, root, "listing_extracts"))
    j = today.join(previous, (F.col("id") == F.col("p_id")) & (F.col("day_no") == F.col("p_day_no")), "inner")
    return j.where(~F.col("price").eqNullSafe(F.col("p_price"))).select(
        "id", "extract_day", F.col("p_price").alias("old_price"), F.col("price").alias("new_price"),
        (~F.col("updated_at").eqNullSafe(F.col("p_updated_at"))).alias("updated_changed"))


LISTING_PRICE_CHANGES_SQL = """WITH d AS (SELECT extract_day, row_number() OVER (ORDER BY extract_day) AS k
                FROM (SELECT DISTINCT extract_day FROM listing_extracts)),
r AS (SELECT e.*, d.k FROM listing_extracts e JOIN d USING (extract_day))
SELECT t.id, t.extract_day, p.price AS old_price, t.price AS new_price,
       t.updated_at IS DISTINCT FROM p.updated_at AS updated_changed
FROM r t JOIN r p ON t.id = p.id AND t.k = p.k + 1
WHERE t.price IS DISTINCT FROM p.price"""


def host_superhost_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every day-over-day change of a host's raw superhost flag."""
    _, today, previous = h.consecutive_days(raw(spark, root, "host_extracts"))
    j = today.join(previous, (F.col("id") == F.col("p_id")) & (F.col("day_no") == F.col("p_day_no")), "inner")
    return j.where(~F.col("is_superhost").eqNullSafe(F.col("p_is_superhost"))).select(
        "id", "extract_day", F.col("p_is_superhost").alias("old_superhost"), F.col("is_superhost").alias("new_superhost"),
        (~F.col("updated_at").eqNullSafe(F.col("p_updated_at"))).alias("updated_changed"))


HOST_SUPERHOST_CHANGES_SQL = """WITH d AS (SELECT extract_day, row_number() OVER (ORDER BY extract_day) AS k
                FROM (SELECT DISTINCT extract_day FROM host_extracts)),
r AS (SELECT e.*, d.k FROM host_extracts e JOIN d USING (extract_day))
SELECT t.id, t.extract_day, p.is_superhost AS old_superhost, t.is_superhost AS new_superhost,
       t.updated_at IS DISTINCT FROM p.updated_at AS updated_changed
FROM r t JOIN r p ON t.id = p.id AND t.k = p.k + 1
WHERE t.is_superhost IS DISTINCT FROM p.is_superhost"""


def build_listing_host_history(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Store the host history and each listing version with its host's name and flag of the time; return the latter."""
    base = base or new_work_dir(spark, "history")
    listings = _history(spark, root, join_path(base, "scd_raw_listings"))
    hosts = h.replay_extracts(spark, raw(spark, root, "host_extracts"), join_path(base, "scd_raw_hosts"))
    joined = h.listings_with_host_versions(listings, hosts)
    return read_table(spark, write_version(joined, join_path(base, "listing_host_history")), joined.schema)
