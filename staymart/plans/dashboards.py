"""Listing and host reports for the dashboards: prices, top hosts, portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.functions.columns import parse_price
from staymart.functions.stats import exact_quantile
from staymart.operators import aggregates as agg
from staymart.plans.common import DIM_LISTINGS_CTE, FACT_CTE, PRICE_SQL, WIDE_CTE, dim_listings, fact, raw, wide_listings

# Room type of whole homes, counted separately in host portfolios.
ENTIRE_HOME = "Entire home/apt"


def avg_price_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    """Mean nightly price per raw room type over the cleansed listings."""
    return agg.avg_price_by_room_type(dim_listings(spark, root))


AVG_PRICE_BY_ROOM_TYPE_SQL = "WITH " + DIM_LISTINGS_CTE + """
SELECT room_type, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price FROM dim_listings GROUP BY 1"""


def dashboard_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean price and listing count per room type, dearest first."""
    return agg.price_summary(wide_listings(spark, root))


DASHBOARD_PRICE_SUMMARY_SQL = "WITH " + WIDE_CTE + """
SELECT room_type, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price, count(*) AS n
FROM wide GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST"""


def dashboard_top_hosts(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Hosts with the most listings, top n (5 to 50)."""
    return agg.top_hosts(wide_listings(spark, root), n)


DASHBOARD_TOP_HOSTS_SQL = "WITH " + WIDE_CTE + """
SELECT host_id, host_name, count(*) AS listings FROM wide GROUP BY 1, 2
ORDER BY 3 DESC, 1 NULLS LAST, 2 NULLS LAST LIMIT 10"""


def _raw_prices(spark: SparkSession, root: str) -> DataFrame:
    return raw(spark, root, "listings").select("room_type", parse_price(F.col("price")).alias("price"))


def price_quantiles_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    """Exact, interpolated price quartiles and 99th percentile per room type."""
    q = exact_quantile(F.col("price"), [0.25, 0.5, 0.75, 0.99])
    out = (_raw_prices(spark, root).where(F.col("price").isNotNull())
           .groupBy("room_type").agg(F.count(F.lit(1)).alias("n_priced"), q.alias("q")))
    return out.select("room_type", "n_priced", *[F.col("q")[i].alias(name) for i, name in
                                                 enumerate(["p25", "p50", "p75", "p99"])])


PRICE_QUANTILES_BY_ROOM_TYPE_SQL = f"""WITH p AS (SELECT room_type, CAST({PRICE_SQL} AS DOUBLE) AS price FROM listings)
SELECT room_type, count(*) AS n_priced,
       quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50,
       quantile_cont(price, 0.75) AS p75, quantile_cont(price, 0.99) AS p99
FROM p WHERE price IS NOT NULL GROUP BY 1"""


def host_portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per host: listings, whole homes, mean price and reviews received.

    Reviews are counted per listing before they meet the listing-host pairs,
    so a listing with a huge share of reviews is one row in that join.
    """
    listings = raw(spark, root, "listings").select(
        F.col("id").alias("listing_id"), "host_id", "room_type", parse_price(F.col("price")).alias("price"))
    owned = listings.where(F.col("host_id").isNotNull())
    per_host = owned.groupBy("host_id").agg(
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct(F.when(F.col("room_type") == ENTIRE_HOME, F.col("listing_id"))).alias("entire_homes"),
        agg.exact_mean("price").alias("avg_price"))
    reviews_per_listing = fact(spark, root).groupBy("listing_id").agg(F.count(F.lit(1)).alias("reviews"))
    pairs = owned.select("listing_id", "host_id").distinct()
    reviews_per_host = (pairs.join(reviews_per_listing, "listing_id")
                        .groupBy("host_id").agg(F.sum("reviews").alias("reviews")))
    hosts = raw(spark, root, "hosts").select(F.col("id").alias("host_id"), "is_superhost")
    out = hosts.join(per_host, "host_id", "left").join(reviews_per_host, "host_id", "left")
    return out.select(
        "host_id", "is_superhost",
        F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
        F.coalesce("entire_homes", F.lit(0)).cast("bigint").alias("entire_homes"),
        "avg_price",
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"))


HOST_PORTFOLIO_SUMMARY_SQL = "WITH " + FACT_CTE + f""",
l AS (SELECT id AS listing_id, host_id, room_type, {PRICE_SQL} AS price FROM listings WHERE host_id IS NOT NULL),
ph AS (SELECT host_id, count(DISTINCT listing_id) AS listings,
              count(DISTINCT CASE WHEN room_type = 'Entire home/apt' THEN listing_id END) AS entire_homes,
              CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
       FROM l GROUP BY 1),
pairs AS (SELECT DISTINCT listing_id, host_id FROM l),
rv AS (SELECT p.host_id, count(*) AS reviews FROM fact f JOIN pairs p ON f.listing_id = p.listing_id GROUP BY 1)
SELECT h.id AS host_id, h.is_superhost, CAST(coalesce(ph.listings, 0) AS BIGINT) AS listings,
       CAST(coalesce(ph.entire_homes, 0) AS BIGINT) AS entire_homes, ph.avg_price,
       CAST(coalesce(rv.reviews, 0) AS BIGINT) AS reviews
FROM hosts h LEFT JOIN ph ON h.id = ph.host_id LEFT JOIN rv ON h.id = rv.host_id"""


SUPERHOST, NOT_SUPERHOST = "t", "f"


def superhost_sentiment_ztest(spark: SparkSession, root: str) -> DataFrame:
    """Pooled z-test of the positive rate, superhosts against other hosts.

    Reviews are reduced to (listing, reviews, positives) first; those rows
    meet the distinct listing-host pairs and the host flags, so the join never
    sees the raw reviews of a hot listing.
    """
    from staymart.functions.columns import clean_label

    per_listing = (fact(spark, root).where(F.col("review_sentiment").isNotNull())
                   .groupBy("listing_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(clean_label(F.col("review_sentiment")) == agg.POSITIVE).alias("x")))
    pairs = (raw(spark, root, "listings").where(F.col("host_id").isNotNull())
             .select(F.col("id").alias("listing_id"), "host_id").distinct())
    flags = raw(spark, root, "hosts").where(F.col("is_superhost").isin(SUPERHOST, NOT_SUPERHOST)) \
        .select(F.col("id").alias("host_id"), "is_superhost")
    rows = per_listing.join(pairs, "listing_id").join(flags, "host_id")
    g = rows.agg(
        F.sum(F.when(F.col("is_superhost") == SUPERHOST, F.col("x")).otherwise(0)).cast("bigint").alias("x1"),
        F.sum(F.when(F.col("is_superhost") == SUPERHOST, F.col("n")).otherwise(0)).cast("bigint").alias("n1"),
        F.sum(F.when(F.col("is_superhost") == NOT_SUPERHOST, F.col("x")).otherwise(0)).cast("bigint").alias("x2"),
        F.sum(F.when(F.col("is_superhost") == NOT_SUPERHOST, F.col("n")).otherwise(0)).cast("bigint").alias("n2"))
    return g.where((F.col("n1") > 0) & (F.col("n2") > 0)).select(*agg.ztest_columns())


SUPERHOST_SENTIMENT_ZTEST_SQL = "WITH " + FACT_CTE + """,
pairs AS (SELECT DISTINCT id AS listing_id, host_id FROM listings WHERE host_id IS NOT NULL),
r AS (SELECT h.is_superhost AS s, lower(trim(f.review_sentiment, ' ')) = 'positive' AS pos
      FROM fact f JOIN pairs p ON f.listing_id = p.listing_id JOIN hosts h ON h.id = p.host_id
      WHERE f.review_sentiment IS NOT NULL AND h.is_superhost IN ('t', 'f')),
g AS (SELECT CAST(count(*) FILTER (WHERE s = 't' AND pos) AS BIGINT) AS x1,
             CAST(count(*) FILTER (WHERE s = 't') AS BIGINT) AS n1,
             CAST(count(*) FILTER (WHERE s = 'f' AND pos) AS BIGINT) AS x2,
             CAST(count(*) FILTER (WHERE s = 'f') AS BIGINT) AS n2 FROM r)
SELECT x1, n1, x2, n2, x1 / n1 AS p1, x2 / n2 AS p2,
       CASE WHEN se > 0 THEN (x1 / n1 - x2 / n2) / se END AS z,
       CASE WHEN se > 0 THEN abs((x1 / n1 - x2 / n2) / se) > 1.96 END AS significant
FROM (SELECT *, sqrt(((x1 + x2) / (n1 + n2)) * (1 - (x1 + x2) / (n1 + n2)) * (1.0 / n1 + 1.0 / n2)) AS se
      FROM g WHERE n1 > 0 AND n2 > 0)"""
