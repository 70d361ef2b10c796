"""The project's configured data checks, one job per check, and the runner
that executes all 24 with their severities and stores the failing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.operators import aggregates as agg
from staymart.operators import checks as q
from staymart.plans import dashboards, fullmoon
from staymart.plans.common import (
    DIM_HOSTS_CTE, DIM_LISTINGS_CTE, FACT_CTE, WIDE_CTE, dim_hosts, dim_listings, fact, raw,
    wide_listings,
)
from staymart.session import new_work_dir

# Allowed labels, exactly as stored.
ROOM_TYPES = ["Entire home/apt", "Private room", "Shared room", "Hotel room"]
SUPERHOST_FLAGS = ["t", "f"]
SENTIMENTS = ["positive", "neutral", "negative"]

# What a raw price should look like: '$', a digit, then digits or dots.
RAW_PRICE_PATTERN = r"^\$[0-9][0-9\.]+\z"

# Thresholds of the configured checks.
MIN_LISTINGS = 1000
PRICE_QUANTILE = 0.99
PRICE_QUANTILE_LO, PRICE_QUANTILE_HI = 50, 500
PRICE_MAX = 5000
AVG_PRICE_LO, AVG_PRICE_HI = 0, 10000
ROOM_TYPE_COUNT = 4

# Columns each dashboard result must carry.
DASHBOARD_COLUMNS = {
    "dashboard_price_summary": ["room_type", "avg_price", "n"],
    "dashboard_top_hosts": ["host_id", "host_name", "listings"],
    "dashboard_sentiment_share": ["moon_flag", "review_sentiment", "n", "total", "pct"],
}


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the allowed lists for room type, superhost flag and sentiment."""
    bindings = [
        ("dim_listings_cleansed", "room_type", dim_listings(spark, root), ROOM_TYPES),
        ("dim_hosts_cleansed", "is_superhost", dim_hosts(spark, root), SUPERHOST_FLAGS),
        ("fct_reviews", "review_sentiment", fact(spark, root), SENTIMENTS),
    ]
    parts = [q.check_accepted_values(df, col, values)
             .select(F.lit(rel).alias("relation"), F.lit(col).alias("column_name"), "value", "n")
             for rel, col, df, values in bindings]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


CHECK_ACCEPTED_VALUES_SQL = "WITH " + DIM_LISTINGS_CTE + ",\n" + DIM_HOSTS_CTE + ",\n" + FACT_CTE + """
SELECT 'dim_listings_cleansed' AS relation, 'room_type' AS column_name, room_type AS value, count(*) AS n
FROM dim_listings WHERE room_type NOT IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room') GROUP BY 3
UNION ALL
SELECT 'dim_hosts_cleansed', 'is_superhost', is_superhost, count(*) FROM dim_hosts
WHERE is_superhost NOT IN ('t', 'f') GROUP BY 3
UNION ALL
SELECT 'fct_reviews', 'review_sentiment', review_sentiment, count(*) FROM fact
WHERE review_sentiment NOT IN ('positive', 'neutral', 'negative') GROUP BY 3"""


def check_avg_price_range(spark: SparkSession, root: str) -> DataFrame:
    """Room types whose mean price lies outside [0, 10000]."""
    return q.check_values_between(agg.avg_price_by_room_type(dim_listings(spark, root)), "avg_price",
                                  AVG_PRICE_LO, AVG_PRICE_HI)


CHECK_AVG_PRICE_RANGE_SQL = "SELECT * FROM (" + dashboards.AVG_PRICE_BY_ROOM_TYPE_SQL + \
    ") WHERE avg_price < 0 OR avg_price > 10000"


def check_listing_host_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed listings whose host id names no host."""
    return q.check_relationships(dim_listings(spark, root), "host_id", dim_hosts(spark, root), "host_id") \
        .select("listing_id", "host_id")


CHECK_LISTING_HOST_RELATIONSHIP_SQL = "WITH " + DIM_LISTINGS_CTE + ",\n" + DIM_HOSTS_CTE + """
SELECT listing_id, host_id FROM dim_listings l
WHERE host_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_hosts h WHERE h.host_id = l.host_id)"""


def check_listing_row_count_equal(spark: SparkSession, root: str) -> DataFrame:
    """Both row counts when the wide listing table and raw listings differ."""
    return q.check_equal_row_count(wide_listings(spark, root), raw(spark, root, "listings"))


CHECK_LISTING_ROW_COUNT_EQUAL_SQL = "WITH " + WIDE_CTE + """
SELECT * FROM (SELECT (SELECT count(*) FROM wide) AS count_a, (SELECT count(*) FROM listings) AS count_b)
WHERE count_a <> count_b"""


def check_listings_no_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed listing rows with a NULL in any column."""
    return q.check_no_nulls(dim_listings(spark, root))


CHECK_LISTINGS_NO_NULLS_SQL = "WITH " + DIM_LISTINGS_CTE + """
SELECT * FROM dim_listings WHERE listing_id IS NULL OR listing_name IS NULL OR room_type IS NULL
  OR minimum_nights IS NULL OR host_id IS NULL OR price IS NULL OR created_at IS NULL OR updated_at IS NULL"""


def check_min_listing_count(spark: SparkSession, root: str, n: int = MIN_LISTINGS) -> DataFrame:
    """The listing count when it is below the expected minimum (a warning)."""
    return q.check_min_row_count(dim_listings(spark, root), n)


CHECK_MIN_LISTING_COUNT_SQL = "SELECT * FROM (SELECT count(*) AS cnt FROM listings) WHERE cnt < 1000"


def check_not_null_columns(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the five required columns, one row each, with pass/fail."""
    l = dim_listings(spark, root).agg(
        F.count_if(F.col("listing_id").isNull()).alias("a"), F.count_if(F.col("host_id").isNull()).alias("b"))
    h = dim_hosts(spark, root).agg(
        F.count_if(F.col("host_id").isNull()).alias("a"), F.count_if(F.col("host_name").isNull()).alias("b"))
    r = fact(spark, root).agg(F.count_if(F.col("reviewer_name").isNull()).alias("a"))
    stacked = "stack({n}, {pairs}) AS (relation, column_name, violations)"
    rows = (l.selectExpr(stacked.format(n=2, pairs="'dim_listings_cleansed', 'listing_id', a, "
                                                   "'dim_listings_cleansed', 'host_id', b"))
            .unionByName(h.selectExpr(stacked.format(n=2, pairs="'dim_hosts_cleansed', 'host_id', a, "
                                                              "'dim_hosts_cleansed', 'host_name', b")))
            .unionByName(r.selectExpr(stacked.format(n=1, pairs="'fct_reviews', 'reviewer_name', a"))))
    return rows.select("relation", "column_name", F.col("violations").cast("bigint").alias("violations"),
                       F.when(F.col("violations") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"))


CHECK_NOT_NULL_COLUMNS_SQL = "WITH " + DIM_LISTINGS_CTE + ",\n" + DIM_HOSTS_CTE + ",\n" + FACT_CTE + """,
c AS (
  SELECT 'dim_listings_cleansed' AS relation, 'listing_id' AS column_name,
         (SELECT count(*) FROM dim_listings WHERE listing_id IS NULL) AS violations
  UNION ALL SELECT 'dim_listings_cleansed', 'host_id', (SELECT count(*) FROM dim_listings WHERE host_id IS NULL)
  UNION ALL SELECT 'dim_hosts_cleansed', 'host_id', (SELECT count(*) FROM dim_hosts WHERE host_id IS NULL)
  UNION ALL SELECT 'dim_hosts_cleansed', 'host_name', (SELECT count(*) FROM dim_hosts WHERE host_name IS NULL)
  UNION ALL SELECT 'fct_reviews', 'reviewer_name', (SELECT count(*) FROM fact WHERE reviewer_name IS NULL))
SELECT relation, column_name, violations, CASE WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status FROM c"""


def check_positive_minimum_nights(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed listings whose minimum stay is at most 0 nights."""
    return q.check_positive(dim_listings(spark, root), "minimum_nights").select("listing_id", "minimum_nights")


CHECK_POSITIVE_MINIMUM_NIGHTS_SQL = "WITH " + DIM_LISTINGS_CTE + """
SELECT listing_id, minimum_nights FROM dim_listings WHERE minimum_nights <= 0"""


def check_price_max(spark: SparkSession, root: str) -> DataFrame:
    """The highest price, when above 5,000 (a warning)."""
    return q.check_max_between(wide_listings(spark, root), "price", None, PRICE_MAX)


CHECK_PRICE_MAX_SQL = "WITH " + WIDE_CTE + """
SELECT * FROM (SELECT max(price) AS max_value FROM wide) WHERE max_value > 5000"""


def check_price_quantile(spark: SparkSession, root: str) -> DataFrame:
    """The 99th-percentile price, when outside 50 to 500."""
    return q.check_quantile_between(wide_listings(spark, root), "price", PRICE_QUANTILE,
                                    PRICE_QUANTILE_LO, PRICE_QUANTILE_HI)


CHECK_PRICE_QUANTILE_SQL = "WITH " + WIDE_CTE + """
SELECT * FROM (SELECT quantile_cont(CAST(price AS DOUBLE), 0.99) AS quantile_value FROM wide)
WHERE quantile_value < 50 OR quantile_value > 500"""


def check_price_type(spark: SparkSession, root: str) -> DataFrame:
    """A row when the wide listing table's price is not a decimal; reads no rows."""
    return q.check_column_type(spark, wide_listings(spark, root).schema, "price", "decimal")


CHECK_PRICE_TYPE_SQL = """SELECT * FROM (VALUES (NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR))
  AS t(column_name, expected, actual) WHERE false"""


def check_raw_price_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Raw listing prices that do not look like a dollar amount."""
    return q.check_regex(raw(spark, root, "listings"), "price", RAW_PRICE_PATTERN).select("id", "price")


CHECK_RAW_PRICE_PATTERN_SQL = r"""SELECT id, price FROM listings
WHERE price IS NOT NULL AND NOT regexp_full_match(price, '\$[0-9][0-9\.]+')"""


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard results that are empty or lack a required column."""
    results = {
        "dashboard_price_summary": (dashboards.dashboard_price_summary(spark, root),
                                    DASHBOARD_COLUMNS["dashboard_price_summary"]),
        "dashboard_top_hosts": (dashboards.dashboard_top_hosts(spark, root),
                                DASHBOARD_COLUMNS["dashboard_top_hosts"]),
        "dashboard_sentiment_share": (fullmoon.dashboard_sentiment_share(spark, root),
                                      DASHBOARD_COLUMNS["dashboard_sentiment_share"]),
    }
    return q.check_required_columns(spark, results)


CHECK_REQUIRED_COLUMNS_SQL = """SELECT * FROM (VALUES (NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR))
  AS t(result_name, column_name, problem) WHERE false"""


def check_review_listing_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Review-fact rows whose listing id names no cleansed listing."""
    return q.check_relationships(fact(spark, root), "listing_id", dim_listings(spark, root), "listing_id") \
        .select("review_id", "listing_id", "review_date")


CHECK_REVIEW_LISTING_RELATIONSHIP_SQL = "WITH " + FACT_CTE + """
SELECT review_id, listing_id, review_date FROM fact f
WHERE listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.id = f.listing_id)"""


def check_review_temporal_order(spark: SparkSession, root: str) -> DataFrame:
    """Reviews dated at or before the creation of their listing."""
    listings = dim_listings(spark, root).select("listing_id", "created_at")
    reviews = fact(spark, root).select("review_id", "listing_id", "review_date")
    return q.check_temporal_order(listings, reviews, "listing_id", "created_at", "review_date") \
        .select("review_id", "listing_id", "created_at", "review_date")


CHECK_REVIEW_TEMPORAL_ORDER_SQL = "WITH " + FACT_CTE + """
SELECT f.review_id, f.listing_id, l.created_at, f.review_date
FROM fact f JOIN listings l ON f.listing_id = l.id WHERE l.created_at >= f.review_date"""


def check_room_type_distinct_count(spark: SparkSession, root: str, n: int = ROOM_TYPE_COUNT) -> DataFrame:
    """The number of distinct raw room types, when it is not four."""
    return q.check_distinct_count(raw(spark, root, "listings"), "room_type", n)


CHECK_ROOM_TYPE_DISTINCT_COUNT_SQL = """SELECT * FROM (SELECT count(DISTINCT room_type) AS distinct_count FROM listings)
WHERE distinct_count <> 4"""


def check_unique_ids(spark: SparkSession, root: str) -> DataFrame:
    """Listing and host ids that occur more than once in their dimensions."""
    l = q.check_unique(dim_listings(spark, root), "listing_id").select(
        F.lit("dim_listings_cleansed").alias("relation"), F.col("value").alias("id_value"), "n")
    h = q.check_unique(dim_hosts(spark, root), "host_id").select(
        F.lit("dim_hosts_cleansed").alias("relation"), F.col("value").alias("id_value"), "n")
    return l.unionByName(h)


CHECK_UNIQUE_IDS_SQL = """SELECT 'dim_listings_cleansed' AS relation, id AS id_value, count(*) AS n
FROM listings WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'dim_hosts_cleansed', id, count(*) FROM hosts WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) > 1"""


def configured_checks(spark: SparkSession, root: str) -> list[q.Check]:
    """The 24 configured checks over tables derived from the raw sources."""
    return bind_checks(spark, {
        "raw_listings": lambda: raw(spark, root, "listings"),
        "dim_listings_cleansed": lambda: dim_listings(spark, root),
        "dim_hosts_cleansed": lambda: dim_hosts(spark, root),
        "dim_listings_w_hosts": lambda: wide_listings(spark, root),
        "fct_reviews": lambda: fact(spark, root),
    })


def bind_checks(spark: SparkSession, tables: dict) -> list[q.Check]:
    """The 24 configured checks bound to table providers, with severities.

    ``tables`` maps raw_listings, dim_listings_cleansed, dim_hosts_cleansed,
    dim_listings_w_hosts, fct_reviews and optionally avg_price_by_room_type
    to functions returning DataFrames,
    so the same checks run over lazily derived or over stored tables.
    """
    raw_l, L, H = tables["raw_listings"], tables["dim_listings_cleansed"], tables["dim_hosts_cleansed"]
    W, R = tables["dim_listings_w_hosts"], tables["fct_reviews"]
    A = tables.get("avg_price_by_room_type") or (lambda: agg.avg_price_by_room_type(L()))
    return [
        q.Check("raw_listings_room_type_distinct_count", "raw_listings",
                lambda: q.check_distinct_count(raw_l(), "room_type", ROOM_TYPE_COUNT)),
        q.Check("raw_listings_price_pattern", "raw_listings",
                lambda: q.check_regex(raw_l(), "price", RAW_PRICE_PATTERN)),
        q.Check("dim_listings_min_row_count", "dim_listings_cleansed",
                lambda: q.check_min_row_count(L(), MIN_LISTINGS), severity="warn"),
        q.Check("dim_listings_listing_id_not_null", "dim_listings_cleansed", lambda: q.check_not_null(L(), "listing_id")),
        q.Check("dim_listings_listing_id_unique", "dim_listings_cleansed", lambda: q.check_unique(L(), "listing_id")),
        q.Check("dim_listings_host_id_not_null", "dim_listings_cleansed", lambda: q.check_not_null(L(), "host_id")),
        q.Check("dim_listings_host_id_relationship", "dim_listings_cleansed",
                lambda: q.check_relationships(L(), "host_id", H(), "host_id"), needs=["dim_hosts_cleansed"]),
        q.Check("dim_listings_room_type_accepted", "dim_listings_cleansed",
                lambda: q.check_accepted_values(L(), "room_type", ROOM_TYPES)),
        q.Check("dim_listings_minimum_nights_positive", "dim_listings_cleansed",
                lambda: q.check_positive(L(), "minimum_nights")),
        q.Check("dim_listings_minimum_nights_at_least_one", "dim_listings_cleansed",
                lambda: q.check_below(L(), "minimum_nights", 1)),
        q.Check("dim_listings_no_nulls", "dim_listings_cleansed", lambda: q.check_no_nulls(L())),
        q.Check("dim_hosts_host_id_not_null", "dim_hosts_cleansed", lambda: q.check_not_null(H(), "host_id")),
        q.Check("dim_hosts_host_id_unique", "dim_hosts_cleansed", lambda: q.check_unique(H(), "host_id")),
        q.Check("dim_hosts_host_name_not_null", "dim_hosts_cleansed", lambda: q.check_not_null(H(), "host_name")),
        q.Check("dim_hosts_is_superhost_accepted", "dim_hosts_cleansed",
                lambda: q.check_accepted_values(H(), "is_superhost", SUPERHOST_FLAGS)),
        q.Check("dim_listings_w_hosts_row_count_equal", "dim_listings_w_hosts",
                lambda: q.check_equal_row_count(W(), raw_l()), needs=["raw_listings"]),
        q.Check("dim_listings_w_hosts_price_type", "dim_listings_w_hosts",
                lambda: q.check_column_type(spark, W().schema, "price", "decimal")),
        q.Check("dim_listings_w_hosts_price_quantile", "dim_listings_w_hosts",
                lambda: q.check_quantile_between(W(), "price", PRICE_QUANTILE, PRICE_QUANTILE_LO, PRICE_QUANTILE_HI)),
        q.Check("dim_listings_w_hosts_price_max", "dim_listings_w_hosts",
                lambda: q.check_max_between(W(), "price", None, PRICE_MAX), severity="warn"),
        q.Check("avg_price_by_room_type_range", "avg_price_by_room_type",
                lambda: q.check_values_between(A(), "avg_price", AVG_PRICE_LO, AVG_PRICE_HI)),
        q.Check("fct_reviews_listing_id_relationship", "fct_reviews",
                lambda: q.check_relationships(R(), "listing_id", L(), "listing_id"),
                needs=["dim_listings_cleansed"]),
        q.Check("fct_reviews_reviewer_name_not_null", "fct_reviews", lambda: q.check_not_null(R(), "reviewer_name")),
        q.Check("fct_reviews_sentiment_accepted", "fct_reviews",
                lambda: q.check_accepted_values(R(), "review_sentiment", SENTIMENTS)),
        q.Check("fct_reviews_created_before_review", "fct_reviews",
                lambda: q.check_temporal_order(L().select("listing_id", "created_at"), R(), "listing_id",
                                               "created_at", "review_date"), needs=["dim_listings_cleansed"]),
    ]


def run_data_checks(spark: SparkSession, root: str, failures_dir: str | None = None) -> DataFrame:
    """Run the 24 configured checks; store each one's failing rows; report per check."""
    failures_dir = failures_dir or new_work_dir(spark, "check_failures")
    return q.run_checks(spark, configured_checks(spark, root), failures_dir)
