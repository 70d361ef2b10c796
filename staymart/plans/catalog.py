"""What SQL users and operators look up: published views, date ranges of the
sources, price quantiles over export days, and the checks of one relation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.functions.columns import PLAIN_DECIMAL, PRICE_TYPE
from staymart.operators import checks as q
from staymart.operators.price_days import add_new_days, rolling_quantiles, stored_days
from staymart.operators.staging import ANONYMOUS_HOST
from staymart.plans.checks import MIN_LISTINGS, ROOM_TYPES, SENTIMENTS, SUPERHOST_FLAGS
from staymart.plans.common import DIM_HOSTS_CTE, DIM_LISTINGS_CTE, dim_hosts, dim_listings, fact, raw
from staymart.session import join_path, new_work_dir, table_path
from staymart.sources.footers import date_ranges

SOURCES = ["hosts", "listings", "reviews", "listing_extracts", "host_extracts", "full_moon_dates"]

# The published views; {listings} and {hosts} stand for the folders of the sources.
LISTINGS_VIEW = rf"""SELECT id AS listing_id, name AS listing_name, room_type, if(minimum_nights = 0, 1, minimum_nights) AS minimum_nights, host_id,
  CASE WHEN trim(replace(price, '$', '')) RLIKE r'{PLAIN_DECIMAL}' THEN try_cast(trim(replace(price, '$', '')) AS {PRICE_TYPE}) END AS price,
  created_at, updated_at FROM parquet.`{{listings}}`"""
HOSTS_VIEW = f"""SELECT id AS host_id, coalesce(name, '{ANONYMOUS_HOST}') AS host_name, is_superhost, created_at, updated_at
  FROM parquet.`{{hosts}}`"""
VIEWS = {
    "dim_listings_cleansed": LISTINGS_VIEW,
    "dim_hosts_cleansed": HOSTS_VIEW,
    "avg_price_by_room_type": f"SELECT room_type, avg(price) AS avg_price FROM ({LISTINGS_VIEW}) GROUP BY room_type",
}


def publish_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish three views in the catalog's current database and count what they hold.

    They store no rows. Being defined by SQL text, they list the sources' files
    anew for every query, so rows delivered later are found.
    """
    folders = {name: table_path(root, name).replace("`", "``") for name in ("listings", "hosts")}
    counts = []
    for name, text in VIEWS.items():
        for source, folder in folders.items():
            text = text.replace(f"{{{source}}}", folder)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {text}")
        view = spark.table(name)
        filled = view.agg(F.count("*").alias("n"), *[F.count(c).alias(c) for c in view.columns])
        counts.append(filled.select(F.lit(name).alias("view_name"), "n", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("filled")) for c in view.columns])).alias("c"))
            .select("view_name", "c.column_name", "n", "c.filled"))
    return reduce(DataFrame.unionByName, counts)


PUBLISH_VIEWS_SQL = "WITH " + DIM_LISTINGS_CTE + ",\n" + DIM_HOSTS_CTE + """,
prices AS (SELECT room_type, avg(price) AS avg_price FROM dim_listings GROUP BY 1),
counted AS (
  SELECT 'dim_listings_cleansed' AS view_name, unnest(['listing_id', 'listing_name', 'room_type', 'minimum_nights', 'host_id', 'price',
         'created_at', 'updated_at']) AS column_name, count(*) AS n, unnest([count(listing_id), count(listing_name), count(room_type),
         count(minimum_nights), count(host_id), count(price), count(created_at), count(updated_at)]) AS filled FROM dim_listings
  UNION ALL SELECT 'dim_hosts_cleansed', unnest(['host_id', 'host_name', 'is_superhost', 'created_at', 'updated_at']), count(*),
         unnest([count(host_id), count(host_name), count(is_superhost), count(created_at), count(updated_at)]) FROM dim_hosts
  UNION ALL SELECT 'avg_price_by_room_type', unnest(['room_type', 'avg_price']), count(*), unnest([count(room_type), count(avg_price)]) FROM prices)
SELECT * FROM counted"""


def source_date_ranges(spark: SparkSession, root: str) -> DataFrame:
    """How far every date and time column of every source reaches, from file footers."""
    parts = [date_ranges(spark, table_path(root, name)).select(F.lit(name).alias("table_name"), "column_name", "n", "nulls", "oldest", "newest")
             for name in SOURCES]
    return reduce(DataFrame.unionByName, parts)


def price_quantiles_over_days(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Price quantiles of the listing feed for each export day and the week up to it."""
    target = target or join_path(new_work_dir(spark, "warehouse"), "listing_price_days")
    add_new_days(spark, raw(spark, root, "listing_extracts"), target)
    return rolling_quantiles(stored_days(spark, target), (1, 7)).select("extract_day", "window_days", "n_priced", "p50", "p90", "p99")


def relation_checks(spark: SparkSession, root: str) -> dict[str, tuple]:
    """For each relation its rows, the conditions that no row may meet, and other
    checks as functions that return violations."""
    listings, hosts, reviews = (lambda make=make: make(spark, root) for make in (dim_listings, dim_hosts, fact))
    known_host = lambda: q.check_relationships(listings(), "host_id", hosts(), "host_id")
    known_listing = lambda: q.check_relationships(reviews(), "listing_id", listings(), "listing_id")
    in_order = lambda: q.check_temporal_order(listings().select("listing_id", "created_at"), reviews(), "listing_id", "created_at", "review_date")
    nights, missing = F.col("minimum_nights"), lambda name: F.col(name).isNull()
    return {
        "dim_listings_cleansed": (listings, {
            "not_null_listing_id": missing("listing_id"), "not_null_host_id": missing("host_id"),
            "positive_minimum_nights": nights <= 0, "minimum_nights_at_least_1": nights < 1,
            "no_nulls": reduce(lambda a, b: a | b, map(missing, listings().columns)),
        }, {
            "min_row_count": lambda: q.check_min_row_count(listings(), MIN_LISTINGS),
            "unique_listing_id": lambda: q.check_unique(listings(), "listing_id"),
            "accepted_room_type": lambda: q.check_accepted_values(listings(), "room_type", ROOM_TYPES),
            "known_host_id": known_host, "known_review_listing": known_listing, "review_after_creation": in_order,
        }),
        "dim_hosts_cleansed": (hosts, {"not_null_host_id": missing("host_id"), "not_null_host_name": missing("host_name")}, {
            "unique_host_id": lambda: q.check_unique(hosts(), "host_id"),
            "accepted_is_superhost": lambda: q.check_accepted_values(hosts(), "is_superhost", SUPERHOST_FLAGS),
            "known_host_id": known_host,
        }),
        "fct_reviews": (reviews, {"not_null_reviewer_name": missing("reviewer_name")}, {
            "accepted_review_sentiment": lambda: q.check_accepted_values(reviews(), "review_sentiment", SENTIMENTS),
            "known_review_listing": known_listing, "review_after_creation": in_order,
        }),
    }


def check_one_relation(spark: SparkSession, root: str, relation: str = "dim_listings_cleansed", failures_dir: str | None = None) -> DataFrame:
    """Run the checks that read one relation and store the rows that fail.

    All conditions on single rows are counted in one pass over the relation; rows
    are written only for the conditions that some row meets.
    """
    rows, conditions, others = relation_checks(spark, root)[relation]
    counts = q.count_violations(rows(), conditions)
    failing = [q.Check(name, relation, lambda c=condition: rows().where(c)) for name, condition in conditions.items() if counts[name]]
    failing += [q.Check(name, relation, make, "warn" if name == "min_row_count" else "error") for name, make in others.items()]
    passed = [(name, "error", 0, "pass") for name in conditions if not counts[name]]
    report = q.run_checks(spark, failing, failures_dir or new_work_dir(spark, "check_failures"))
    status = F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity")).alias("status")
    return report.select("check_name", "severity", "failures", status).unionByName(spark.createDataFrame(
        passed, "check_name string, severity string, failures bigint, status string"))


CHECK_ONE_RELATION_SQL = "WITH " + DIM_LISTINGS_CTE + """,
r AS (SELECT * FROM reviews WHERE comments IS NOT NULL),
counted AS (
  SELECT 'min_row_count' AS check_name, CAST(count(*) < 1000 AS BIGINT) AS failures FROM dim_listings
  UNION ALL SELECT 'unique_listing_id', count(*) FROM (SELECT listing_id FROM dim_listings GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'accepted_room_type', count(DISTINCT room_type) FROM dim_listings
    WHERE room_type NOT IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room')
  UNION ALL SELECT 'not_null_listing_id', count(*) FROM dim_listings WHERE listing_id IS NULL
  UNION ALL SELECT 'not_null_host_id', count(*) FROM dim_listings WHERE host_id IS NULL
  UNION ALL SELECT 'known_host_id', count(*) FROM dim_listings WHERE host_id NOT IN (SELECT id FROM hosts)
  UNION ALL SELECT 'positive_minimum_nights', count(*) FROM dim_listings WHERE minimum_nights < 1
  UNION ALL SELECT 'minimum_nights_at_least_1', count(*) FROM dim_listings WHERE minimum_nights < 1
  UNION ALL SELECT 'no_nulls', count(*) FROM dim_listings WHERE listing_name IS NULL OR room_type IS NULL OR minimum_nights IS NULL
    OR host_id IS NULL OR price IS NULL OR created_at IS NULL OR updated_at IS NULL
  UNION ALL SELECT 'review_after_creation', count(*) FROM r JOIN dim_listings l ON l.listing_id = r.listing_id WHERE l.created_at >= r.date
  UNION ALL SELECT 'known_review_listing', count(*) FROM r WHERE listing_id NOT IN (SELECT id FROM listings))
SELECT check_name, CASE check_name WHEN 'min_row_count' THEN 'warn' ELSE 'error' END AS severity, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN check_name = 'min_row_count' THEN 'warn' ELSE 'error' END AS status FROM counted"""
