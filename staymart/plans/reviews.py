"""Review activity and delivery reports: per-listing summaries, monthly trends,
text profiles, redelivered rows, key collisions, arrival lag and freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.functions.columns import clean_label, is_blank_text, whole_seconds_between
from staymart.operators.aggregates import median_from_counts, value_counts
from staymart.plans.common import FACT_CTE, fact, raw

POSITIVE = "positive"

# Reviews landing more than 48 hours after they were written count as late.
LATE_AFTER_SECONDS = 48 * 3600

# The review source warns when its newest review is more than an hour old.
FRESHNESS_WARN_SECONDS = 3600
# Default measuring time of the freshness check.
FRESHNESS_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)


def listing_review_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per listing in the fact: counts, first and last review, positive share, known or not.

    The fact is aggregated per listing first; only the per-listing rows meet
    the distinct listing ids, so a hot listing never skews the join.
    """
    per_listing = fact(spark, root).groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
        F.count("review_sentiment").alias("labelled"),
        F.count_if(clean_label(F.col("review_sentiment")) == POSITIVE).alias("positive"))
    known = raw(spark, root, "listings").select(F.col("id").alias("listing_id")).distinct() \
        .withColumn("known_listing", F.lit(True))
    return per_listing.join(known, "listing_id", "left").select(
        "listing_id", "reviews", "first_review", "last_review", "labelled",
        F.col("positive").cast("bigint").alias("positive"),
        F.try_divide(F.col("positive").cast("double"), F.col("labelled").cast("double")).alias("positive_share"),
        F.coalesce(F.col("known_listing"), F.lit(False)).alias("known_listing"))


LISTING_REVIEW_SUMMARY_SQL = "WITH " + FACT_CTE + """,
ids AS (SELECT DISTINCT id FROM listings)
SELECT f.listing_id, count(*) AS reviews, min(review_date) AS first_review, max(review_date) AS last_review,
       count(review_sentiment) AS labelled,
       CAST(count(*) FILTER (WHERE lower(trim(review_sentiment, ' ')) = 'positive') AS BIGINT) AS positive,
       CASE WHEN count(review_sentiment) > 0 THEN
         count(*) FILTER (WHERE lower(trim(review_sentiment, ' ')) = 'positive') / count(review_sentiment) END
         AS positive_share,
       bool_or(ids.id IS NOT NULL) AS known_listing
FROM fact f LEFT JOIN ids ON f.listing_id = ids.id GROUP BY 1"""


def monthly_sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly review volume and sentiment mix; shares sum to 1 per month."""
    counts = (fact(spark, root)
              .where(F.col("review_date").isNotNull() & F.col("review_sentiment").isNotNull())
              .groupBy(F.trunc("review_date", "month").alias("review_month"),
                       clean_label(F.col("review_sentiment")).alias("review_sentiment"))
              .agg(F.count(F.lit(1)).alias("n")))
    month_total = F.sum("n").over(Window.partitionBy("review_month"))
    return counts.withColumn("share", F.col("n").cast("double") / month_total.cast("double"))


MONTHLY_SENTIMENT_TREND_SQL = "WITH " + FACT_CTE + """,
c AS (SELECT CAST(date_trunc('month', review_date) AS DATE) AS review_month,
             lower(trim(review_sentiment, ' ')) AS review_sentiment, count(*) AS n
      FROM fact WHERE review_date IS NOT NULL AND review_sentiment IS NOT NULL GROUP BY 1, 2)
SELECT review_month, review_sentiment, n, n / sum(n) OVER (PARTITION BY review_month) AS share FROM c"""


REVIEW_COLUMNS = ["listing_id", "date", "reviewer_name", "comments", "sentiment"]


def redelivered_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Raw reviews delivered more than once, exactly or with a later load time."""
    return (raw(spark, root, "reviews").groupBy(*REVIEW_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("loaded_at").alias("loads"),
                 F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("copies") >= 2))


REDELIVERED_REVIEWS_SQL = """SELECT listing_id, date, reviewer_name, comments, sentiment, count(*) AS copies,
       count(DISTINCT loaded_at) AS loads, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM reviews GROUP BY ALL HAVING count(*) >= 2"""


def review_text_profile(spark: SparkSession, root: str) -> DataFrame:
    """Text length and blank-text counts per normalised sentiment label."""
    f = fact(spark, root)
    length = F.char_length("review_text")
    return f.groupBy(clean_label(F.col("review_sentiment")).alias("review_sentiment")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_blank_text(F.col("review_text"))).alias("blank_texts"),
        F.avg(length).alias("avg_chars"),
        F.max(length).cast("bigint").alias("max_chars"))


REVIEW_TEXT_PROFILE_SQL = "WITH " + FACT_CTE + r"""
SELECT lower(trim(review_sentiment, ' ')) AS review_sentiment, count(*) AS n,
       CAST(count(*) FILTER (WHERE regexp_full_match(review_text, '[\s\x{0B}\x{85}\pZ]*')) AS BIGINT) AS blank_texts,
       avg(length(review_text)) AS avg_chars, CAST(max(length(review_text)) AS BIGINT) AS max_chars
FROM fact GROUP BY 1"""

FACT_VALUE_COLUMNS = ["listing_id", "review_date", "reviewer_name", "review_text", "review_sentiment"]


def review_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Review keys held by several fact rows, with the number of distinct variants.

    Counted in two aggregation steps (per key and variant, then per key), both
    combined map-side, so no key's rows are ever gathered in one place. A digest
    stands for the values of a variant, so no text is shuffled.
    """
    values = F.to_json(F.array(*[F.col(c).cast("string") for c in FACT_VALUE_COLUMNS]))
    per_variant = fact(spark, root).groupBy("review_id", F.md5(values).alias("variant")).agg(F.count(F.lit(1)).alias("c"))
    return (per_variant.groupBy("review_id")
            .agg(F.sum("c").cast("bigint").alias("n"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("n") >= 2))


REVIEW_KEY_COLLISIONS_SQL = "WITH " + FACT_CTE + """,
v AS (SELECT review_id, listing_id, review_date, reviewer_name, review_text, review_sentiment, count(*) AS c
      FROM fact GROUP BY ALL)
SELECT review_id, CAST(sum(c) AS BIGINT) AS n, count(*) AS variants FROM v GROUP BY 1 HAVING sum(c) >= 2"""


def review_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per review month: reviews, late arrivals, median and greatest landing lag.

    Lags in seconds can take millions of distinct values per month, so the
    exact median is found from per-(month, lag) counts walked in order rather
    than from an in-memory map of all values.
    """
    reviews = raw(spark, root, "reviews").where(F.col("date").isNotNull())
    lag = whole_seconds_between(F.col("date"), F.col("loaded_at"))
    rows = reviews.select(F.trunc("date", "month").alias("review_month"), lag.alias("lag"))
    counts = value_counts(rows, ["review_month"], "lag")
    stats = counts.groupBy("review_month").agg(
        F.sum("_n").alias("reviews"),
        F.sum(F.when(F.col("lag") > LATE_AFTER_SECONDS, F.col("_n")).otherwise(0)).alias("late_reviews"),
        F.max("lag").alias("max_lag_seconds"))
    medians = median_from_counts(counts, ["review_month"], "lag", "median_lag_seconds")
    return stats.join(medians, "review_month", "left").select(
        "review_month", F.col("reviews").cast("bigint").alias("reviews"),
        F.col("late_reviews").cast("bigint").alias("late_reviews"), "median_lag_seconds", "max_lag_seconds")


REVIEW_ARRIVAL_LAG_SQL = """WITH r AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS review_month,
         CAST(trunc((epoch_us(loaded_at) - epoch_us(date)) / 1000000.0) AS BIGINT) AS lag
  FROM reviews WHERE date IS NOT NULL)
SELECT review_month, count(*) AS reviews, CAST(count(*) FILTER (WHERE lag > 172800) AS BIGINT) AS late_reviews,
       quantile_cont(lag, 0.5) AS median_lag_seconds, max(lag) AS max_lag_seconds
FROM r GROUP BY 1"""


def source_freshness(df: DataFrame, time_col: str, as_of: dt.datetime, warn_after_seconds: int,
                     error_after_seconds: int | None = None) -> DataFrame:
    """(max_loaded_at, age_seconds, status) of a source's newest row at ``as_of``.

    status is 'pass' within the warning limit, 'warn' beyond it, or 'error'
    beyond the optional error limit. A source without any time takes the
    worst configured status.
    """
    at = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    newest = df.agg(F.max(time_col).alias("max_loaded_at"))
    age = whole_seconds_between(F.col("max_loaded_at"), at)
    worst = "error" if error_after_seconds is not None else "warn"
    status = F.when(F.col("age_seconds").isNull(), F.lit(worst))
    if error_after_seconds is not None:
        status = status.when(F.col("age_seconds") > error_after_seconds, F.lit("error"))
    status = status.when(F.col("age_seconds") > warn_after_seconds, F.lit("warn")).otherwise(F.lit("pass"))
    return newest.withColumn("age_seconds", age).withColumn("status", status)


def review_source_freshness(spark: SparkSession, root: str, as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    """Freshness of the raw reviews by review time, graded against one hour."""
    return source_freshness(raw(spark, root, "reviews"), "date", as_of, FRESHNESS_WARN_SECONDS)


REVIEW_SOURCE_FRESHNESS_SQL = """WITH m AS (SELECT max(date) AS max_loaded_at FROM reviews),
a AS (SELECT max_loaded_at,
             CAST(trunc((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max_loaded_at)) / 1000000.0) AS BIGINT)
               AS age_seconds FROM m)
SELECT max_loaded_at, age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 3600 THEN 'warn' ELSE 'pass' END AS status FROM a"""


# Last month of the review velocity report.
LAST_MONTH = dt.date(2026, 6, 1)


def listing_review_velocity(spark: SparkSession, root: str, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Reviews per listing and month from its creation on, to spot listings that stop receiving reviews.

    Reviews are counted per listing and month before they meet the listings, so
    a hot listing brings no more rows than it has months.
    """
    last = F.lit(last_month.replace(day=1))
    created = raw(spark, root, "listings").groupBy(F.col("id").alias("listing_id")).agg(
        F.trunc(F.min("created_at"), "month").alias("first"))
    months = created.where(F.col("first") <= last).select(
        "listing_id", F.posexplode(F.sequence("first", last, F.expr("interval 1 month"))).alias("before", "review_month"))
    counts = (fact(spark, root).groupBy("listing_id", F.trunc("review_date", "month").alias("review_month"))
              .agg(F.count(F.lit(1)).alias("counted")))
    so_far = Window.partitionBy("listing_id").orderBy("review_month").rowsBetween(Window.unboundedPreceding, 0)
    month_no = F.col("before") + 1
    last_active = F.max(F.when(F.col("counted") > 0, month_no)).over(so_far)
    return months.join(counts, ["listing_id", "review_month"], "left").select(
        "listing_id", "review_month", F.coalesce("counted", F.lit(0)).alias("reviews"),
        (F.coalesce(F.sum("counted").over(so_far), F.lit(0)) / month_no).alias("reviews_per_month"),
        (month_no - F.coalesce(last_active, F.lit(0))).cast("bigint").alias("quiet_months"))


LISTING_REVIEW_VELOCITY_SQL = """WITH l AS (
  SELECT id, CAST(date_trunc('month', min(created_at)) AS DATE) AS first FROM listings GROUP BY 1),
m AS (SELECT id, first, CAST(unnest(generate_series(first, DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS review_month
      FROM l WHERE first <= DATE '2026-06-01'),
r AS (SELECT listing_id, CAST(date_trunc('month', date) AS DATE) AS review_month, count(*) AS n
      FROM reviews WHERE comments IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2),
c AS (SELECT m.*, coalesce(n, 0) AS n, date_diff('month', first, m.review_month) + 1 AS k
      FROM m LEFT JOIN r ON m.id = r.listing_id AND m.review_month = r.review_month)
SELECT id AS listing_id, review_month, n AS reviews,
       sum(n) OVER w / k AS reviews_per_month,
       k - coalesce(max(CASE WHEN n > 0 THEN k END) OVER w, 0) AS quiet_months
FROM c WINDOW w AS (PARTITION BY id ORDER BY review_month)"""
