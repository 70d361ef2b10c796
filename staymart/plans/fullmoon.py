"""Does review sentiment differ on the day after a full moon?

The review mart flags each review written on the day after a full-moon date.
These jobs count, share, pivot and test the sentiment on those days against
all others, and look at it by room type, by year and by lunar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.functions.columns import clean_label
from staymart.operators import aggregates as agg
from staymart.operators.joins import FULL_MOON, NOT_FULL_MOON
from staymart.plans.common import LABELLED_CTE, MART_CTE, calendar, fact, mart, raw
from staymart.session import join_path, new_work_dir
from staymart.sources.raw import require_raw_schemas
from staymart.sources.tables import read_current, replace_table


def fullmoon_sentiment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per full-moon flag and raw sentiment label, NULL labels kept."""
    return agg.sentiment_counts(mart(spark, root))


FULLMOON_SENTIMENT_COUNTS_SQL = "WITH " + MART_CTE + """
SELECT is_full_moon, review_sentiment, count(*) AS reviews
FROM mart GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"""


def build_fullmoon_review_mart(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the review mart (fact columns plus is_full_moon), replacing the old one."""
    require_raw_schemas(spark, root, "reviews")
    target = target or join_path(new_work_dir(spark, "mart"), "mart_fullmoon_reviews")
    replace_table(mart(spark, root), target)
    return read_current(spark, target)


BUILD_FULLMOON_REVIEW_MART_SQL = "WITH " + MART_CTE + "\nSELECT * FROM mart"


def dashboard_sentiment_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each normalised sentiment within full-moon and other reviews."""
    return agg.sentiment_share(mart(spark, root))


DASHBOARD_SENTIMENT_SHARE_SQL = "WITH " + LABELLED_CTE + """,
counts AS (SELECT moon_flag, review_sentiment, count(*) AS n FROM labelled GROUP BY 1, 2)
SELECT moon_flag, review_sentiment, n, CAST(sum(n) OVER (PARTITION BY moon_flag) AS BIGINT) AS total,
       n / sum(n) OVER (PARTITION BY moon_flag) AS pct
FROM counts ORDER BY 1, 2"""


def sentiment_share_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment by flag table of percentage shares, rounded to 2 places."""
    return agg.sentiment_share_pivot(agg.sentiment_share(mart(spark, root)))


SENTIMENT_SHARE_PIVOT_SQL = "WITH " + LABELLED_CTE + """,
counts AS (SELECT moon_flag, review_sentiment, count(*) AS n FROM labelled GROUP BY 1, 2),
share AS (SELECT moon_flag, review_sentiment, n / sum(n) OVER (PARTITION BY moon_flag) AS pct FROM counts)
SELECT review_sentiment,
       coalesce(max(CASE WHEN moon_flag = 'full moon' THEN round_even(pct * 100, 2) END), 0.0) AS full_moon,
       coalesce(max(CASE WHEN moon_flag = 'not full moon' THEN round_even(pct * 100, 2) END), 0.0) AS not_full_moon
FROM share GROUP BY 1 ORDER BY 1"""


def sentiment_count_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment by flag contingency table of review counts."""
    return agg.sentiment_count_pivot(mart(spark, root))


SENTIMENT_COUNT_PIVOT_SQL = "WITH " + LABELLED_CTE + """
SELECT review_sentiment,
       CAST(count(*) FILTER (WHERE moon_flag = 'full moon') AS BIGINT) AS full_moon,
       CAST(count(*) FILTER (WHERE moon_flag = 'not full moon') AS BIGINT) AS not_full_moon
FROM labelled GROUP BY 1 ORDER BY 1"""


def fullmoon_sentiment_ztest(spark: SparkSession, root: str) -> DataFrame:
    """Pooled z-test of the positive rate, day after a full moon against the rest."""
    return agg.fullmoon_ztest(mart(spark, root))


ZTEST_SELECT = """SELECT x1, n1, x2, n2, x1 / n1 AS p1, x2 / n2 AS p2,
       CASE WHEN se > 0 THEN (x1 / n1 - x2 / n2) / se END AS z,
       CASE WHEN se > 0 THEN abs((x1 / n1 - x2 / n2) / se) > 1.96 END AS significant
FROM (SELECT *, sqrt(((x1 + x2) / (n1 + n2)) * (1 - (x1 + x2) / (n1 + n2)) * (1.0 / n1 + 1.0 / n2)) AS se
      FROM g WHERE n1 > 0 AND n2 > 0)"""

FULLMOON_SENTIMENT_ZTEST_SQL = "WITH " + LABELLED_CTE + """,
g AS (SELECT CAST(count(*) FILTER (WHERE moon_flag = 'full moon' AND review_sentiment = 'positive') AS BIGINT) AS x1,
             CAST(count(*) FILTER (WHERE moon_flag = 'full moon') AS BIGINT) AS n1,
             CAST(count(*) FILTER (WHERE moon_flag = 'not full moon' AND review_sentiment = 'positive') AS BIGINT) AS x2,
             CAST(count(*) FILTER (WHERE moon_flag = 'not full moon') AS BIGINT) AS n2
      FROM labelled)
""" + ZTEST_SELECT


def _positive() -> F.Column:
    return clean_label(F.col("review_sentiment")) == F.lit(agg.POSITIVE)


def fullmoon_sentiment_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    """Positive rate after full moons against other days, per room type of the listing.

    Reviews are first reduced to counts per (listing, flag) - one row per
    listing and flag however hot the listing - and only those counts meet the
    listings' distinct room types in the join.
    """
    labelled = mart(spark, root).where(F.col("review_sentiment").isNotNull())
    per_listing = (labelled
                   .groupBy("listing_id", F.col("is_full_moon").alias("moon_flag"))
                   .agg(F.count(F.lit(1)).alias("n"), F.count_if(_positive()).alias("positive")))
    room_types = raw(spark, root, "listings").select(F.col("id").alias("listing_id"), "room_type").distinct()
    joined = per_listing.join(room_types, "listing_id", "left")
    return (joined.groupBy("room_type", "moon_flag")
            .agg(F.sum("n").cast("bigint").alias("n"), F.sum("positive").cast("bigint").alias("positive"))
            .withColumn("pct_positive", F.try_divide(F.col("positive").cast("double"), F.col("n").cast("double"))))


FULLMOON_SENTIMENT_BY_ROOM_TYPE_SQL = "WITH " + MART_CTE + """,
rt AS (SELECT DISTINCT id, room_type FROM listings)
SELECT rt.room_type, m.is_full_moon AS moon_flag, count(*) AS n,
       CAST(count(*) FILTER (WHERE lower(trim(m.review_sentiment, ' ')) = 'positive') AS BIGINT) AS positive,
       count(*) FILTER (WHERE lower(trim(m.review_sentiment, ' ')) = 'positive') / count(*) AS pct_positive
FROM mart m LEFT JOIN rt ON m.listing_id = rt.id
WHERE m.review_sentiment IS NOT NULL
GROUP BY 1, 2"""


def fullmoon_ztest_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The full-moon z-test repeated for each calendar year of the reviews."""
    rows = (mart(spark, root)
            .where(F.col("review_sentiment").isNotNull() & F.col("review_date").isNotNull())
            .select(F.year("review_date").alias("review_year"), "is_full_moon",
                    _positive().alias("is_positive")))
    out = agg.two_group_ztest(rows, "is_full_moon", FULL_MOON, NOT_FULL_MOON, F.col("is_positive"),
                              by=["review_year"])
    return out.select("review_year", "x1", "n1", "x2", "n2", "z", "significant")


FULLMOON_ZTEST_BY_YEAR_SQL = "WITH " + MART_CTE + """,
rows AS (SELECT CAST(year(review_date) AS INTEGER) AS review_year, is_full_moon,
                lower(trim(review_sentiment, ' ')) = 'positive' AS pos
         FROM mart WHERE review_sentiment IS NOT NULL AND review_date IS NOT NULL),
g AS (SELECT review_year,
             CAST(count(*) FILTER (WHERE is_full_moon = 'full moon' AND pos) AS BIGINT) AS x1,
             CAST(count(*) FILTER (WHERE is_full_moon = 'full moon') AS BIGINT) AS n1,
             CAST(count(*) FILTER (WHERE is_full_moon = 'not full moon' AND pos) AS BIGINT) AS x2,
             CAST(count(*) FILTER (WHERE is_full_moon = 'not full moon') AS BIGINT) AS n2
      FROM rows GROUP BY 1)
SELECT review_year, x1, n1, x2, n2,
       CASE WHEN se > 0 THEN (x1 / n1 - x2 / n2) / se END AS z,
       CASE WHEN se > 0 THEN abs((x1 / n1 - x2 / n2) / se) > 1.96 END AS significant
FROM (SELECT *, sqrt(((x1 + x2) / (n1 + n2)) * (1 - (x1 + x2) / (n1 + n2)) * (1.0 / n1 + 1.0 / n2)) AS se
      FROM g WHERE n1 > 0 AND n2 > 0)"""

# Reviews more than this many days after the last calendar date have no known
# previous full moon (a lunar month is about 29.5 days).
LUNAR_DAY_LIMIT = 31


def sentiment_by_lunar_day(spark: SparkSession, root: str) -> DataFrame:
    """Positive rate by days since the last full moon (0 on the full-moon day).

    Every review day is matched to the latest calendar date on or before it.
    The calendar is expanded into one row per day it covers (at most 31 days
    per date, so it stays a bounded lookup) and broadcast; the reviews are
    first counted per day, so the join sees one row per day and label.
    """
    cal = calendar(spark, root)
    w = Window.orderBy("full_moon_date")
    spans = cal.select("full_moon_date",
                       F.lead("full_moon_date").over(w).alias("next_date"))
    days = spans.select(
        "full_moon_date",
        F.explode(F.sequence(
            F.col("full_moon_date"),
            F.coalesce(F.date_sub("next_date", 1), F.date_add("full_moon_date", LUNAR_DAY_LIMIT)),
        )).alias("review_day"))
    days = days.select("review_day", F.datediff("review_day", "full_moon_date").cast("int").alias("lunar_day"))
    days = F.broadcast(days)  # a few rows for each full moon
    per_day = (fact(spark, root)
               .where(F.col("review_sentiment").isNotNull() & F.col("review_date").isNotNull())
               .groupBy(F.to_date("review_date").alias("review_day"))
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(_positive()).alias("positive")))
    joined = per_day.join(days, "review_day", "inner")
    return (joined.groupBy("lunar_day")
            .agg(F.sum("n").cast("bigint").alias("n"), F.sum("positive").cast("bigint").alias("positive"))
            .withColumn("pct_positive", F.try_divide(F.col("positive").cast("double"), F.col("n").cast("double"))))


SENTIMENT_BY_LUNAR_DAY_SQL = "WITH " + MART_CTE + """,
cal2 AS (SELECT full_moon_date, lead(full_moon_date) OVER (ORDER BY full_moon_date) AS next_date FROM cal),
r AS (SELECT CAST(review_date AS DATE) AS d, lower(trim(review_sentiment, ' ')) = 'positive' AS pos
      FROM fact WHERE review_sentiment IS NOT NULL AND review_date IS NOT NULL),
j AS (SELECT CAST(datediff('day', c.full_moon_date, r.d) AS INTEGER) AS lunar_day, r.pos
      FROM r JOIN cal2 c ON r.d >= c.full_moon_date
        AND (r.d < c.next_date OR (c.next_date IS NULL AND r.d <= c.full_moon_date + 31)))
SELECT lunar_day, count(*) AS n, CAST(count(*) FILTER (WHERE pos) AS BIGINT) AS positive,
       count(*) FILTER (WHERE pos) / count(*) AS pct_positive
FROM j GROUP BY 1"""
