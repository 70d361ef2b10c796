"""Review fact loads: daily high-water-mark runs, range backfill, and the
report of rows the daily runs skip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from staymart.operators import incremental as inc
from staymart.operators.facts import read_fact, write_fact
from staymart.operators.staging import review_fact
from staymart.plans.common import raw
from staymart.session import join_path, new_work_dir
from staymart.sources.raw import require_raw_schemas

# Default backfill range: June 2019.
BACKFILL_START = dt.datetime(2019, 6, 1)
BACKFILL_END = dt.datetime(2019, 7, 1)


def load_review_fact_incremental(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replay one daily high-water-mark run per arrival day into the fact; return the fact."""
    require_raw_schemas(spark, root, "reviews")
    target = target or join_path(new_work_dir(spark, "warehouse"), "fct_reviews")
    inc.replay_daily_loads(spark, raw(spark, root, "reviews"), target)
    return read_fact(spark, target)


_MARKS_CTE = """r AS (SELECT *, CAST(loaded_at AS DATE) AS load_day FROM reviews WHERE comments IS NOT NULL),
d AS (SELECT load_day, max(date) AS day_max FROM r GROUP BY 1),
m AS (SELECT load_day, max(day_max) OVER (ORDER BY load_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
      FROM d),
rm AS (SELECT r.*, m.mark FROM r JOIN m USING (load_day))"""

LOAD_REVIEW_FACT_INCREMENTAL_SQL = "WITH " + _MARKS_CTE + """
SELECT md5(concat_ws('-', coalesce(CAST(listing_id AS VARCHAR), '<null>'),
           coalesce(strftime(date, '%Y-%m-%d %H:%M:%S.%f'), '<null>'),
           coalesce(reviewer_name, '<null>'), coalesce(comments, '<null>'))) AS review_id,
       listing_id, date AS review_date, reviewer_name, comments AS review_text, sentiment AS review_sentiment
FROM rm WHERE mark IS NULL OR date > mark"""


def late_reviews_skipped(spark: SparkSession, root: str) -> DataFrame:
    """Reviews the daily mark loads never pick up, with the mark and landing lag."""
    return inc.skipped_by_daily_loads(raw(spark, root, "reviews"))


LATE_REVIEWS_SKIPPED_SQL = "WITH " + _MARKS_CTE + """
SELECT listing_id, date, reviewer_name, loaded_at, mark,
       CAST(trunc((epoch_us(loaded_at) - epoch_us(date)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM rm WHERE mark IS NOT NULL AND (date IS NULL OR date <= mark)"""


def backfill_review_fact(spark: SparkSession, root: str, start: dt.datetime = BACKFILL_START,
                         end: dt.datetime = BACKFILL_END, target: str | None = None) -> DataFrame:
    """Append a review-time range to the stored fact; return the rows appended.

    Without a target, the fact is first created by a full load, so the range
    is appended on top of rows that are already there.
    """
    require_raw_schemas(spark, root, "reviews")
    if target is None:
        target = join_path(new_work_dir(spark, "warehouse"), "fct_reviews")
        write_fact(review_fact(raw(spark, root, "reviews")), target)
    return inc.backfill_range(spark, raw(spark, root, "reviews"), target, start, end)


BACKFILL_REVIEW_FACT_SQL = """SELECT md5(concat_ws('-', coalesce(CAST(listing_id AS VARCHAR), '<null>'),
           coalesce(strftime(date, '%Y-%m-%d %H:%M:%S.%f'), '<null>'),
           coalesce(reviewer_name, '<null>'), coalesce(comments, '<null>'))) AS review_id,
       listing_id, date AS review_date, reviewer_name, comments AS review_text, sentiment AS review_sentiment
FROM reviews WHERE comments IS NOT NULL
  AND date >= TIMESTAMP '2019-06-01 00:00:00' AND date < TIMESTAMP '2019-07-01 00:00:00'"""
