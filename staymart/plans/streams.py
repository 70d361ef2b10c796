"""Streaming jobs run to completion over the deliveries that have arrived.

Review deliveries are Parquet files named ``reviews*.parquet`` in a landing
folder; the raw table itself is the first delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.session import join_path, new_work_dir
from staymart.streaming.daily_counts import DailyCountState, start_daily_counts
from staymart.streaming.ingest import read_ingested, start_review_ingest


def review_deliveries(root: str) -> str:
    """File pattern of the review deliveries in a landing folder."""
    return join_path(root, "reviews*.parquet")


def review_fact_stream_ingest(spark: SparkSession, root: str, source: str | None = None,
                              work: str | None = None) -> DataFrame:
    """Stream the review deliveries into the fact exactly once; return the fact."""
    work = work or new_work_dir(spark, "stream-ingest")
    target, checkpoint = join_path(work, "fct_reviews_stream"), join_path(work, "checkpoint")
    start_review_ingest(spark, source or review_deliveries(root), target, checkpoint).awaitTermination()
    return read_ingested(spark, target)


REVIEW_FACT_STREAM_INGEST_SQL = """SELECT md5(concat_ws('-', coalesce(CAST(listing_id AS VARCHAR), '<null>'),
           coalesce(strftime(date, '%Y-%m-%d %H:%M:%S.%f'), '<null>'),
           coalesce(reviewer_name, '<null>'), coalesce(comments, '<null>'))) AS review_id,
       listing_id, date AS review_date, reviewer_name, comments AS review_text, sentiment AS review_sentiment,
       loaded_at
FROM reviews WHERE comments IS NOT NULL"""


def stream_daily_review_counts(spark: SparkSession, root: str, source: str | None = None,
                               work: str | None = None) -> DataFrame:
    """Count reviews per review day and sentiment as they stream in, 48 hours late at most."""
    work = work or new_work_dir(spark, "stream-counts")
    state_dir, checkpoint = join_path(work, "state"), join_path(work, "checkpoint")
    start_daily_counts(spark, source or review_deliveries(root), state_dir, checkpoint).awaitTermination()
    return DailyCountState(spark, state_dir).result()


STREAM_DAILY_REVIEW_COUNTS_SQL = """WITH t AS (SELECT loaded_at, max(date) AS m FROM reviews GROUP BY 1),
p AS (SELECT loaded_at, max(m) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM t)
SELECT CAST(date AS DATE) AS review_day, lower(trim(sentiment, ' ')) AS review_sentiment, count(*) AS reviews
FROM reviews r JOIN p USING (loaded_at)
WHERE date IS NOT NULL AND comments IS NOT NULL AND NOT (prev IS NOT NULL AND date < prev - INTERVAL 48 HOURS)
GROUP BY 1, 2"""
