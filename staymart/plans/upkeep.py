"""Upkeep of the stored review fact and its mart between the daily loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.operators import incremental as inc
from staymart.operators.facts import (PARTITION_COLUMN, TARGET_FILE_BYTES, append_fact, compact_fact, derive_fact, fact_exists, month_files,
                                      read_fact_partitioned, replace_months, with_partition, write_fact)
from staymart.operators.joins import FULL_MOON, flag_full_moon
from staymart.operators.staging import review_fact
from staymart.plans.common import calendar, raw
from staymart.plans.loads import load_review_fact_incremental
from staymart.session import join_path, new_work_dir
from staymart.sources.raw import read_calendar, require_raw_schemas
from staymart.sources.tables import read_current, replace_table

REFRESH_SINCE = dt.datetime(2026, 6, 30)


def review_fact_compaction(spark: SparkSession, root: str, target: str | None = None, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Load the fact as the daily runs do and rewrite its months into fewer files.

    One row per month: its reviews and distinct keys, read back afterwards, and
    its files before and after.
    """
    target = target or join_path(new_work_dir(spark, "warehouse"), "fct_reviews")
    load_review_fact_incremental(spark, root, target)
    files = lambda name: month_files(spark, target).groupBy(F.col(PARTITION_COLUMN).alias(name)).agg(F.count("*").alias(f"files_{name}"))
    # one row for each month, taken before the files change
    before = spark.createDataFrame(files("before").collect(), "before date, files_before long")
    compact_fact(spark, target, target_bytes)
    keys = read_fact_partitioned(spark, target).groupBy(PARTITION_COLUMN, "review_id").agg(F.count("*").alias("n"))
    months = keys.groupBy(PARTITION_COLUMN).agg(F.sum("n").alias("reviews"), F.count("*").alias("review_keys"))
    after = files("after")
    return (months.join(before, months[PARTITION_COLUMN].eqNullSafe(before["before"])).join(after, months[PARTITION_COLUMN].eqNullSafe(after["after"]))
            .select(PARTITION_COLUMN, "reviews", "review_keys", "files_before", "files_after"))


def missing_reviews(reviews: DataFrame, stored: DataFrame) -> DataFrame:
    """Fact rows of the reviews whose key the stored fact lacks, repeats included.

    The rows meet the stored keys once. Keys travel as 16 bytes, half of their
    text, and tasks hold the stored keys only, not the reviews.
    """
    rows = review_fact(reviews)
    keyed = rows.withColumn("_key", F.unhex("review_id")).drop("review_id")
    known = stored.select(F.unhex("review_id").alias("_key"))
    missing = keyed.join(known.hint("shuffle_hash"), "_key", "left_anti")
    return missing.withColumn("review_id", F.lower(F.hex("_key"))).select(*rows.columns)


def recover_reviews(spark: SparkSession, reviews: DataFrame, target: str, start: dt.datetime | None = None,
                    end: dt.datetime | None = None) -> None:
    """Append every review that the stored fact lacks; with both ``start`` and
    ``end``, only those written in that range. A second run appends nothing."""
    stored = read_fact_partitioned(spark, target)
    if start is not None and end is not None:
        lo, hi = inc.ts_literal(start), inc.ts_literal(end)
        reviews = reviews.where((F.col("date") >= lo) & (F.col("date") < hi))
        stored = stored.where(F.col(PARTITION_COLUMN).between(F.trunc(lo, "month"), F.trunc(hi, "month")))
    append_fact(missing_reviews(reviews, stored), target)


def recover_skipped_reviews(spark: SparkSession, root: str, calendar_csv: str, warehouse: str | None = None,
                            start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Recover what the daily loads skipped and rebuild the full-moon mart.

    The calendar comes from a CSV file with a header and replaces the stored one.
    One row per month of the mart: fact rows before, rows recovered, and rows on
    the day after a full moon.
    """
    wh = warehouse or new_work_dir(spark, "warehouse")
    target = join_path(wh, "fct_reviews")
    if not fact_exists(spark, target):
        load_review_fact_incremental(spark, root, target)
    counted = read_fact_partitioned(spark, target).groupBy(PARTITION_COLUMN).count().collect()  # one row for each month
    loaded = spark.createDataFrame(counted, "_month date, loaded long")
    recover_reviews(spark, raw(spark, root, "reviews"), target, start, end)
    replace_table(read_calendar(spark, calendar_csv, "csv").coalesce(1), join_path(wh, "full_moon_calendar"))
    mart = join_path(wh, "mart_fullmoon_reviews")
    moons = read_current(spark, join_path(wh, "full_moon_calendar"))
    derive_fact(spark, target, mart, lambda rows: flag_full_moon(rows, moons))
    months = read_fact_partitioned(spark, mart).groupBy(PARTITION_COLUMN).agg(
        F.count("*").alias("n"), F.count_if(F.col("is_full_moon") == FULL_MOON).alias("full_moon"))
    before = F.coalesce("loaded", F.lit(0))
    return months.join(loaded, F.col(PARTITION_COLUMN).eqNullSafe(F.col("_month")), "left").select(
        PARTITION_COLUMN, before.alias("loaded"), (F.col("n") - before).alias("recovered"), "full_moon")


def refresh_mart(spark: SparkSession, fact: str, moons: DataFrame, mart: str) -> None:
    """Bring the stored mart up to date with the stored fact.

    The fact only grows, so a month is behind if it has fewer rows in the mart.
    Only such months are rebuilt; without any, nothing is written.
    """
    if not fact_exists(spark, mart):
        derive_fact(spark, fact, mart, lambda rows: flag_full_moon(rows, moons))
        return
    counts = [read_fact_partitioned(spark, path).groupBy(F.col(PARTITION_COLUMN).alias(f"{name}_month")).agg(F.count("*").alias(f"{name}_n"))
              for name, path in (("fact", fact), ("mart", mart))]
    both = counts[0].join(counts[1], F.col("fact_month").eqNullSafe(F.col("mart_month")), "left")
    behind = [(row.fact_month,) for row in both.where("mart_n IS DISTINCT FROM fact_n").collect()]  # at most one row for each month
    if behind:
        months = spark.createDataFrame(behind, f"{PARTITION_COLUMN} date")
        sizes = month_files(spark, fact).groupBy(F.col(PARTITION_COLUMN).alias("_month")).agg(
            F.ceil(F.sum("bytes") / TARGET_FILE_BYTES).cast("int").alias("n_files"))
        months = months.join(sizes, F.col(PARTITION_COLUMN).eqNullSafe(F.col("_month"))).select(PARTITION_COLUMN, "n_files")
        rows = read_fact_partitioned(spark, fact).join(F.broadcast(months.select(F.col(PARTITION_COLUMN).alias("_month"))),
                                                       F.col(PARTITION_COLUMN).eqNullSafe(F.col("_month")))
        replace_months(flag_full_moon(rows.drop("_month", PARTITION_COLUMN), moons), months, mart)


def refresh_fullmoon_mart(spark: SparkSession, root: str, since: dt.datetime = REFRESH_SINCE, warehouse: str | None = None) -> DataFrame:
    """Carry the reviews that landed at or after ``since`` into the stored mart.

    One row per month of the mart: its rows, those that came in, and those on the
    day after a full moon.
    """
    require_raw_schemas(spark, root, "reviews")
    wh = warehouse or new_work_dir(spark, "warehouse")
    fact, mart = join_path(wh, "fct_reviews"), join_path(wh, "mart_fullmoon_reviews")
    reviews, landed = raw(spark, root, "reviews"), F.col("loaded_at") >= inc.ts_literal(since)
    if not fact_exists(spark, fact):
        write_fact(review_fact(with_partition(reviews.where(~landed), "date")), fact, by_month=True)  # keys are made after the move
        refresh_mart(spark, fact, calendar(spark, root), mart)
        append_fact(review_fact(reviews.where(landed)), fact)
    before = read_fact_partitioned(spark, mart).groupBy(PARTITION_COLUMN).count().collect()  # one row for each month
    before = spark.createDataFrame(before, "_month date, before long")
    refresh_mart(spark, fact, calendar(spark, root), mart)
    months = read_fact_partitioned(spark, mart).groupBy(PARTITION_COLUMN).agg(
        F.count("*").alias("reviews"), F.count_if(F.col("is_full_moon") == FULL_MOON).alias("full_moon"))
    return months.join(before, F.col(PARTITION_COLUMN).eqNullSafe(F.col("_month")), "left").select(
        PARTITION_COLUMN, "reviews", (F.col("reviews") - F.coalesce("before", F.lit(0))).alias("added"), "full_moon")


_MONTHLY = """ SELECT CAST(date_trunc('month', date) AS DATE) AS review_month, """

REFRESH_FULLMOON_MART_SQL = f"""WITH cal AS (SELECT DISTINCT full_moon_date FROM full_moon_dates)
{_MONTHLY} count(*) AS reviews, count(*) FILTER (WHERE loaded_at >= TIMESTAMP '2026-06-30 00:00:00') AS added,
       count(*) FILTER (WHERE CAST(date AS DATE) - 1 IN (SELECT full_moon_date FROM cal)) AS full_moon
FROM reviews WHERE comments IS NOT NULL GROUP BY 1"""
