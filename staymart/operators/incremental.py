"""Incremental loading of the review fact by high-water mark, and backfill.

A daily run appends the reviews whose review time is strictly later than the
latest review time already stored (the mark); ties, older and undated rows are
skipped for good and can only be recovered by a backfill of a time range.

The mark is read as a literal before anything is written, so a lazy plan can
never see a mark that its own append moved. Because every appended row lies
at or below the next mark, re-running a finished day appends nothing, and a
run that stopped before its commit is simply run again.

Replaying a backlog of daily runs does not need one job per day: the mark a
day sees is the greatest review time of all earlier days (and of the stored
fact), so all marks come out of one running maximum over per-day maxima, and
the whole backlog is selected and appended in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.operators.facts import PARTITION_COLUMN, append_fact, fact_exists, newest_month, read_fact_partitioned, with_partition
from staymart.functions.columns import whole_seconds_between
from staymart.operators.staging import review_fact


def ts_literal(value) -> F.Column:
    """A zoneless timestamp literal that does not depend on the session zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def current_mark(spark: SparkSession, target: str):
    """Greatest review time stored in the fact, or None when absent or empty.

    The names of the month folders give the newest month; only its rows are read.
    """
    month = newest_month(spark, target)
    if month is None:
        return None
    stored = read_fact_partitioned(spark, target)
    return stored.where(F.col(PARTITION_COLUMN) == F.lit(month).cast("date")).agg(F.max("review_date")).first()[0]


def rows_after_mark(facts: DataFrame, mark) -> DataFrame:
    """Fact rows strictly later than the mark; all rows when there is none."""
    if mark is None:
        return facts
    return facts.where(F.col("review_date") > ts_literal(mark))


def run_increment(spark: SparkSession, arrivals: DataFrame, target: str) -> DataFrame:
    """One scheduled run: append the arrivals newer than the stored mark.

    Returns the rows this run selected. The append refuses columns that differ
    from the stored fact by name or type.
    """
    mark = current_mark(spark, target)
    new_rows = rows_after_mark(review_fact(arrivals), mark)
    append_fact(new_rows, target)
    return new_rows


def marks_per_load_day(arrivals: DataFrame, initial_mark=None, load_col: str = "loaded_at") -> DataFrame:
    """(load_day, mark) for each arrival day: the mark its daily run would see.

    ``arrivals`` are raw review rows with text. The mark is the greatest review
    time of rows that arrived on earlier days, or the stored mark if later.
    The running maximum runs over the per-day maxima, one row per day.
    """
    per_day = arrivals.groupBy(F.to_date(load_col).alias("load_day")).agg(F.max("date").alias("day_max"))
    earlier = Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, -1)
    mark = F.max("day_max").over(earlier)
    if initial_mark is not None:
        mark = F.greatest(mark, ts_literal(initial_mark))
    return per_day.select("load_day", mark.alias("mark"))


def with_load_marks(arrivals: DataFrame, initial_mark=None, load_col: str = "loaded_at") -> DataFrame:
    """Raw review rows with text, each with the mark of its arrival day's run."""
    with_text = arrivals.where(F.col("comments").isNotNull())
    marks = F.broadcast(marks_per_load_day(with_text, initial_mark, load_col))  # one row for each day
    return with_text.withColumn("load_day", F.to_date(load_col)).join(marks, "load_day", "left")


def replay_daily_loads(spark: SparkSession, arrivals: DataFrame, target: str) -> DataFrame:
    """Apply one daily run per arrival day, oldest first, in a single append.

    Equivalent to running ``run_increment`` for each calendar day of
    ``loaded_at`` in order. Safe to repeat after a stop: rows already loaded
    lie at or below the stored mark and are skipped.
    """
    initial = current_mark(spark, target)
    arrivals = arrivals if initial is None else arrivals.where(F.col("date") > ts_literal(initial))
    marked = with_load_marks(arrivals, initial)
    selected = marked.where(F.col("mark").isNull() | (F.col("date") > F.col("mark")))
    selected = selected.select("listing_id", "date", "reviewer_name", "comments", "sentiment")
    # keys are made after the rows have been moved, so that they aren't moved themselves
    append_fact(review_fact(with_partition(selected, "date")), target, by_month=True)
    return review_fact(selected)


def skipped_by_daily_loads(arrivals: DataFrame) -> DataFrame:
    """Rows the daily mark loads never pick up: a mark exists and the review
    time is NULL or not later than it. Adds mark and lag_seconds."""
    marked = with_load_marks(arrivals)
    skipped = marked.where(F.col("mark").isNotNull() &
                           (F.col("date").isNull() | (F.col("date") <= F.col("mark"))))
    lag = whole_seconds_between(F.col("date"), F.col("loaded_at"))
    return skipped.select("listing_id", "date", "reviewer_name", "loaded_at", "mark", lag.alias("lag_seconds"))


def backfill_range(spark: SparkSession, source: DataFrame, target: str, start, end,
                   skip_existing: bool = False) -> DataFrame:
    """Append reviews with ``start <= review time < end``, whatever is loaded.

    The fact has no unique key, so a replayed range appends duplicates unless
    ``skip_existing`` is set, which drops rows whose review key is already
    stored in that range (only the range's month folders are read).
    """
    if start is None or end is None:
        raise ValueError("a backfill needs both start and end")
    lo, hi = ts_literal(start), ts_literal(end)
    rows = review_fact(source.where((F.col("date") >= lo) & (F.col("date") < hi)))
    if skip_existing and fact_exists(spark, target):
        months = (F.col(PARTITION_COLUMN) >= F.trunc(lo, "month")) & (F.col(PARTITION_COLUMN) <= F.trunc(hi, "month"))
        stored = read_fact_partitioned(spark, target).where(months).select("review_id").distinct()
        rows = rows.join(stored, "review_id", "left_anti")
    append_fact(rows, target)
    return rows
