"""Streaming review counts per review day and sentiment with 48 hours of lateness.

A review is too late, and never counted, when its review time is more than
48 hours before the greatest review time of any review that landed strictly
earlier. Spark's event-time watermark only advances between micro-batches,
so the rule is applied inside each micro-batch (``foreachBatch``) against
what earlier batches saw plus a prefix maximum over the batch's own landing
times. Reviews that land at one time may be split over two batches, so the state
holds the last landing time and the greatest review time before it as well.

Each batch writes one folder with the counts that may still change, those that
became final, and what has been seen. A day's counts are final once the end of
the day lies 48 hours or more before the greatest review time that landed before
the last landing time. Nothing is overwritten: readers take one complete attempt
of each batch, so a batch that is run again gives the same state. A batch reads
only the folder of the one before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staymart.functions.columns import clean_label
from staymart.operators.incremental import ts_literal
from staymart.operators.joins import skew_safe_join
from staymart.session import join_path
from staymart.sources.tables import is_committed, list_children, read_table
from staymart.streaming.ingest import checked, read_deliveries

LATENESS = "INTERVAL 48 HOURS"
COUNTS_DDL = "review_day date, review_sentiment string, reviews bigint"
STORED_DDL = COUNTS_DDL + ", final boolean, batch bigint"
# The last landing time, and the greatest review time before it and up to it.
SEEN_DDL = "last_landing timestamp_ntz, max_before timestamp_ntz, max_date timestamp_ntz"
NOTHING_SEEN = (None, None, None)


def previous_max_by_landing(rows: DataFrame, seen: tuple = NOTHING_SEEN) -> DataFrame:
    """Each row with the greatest review time of rows that landed strictly earlier.

    Review times are first reduced to one maximum per distinct landing time.
    A running maximum over landing days (one row per day) and a running
    maximum within each day over its distinct landing times give the prefix
    without ever ordering the raw rows globally.
    """
    per_time = rows.groupBy("loaded_at").agg(F.max("date").alias("t_max"))
    per_time = per_time.withColumn("load_day", F.to_date("loaded_at"))
    per_day = per_time.groupBy("load_day").agg(F.max("t_max").alias("d_max"))
    before_day = per_day.select(
        "load_day",
        F.max("d_max").over(Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, -1)).alias("day_prev"))
    within = Window.partitionBy("load_day").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    prefix = (per_time.withColumn("in_day_prev", F.max("t_max").over(within))
              .join(F.broadcast(before_day), "load_day"))
    last_landing, max_before, max_date = map(ts_literal, seen)
    carried = F.when(F.col("loaded_at") > last_landing, max_date).otherwise(max_before)
    prefix = prefix.select("loaded_at", F.greatest("day_prev", "in_day_prev", carried).alias("prev_max"))
    # A bulk redelivery can land many rows with one landing time: salt such keys.
    return skew_safe_join(rows, prefix, "loaded_at", "left")


def counted_rows(rows: DataFrame, seen: tuple = NOTHING_SEEN) -> DataFrame:
    """(review_day, review_sentiment) of the rows that are counted."""
    marked = previous_max_by_landing(rows, seen)
    too_late = F.col("prev_max").isNotNull() & (F.col("date") < F.col("prev_max") - F.expr(LATENESS))
    keep = F.col("date").isNotNull() & F.col("comments").isNotNull() & ~too_late
    return marked.where(keep).select(F.to_date("date").alias("review_day"),
                                     clean_label(F.col("sentiment")).alias("review_sentiment"))


def seen_after(batch: DataFrame, seen: tuple) -> tuple:
    """What has been seen once the batch is counted too."""
    last_landing, max_before, max_date = seen
    latest = max(filter(None, (last_landing, batch.agg(F.max("loaded_at")).first()[0])), default=None)
    earlier, newest = batch.agg(F.max(F.when(F.col("loaded_at") < ts_literal(latest), F.col("date"))), F.max("date")).first()
    before = max_before if latest == last_landing else max_date
    return latest, max(filter(None, (before, earlier)), default=None), max(filter(None, (max_date, newest)), default=None)


class DailyCountState:
    """Counts and what has been seen, in one folder per batch and attempt."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def _batch_folder(self, batch_id: int) -> str:
        return join_path(self.base, f"batch-{batch_id:012d}")

    def _complete(self, folder: str) -> str | None:
        """The first attempt of a batch that wrote everything; what has been seen is written last."""
        attempts = [join_path(folder, name) for name in list_children(self.spark, folder)]
        return next((path for path in attempts if is_committed(self.spark, join_path(path, "seen"))), None)

    def before(self, batch_id: int) -> tuple[DataFrame, tuple]:
        """The counts that may still change and what has been seen before a batch."""
        path = self._complete(self._batch_folder(batch_id - 1)) if batch_id else None
        if path is None:
            return self.spark.createDataFrame([], COUNTS_DDL), NOTHING_SEEN
        stored = read_table(self.spark, join_path(path, "counts"), STORED_DDL)
        seen = read_table(self.spark, join_path(path, "seen"), SEEN_DDL).first()
        return stored.where(~F.col("final")).drop("final", "batch"), tuple(seen)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        pending, seen = self.before(batch_id)
        batch = batch.select("date", "comments", "sentiment", "loaded_at")
        counts = counted_rows(batch, seen).groupBy("review_day", "review_sentiment").agg(F.count("*").alias("reviews"))
        merged = pending.unionByName(counts).groupBy("review_day", "review_sentiment").agg(F.sum("reviews").alias("reviews"))
        seen = seen_after(batch, seen)
        final = F.date_add("review_day", 1).cast("timestamp_ntz") <= ts_literal(seen[1]) - F.expr(LATENESS)
        path = join_path(self._batch_folder(batch_id), uuid.uuid4().hex[:12])
        stored = merged.withColumn("final", F.coalesce(final, F.lit(False))).withColumn("batch", F.lit(batch_id).cast("bigint"))
        stored.write.parquet(join_path(path, "counts"))
        self.spark.createDataFrame([seen], SEEN_DDL).coalesce(1).write.parquet(join_path(path, "seen"))

    def result(self) -> DataFrame:
        """All final counts and those of the latest batch that may still change."""
        complete = [self._complete(join_path(self.base, name)) for name in list_children(self.spark, self.base)]
        paths = [join_path(path, "counts") for path in complete if path]
        if not paths:
            return self.spark.createDataFrame([], COUNTS_DDL)
        stored = self.spark.read.schema(STORED_DDL).parquet(*paths)
        latest = int(paths[-1].split("/batch-")[-1].split("/")[0])
        return stored.where(F.col("final") | (F.col("batch") == latest)).drop("final", "batch")


def start_daily_counts(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the counting stream over review deliveries."""
    state = DailyCountState(spark, state_dir)
    writer = (read_deliveries(spark, source, max_files_per_trigger).writeStream.foreachBatch(checked(state.process))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
