"""Continuous, exactly-once ingestion of arriving reviews into the review fact.

The source is a folder (or file pattern) of Parquet review deliveries read
with the declared schema. Each micro-batch is written to a folder of its own,
named for the batch, and the query's checkpoint records which files were
consumed. Readers take one complete folder of each batch, so a stop at any point
followed by a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staymart.functions.columns import surrogate_key
from staymart.sources.schemas import (RAW_REVIEWS_DELIVERY_DDL, REVIEW_FACT_DDL, SchemaMismatch, parse_ddl,
                                      schema_differences)
from staymart.sources.tables import NOTHING_THERE, committed_folders, write_version


def require_delivery_schema(spark: SparkSession, source: str) -> None:
    """Refuse a delivery whose columns differ from the declared ones by name or type."""
    try:
        actual = spark.read.parquet(source).schema
    except AnalysisException as error:
        if error.getCondition() in NOTHING_THERE:
            return
        raise
    problems = schema_differences(actual, parse_ddl(RAW_REVIEWS_DELIVERY_DDL))
    if problems:
        raise SchemaMismatch(f"review deliveries do not match the declared schema: {problems}")


def read_deliveries(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The deliveries as a stream, each row with the path of its file."""
    require_delivery_schema(spark, source)
    reader = spark.readStream.schema(parse_ddl(RAW_REVIEWS_DELIVERY_DDL))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).select("*", F.col("_metadata.file_path").alias("delivery"))


def checked(process: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Check the columns of every file of a batch, then process the batch.

    Only the footer of each new file is read for it. A file with other columns
    stops the stream before anything of its batch is written.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        for row in batch.select("delivery").distinct().toLocalIterator():
            require_delivery_schema(batch.sparkSession, unquote(row.delivery))
        process(batch.drop("delivery"), batch_id)

    return run


def stream_fact_rows(reviews: DataFrame) -> DataFrame:
    """Fact rows with the landing time, for any (streaming or static) review frame."""
    staged = reviews.where(F.col("comments").isNotNull()).select(
        "listing_id", F.col("date").alias("review_date"), "reviewer_name",
        F.col("comments").alias("review_text"), F.col("sentiment").alias("review_sentiment"), "loaded_at")
    key = surrogate_key(staged, "listing_id", "review_date", "reviewer_name", "review_text")
    return staged.select(key.alias("review_id"), *staged.columns)


def start_review_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` drains what has arrived and stops."""
    def append(batch: DataFrame, batch_id: int) -> None:
        write_version(stream_fact_rows(batch), target, f"{batch_id:012d}")

    writer = (read_deliveries(spark, source, max_files_per_trigger).writeStream.foreachBatch(checked(append))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The committed fact rows written by the ingest stream."""
    folders = committed_folders(spark, target)
    schema = parse_ddl(REVIEW_FACT_DDL + ", loaded_at timestamp_ntz")
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
