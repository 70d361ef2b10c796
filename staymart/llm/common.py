"""Helpers shared by the operators on text."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.session import join_path, new_work_dir, table_path

# ASCII white space, at which words are split: [\x20\x09-\x0D].
SPACE = b" \t\n\x0b\x0c\r"
# Lower-cases A-Z in UTF-8 bytes and leaves every other character alone.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# Rows go to Python workers in batches of about so many bytes. Spark and the worker both hold a batch
# whole, and ten thousand long texts or lists (Spark's own limit) are a large part of a worker's memory.
BATCH_BYTES = 8 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# What a Python worker remembers between tasks of one operator.
_remembered: dict = {}


def remembered() -> dict:
    return _remembered


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of all rows, with a null text as an empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the cluster's shared folder and read it back.

    Later steps then start from the files, so nothing is computed twice and a
    lost executor costs no more than the step that was running.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    usual = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, usual)
    return spark.read.schema(df.schema).parquet(path)


def saved_in_buckets(df: DataFrame, label: str, key: str, buckets: int) -> DataFrame:
    """Like ``saved``, with the rows in buckets by a column's hash.

    A join on that column then shuffles only the other side, if that has as many
    partitions. Spark reads buckets through its catalog alone; the entry made
    for this is dropped at once, and the files stay.
    """
    spark, name = df.sparkSession, f"buckets_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, key).option("path", join_path(new_work_dir(spark, label), "rows")).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def map_rows(df: DataFrame, schema: str, make: Callable[[], Callable[[dict], dict]], rows: int = 256,
             remember: bool = False) -> DataFrame:
    """Apply a function from columns (lists of values) to columns.

    It sees at most ``rows`` rows at a time, so that memory stays bounded by a
    few long texts. ``make`` runs once per task and returns the function. Unless
    told to ``remember``, the task first frees what others left in the worker.
    """
    out_schema = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not remember:
            remembered().clear()
        apply = make()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                out = apply(batch.slice(at, rows).to_pydict())
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in out_schema], schema=out_schema)
                del out
                pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def arrow_schema(ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))
