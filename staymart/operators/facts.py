"""Storage of the review fact.

The fact is stored as Parquet partitioned by ``review_month`` (first day of
the review's month). Timestamp filters alone do not skip Parquet data, so the
month lets incremental and backfill loads prune whole folders. Rows are
rebalanced by month before writing, which splits a busy month across tasks.

Every load writes a folder of its own, ``load=<time>-<full|more>~<id>``. Readers
take the newest full load and the later ones, and only folders with a success
marker: a load that stopped midway is as if it had never begun.

Months can be rewritten one by one. Their new files go to a folder of the kind
``months``, which readers ignore until a *manifest* names them. A manifest lists
all files of the table and the loads that they stand for; later loads count
besides. It takes effect as a whole when its success marker appears. The same
storage serves other tables with a review time, such as the review mart.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staymart.session import join_path
from staymart.sources.schemas import SchemaMismatch, schema_differences
from staymart.sources.tables import is_committed, list_children, list_files

PARTITION_COLUMN = "review_month"
LOAD_COLUMN = "load"
FULL, MORE, MONTHS = "full", "more", "months"
MANIFEST = "manifest"
TARGET_FILE_BYTES = 128 * 1024 * 1024


def with_partition(df: DataFrame, time_col: str = "review_date") -> DataFrame:
    """Rows with their month, brought together by month for writing."""
    return df.withColumn(PARTITION_COLUMN, F.trunc(F.col(time_col), "month")).hint("rebalance", PARTITION_COLUMN)


def _new_folder(path: str, prefix: str, kind: str) -> str:
    time = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return join_path(path, f"{prefix}={time}-{kind}~{uuid.uuid4().hex[:12]}")


def _write_load(df: DataFrame, path: str, kind: str, by_month: bool = False) -> str:
    folder = _new_folder(path, LOAD_COLUMN, kind)
    rows = df.withColumn(PARTITION_COLUMN, F.trunc("review_date", "month")) if by_month else with_partition(df)
    rows.write.partitionBy(PARTITION_COLUMN).parquet(folder)
    return folder


def newest_manifest(spark: SparkSession, path: str, names: list[str]) -> dict[str, list[str]]:
    """``files`` and the ``loads`` that they stand for; both empty without a manifest."""
    for name in sorted((n for n in names if n.startswith(f"{MANIFEST}=")), reverse=True):
        if is_committed(spark, join_path(path, name)):
            return json.loads(spark.read.text(join_path(path, name), wholetext=True).first()[0])
    return {"loads": [], "files": []}


def _stored(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """Names of the loads that count, oldest first, and the paths that hold their rows."""
    names = list_children(spark, path)
    manifest = newest_manifest(spark, path, names)
    known = set(manifest["loads"])
    loads = [n for n in names if n.startswith(f"{LOAD_COLUMN}=") and f"-{MONTHS}~" not in n
             and (n in known or is_committed(spark, join_path(path, n)))]
    full = [k for k, name in enumerate(loads) if f"-{FULL}~" in name]
    loads = loads[full[-1] if full else 0:]
    files = manifest["files"] if loads and loads[0] in known else []
    return loads, [join_path(path, name) for name in files + [n for n in loads if not files or n not in known]]


def committed_loads(spark: SparkSession, path: str) -> list[str]:
    """Folders of the newest full load and the loads after it, oldest first."""
    return [join_path(path, name) for name in _stored(spark, path)[0]]


def write_fact(df: DataFrame, path: str, by_month: bool = False) -> str:
    """Create the fact from scratch with these rows; readers switch to them when the load is complete.

    ``by_month`` says that the rows have been brought together by month already.
    """
    return _write_load(df, path, FULL, by_month)


def derive_fact(spark: SparkSession, source: str, path: str, change: Callable[[DataFrame], DataFrame]) -> str:
    """Create a table from the rows of a stored one; ``change`` may add columns.

    The rows lie by month already, so they are not shuffled again. They are read
    year by year: Spark sizes the tasks of a read by what it holds, which leaves
    each task few rows to sort by month.
    """
    stored = read_fact_partitioned(spark, source)
    year = F.year(PARTITION_COLUMN)
    years = [row[0] for row in stored.select(year).distinct().collect()]  # bounded by the calendar
    rows = reduce(DataFrame.union, [stored.where(year.eqNullSafe(F.lit(y).cast("int"))) for y in years] or [stored])
    return write_fact(change(rows.drop(PARTITION_COLUMN)), path, by_month=True)


def append_fact(df: DataFrame, path: str, by_month: bool = False) -> None:
    """Append rows as one load, all or nothing; ``by_month`` as in ``write_fact``.

    Refuses columns that differ from the stored fact by name or type before
    anything is written.
    """
    stored = read_fact_partitioned(df.sparkSession, path)
    if stored is not None:
        problems = schema_differences(df.schema, StructType([f for f in stored.schema if f.name != PARTITION_COLUMN]))
        if problems:
            raise SchemaMismatch(f"append to {path} refused; columns differ: {problems}")
        df = df.select(*[c for c in stored.columns if c != PARTITION_COLUMN])
    _write_load(df, path, MORE if stored is not None else FULL, by_month)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact without its storage-only month column."""
    stored = read_fact_partitioned(spark, path)
    if stored is None:
        raise FileNotFoundError(f"no review fact below {path}")
    return stored.drop(PARTITION_COLUMN)


def read_fact_partitioned(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored fact with its month column, for pruned reads; None before the first load."""
    paths = _stored(spark, path)[1]
    filled = [p for p in paths if p.endswith(".parquet") or list_children(spark, p)] or paths[:1]
    return spark.read.option("basePath", path).parquet(*filled).drop(LOAD_COLUMN) if filled else None


def newest_month(spark: SparkSession, path: str) -> str | None:
    """The latest month that has rows, from the names of the month folders."""
    prefix = f"{PARTITION_COLUMN}="
    months = [name.removeprefix(prefix) for load in committed_loads(spark, path) for name in list_children(spark, load)]
    return max((m for m in months if m[:1].isdigit()), default=None)


def fact_exists(spark: SparkSession, path: str) -> bool:
    return bool(committed_loads(spark, path))


def month_files(spark: SparkSession, path: str) -> DataFrame:
    """(review_month, file, bytes, n): each data file that holds rows, named from the table's folder."""
    stored = read_fact_partitioned(spark, path)
    file = F.regexp_extract("_metadata.file_path", f"({LOAD_COLUMN}=[^/]+/.*)$", 1)
    return (stored.groupBy(PARTITION_COLUMN, F.url_decode(file).alias("file"), F.col("_metadata.file_size").alias("bytes"))
            .agg(F.count("*").alias("n")))


def replace_months(rows: DataFrame, months: DataFrame, path: str) -> None:
    """Replace whole months of the stored table with these rows, all at once.

    ``months`` has one row per month: review_month and n_files, into which its
    rows are dealt. Files of other months stay as they are. A run that stops
    midway leaves the table as it was, since only the manifest makes the new
    files count.
    """
    spark = rows.sparkSession
    loads = _stored(spark, path)[0]
    # the names of files: as many as the table's own reader lists
    untouched = [row.file for row in month_files(spark, path).join(
        F.broadcast(months.select(F.col(PARTITION_COLUMN).alias("_month"))), F.col(PARTITION_COLUMN).eqNullSafe(F.col("_month")), "left_anti")
        .select("file").collect()]
    folder = _new_folder(path, LOAD_COLUMN, MONTHS)
    month = F.trunc("review_date", "month")
    planned = F.broadcast(months.select(F.col(PARTITION_COLUMN).alias("_month"), "n_files"))
    dealt = rows.withColumn(PARTITION_COLUMN, month).join(planned, F.col(PARTITION_COLUMN).eqNullSafe(F.col("_month")))
    part = F.pmod(F.xxhash64(*rows.columns), F.col("n_files"))
    (dealt.withColumn("_part", part).repartition(PARTITION_COLUMN, "_part").select(*rows.columns, PARTITION_COLUMN)
     .write.partitionBy(PARTITION_COLUMN).parquet(folder))
    name = folder.rsplit("/", 1)[1]
    new = [f"{name}/{month}/{file}" for month in list_children(spark, folder) for file in list_files(spark, join_path(folder, month))]
    manifest = json.dumps({"loads": loads, "files": untouched + new})
    spark.createDataFrame([(manifest,)], "value string").coalesce(1).write.text(_new_folder(path, MANIFEST, MONTHS))


def compact_fact(spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite the months whose rows fit into fewer files of the target size.

    The rows stay the same, and so do the files of all other months. Older files
    remain in place, unread, until the operator of the store removes them.
    """
    n_files = F.greatest(F.lit(1), F.ceil(F.sum("bytes") / target_bytes)).cast("int")
    plan = month_files(spark, path).groupBy(PARTITION_COLUMN).agg(F.count("*").alias("files"), n_files.alias("n_files"))
    plan = [(row[0], row.n_files) for row in plan.where("n_files < files").collect()]  # one row for each month
    if plan:
        months = spark.createDataFrame(plan, f"{PARTITION_COLUMN} date, n_files int")
        stored = read_fact_partitioned(spark, path)
        chosen = stored.join(F.broadcast(months.select(F.col(PARTITION_COLUMN).alias("_month"))),
                             F.col(PARTITION_COLUMN).eqNullSafe(F.col("_month"))).drop("_month", PARTITION_COLUMN)
        replace_months(chosen, months, path)
