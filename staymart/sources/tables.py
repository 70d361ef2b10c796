"""Table storage on plain Parquet folders.

Every write goes through Spark's file commit protocol, so a job that dies
midway leaves no visible partial output. A table that is replaced as a whole
is versioned: each replacement is written to a new folder
``<table>/version=<label>~<attempt>`` and readers take the newest committed
version. Nothing is ever overwritten or deleted, so a rewrite of a table that
is also being read is safe, a failed attempt is simply written again under a
new attempt id, and retention of old versions is left to the operator.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staymart.session import join_path
from staymart.sources.schemas import SchemaMismatch, parse_ddl, schema_differences

SUCCESS_MARKER = "_SUCCESS"
# Conditions of a read that found no folder, or no file in it.
NOTHING_THERE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """A Parquet folder whose writing job finished (it holds ``_SUCCESS``)."""
    return path_exists(spark, join_path(path, SUCCESS_MARKER))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder; empty if it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files directly in a folder."""
    fs, jpath = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isFile()]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def replace_table(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Replace a table with a full result, as a new version; returns its folder."""
    return write_version(df, base, None, partition_by)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a result to SQL readers under a name without storing it."""
    df.createOrReplaceTempView(name)
    return df


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema if isinstance(schema, StructType) else parse_ddl(schema))
    return reader.parquet(path)


def stored_schema(spark: SparkSession, path: str, drop: list[str] | None = None) -> StructType | None:
    """Schema of an existing table without storage-only columns; None if absent."""
    if not path_exists(spark, path):
        return None
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in NOTHING_THERE:
            return None
        raise
    if drop:
        df = df.drop(*drop)
    return df.schema


def append_checked(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append to a table, creating it on first use.

    Refuses the append, before writing anything, when the columns differ from
    the stored table by name or type (nullability and order are ignored).
    Columns are written in the stored order, so a reordered input appends by
    name.
    """
    spark = df.sparkSession
    existing = stored_schema(spark, path, drop=partition_by)
    data_cols = [c for c in df.columns if c not in (partition_by or [])]
    if existing is not None:
        data_schema = StructType([f for f in df.schema.fields if f.name in data_cols])
        problems = schema_differences(data_schema, existing)
        if problems:
            raise SchemaMismatch(f"append to {path} refused; columns differ: {problems}")
        ordered = [f.name for f in existing.fields] + list(partition_by or [])
        df = df.select(*ordered)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


VERSION_PREFIX = "version="
ATTEMPT_SEPARATOR = "~"


def _now_label() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def write_version(df: DataFrame, base: str, version: str | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write one complete version of a table below ``base``.

    ``version`` is a sortable label (a day, a batch number); by default the
    current time. Each attempt gets its own folder, so nothing is replaced in
    place. Returns the folder written.
    """
    label = version or _now_label()
    path = join_path(base, f"{VERSION_PREFIX}{label}{ATTEMPT_SEPARATOR}{uuid.uuid4().hex[:12]}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def version_folder(base: str, version: str | None = None) -> str:
    """A new, unused folder for one version of something written by other
    writers (such as a saved model)."""
    label = version or _now_label()
    return join_path(base, f"{VERSION_PREFIX}{label}{ATTEMPT_SEPARATOR}{uuid.uuid4().hex[:12]}")


def latest_version(spark: SparkSession, base: str) -> tuple[str, str] | None:
    """(label, folder) of the newest version whose write committed."""
    label_of = lambda name: name[len(VERSION_PREFIX):].split(ATTEMPT_SEPARATOR, 1)[0]
    names = [name for name in list_children(spark, base) if name.startswith(VERSION_PREFIX)]
    for name in sorted(names, key=label_of, reverse=True):
        if is_committed(spark, join_path(base, name)):
            return label_of(name), join_path(base, name)
    return None


def committed_folders(spark: SparkSession, base: str) -> list[str]:
    """One committed folder for each label, oldest label first."""
    found: dict[str, str] = {}
    for name in list_children(spark, base):
        label = name.split(ATTEMPT_SEPARATOR, 1)[0]
        if label not in found and is_committed(spark, join_path(base, name)):
            found[label] = join_path(base, name)
    return [found[label] for label in sorted(found)]


def latest_version_path(spark: SparkSession, base: str) -> str | None:
    found = latest_version(spark, base)
    return found and found[1]


def read_current(spark: SparkSession, base: str, schema: StructType | str | None = None) -> DataFrame:
    """The newest committed version of a versioned table."""
    path = latest_version_path(spark, base)
    if path is None:
        raise FileNotFoundError(f"no committed version below {base}")
    return read_table(spark, path, schema)


AUDIT_LOG_DDL = "model_name string, run_timestamp timestamp_ntz"


def audit_log(spark: SparkSession, path: str, models: list[str], at: _dt.datetime) -> None:
    """Append one (model_name, run_timestamp) row per built model."""
    rows = [(m, at) for m in models]
    df = spark.createDataFrame(rows, "model_name string, run_timestamp timestamp") \
        .withColumn("run_timestamp", F.col("run_timestamp").cast("timestamp_ntz"))
    append_checked(df, path)


def store_failures(violations: DataFrame, base: str, check_name: str) -> str:
    """Keep a check's violating rows in its own table; each run adds a new
    version, which replaces the last for readers. Returns the folder written."""
    return write_version(violations, join_path(base, check_name))


__all__ = [
    "append_checked", "audit_log", "committed_folders", "is_committed", "latest_version", "latest_version_path",
    "list_children", "path_exists", "publish_view", "read_current", "read_table", "replace_table",
    "store_failures", "stored_schema", "write_version", "parse_ddl",
]
