"""Least and greatest dates of Parquet tables from the statistics in their footers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

RANGES = "file string, column_name string, n bigint, nulls bigint, oldest timestamp_ntz, newest timestamp_ntz"


def date_columns(table: DataFrame) -> list[str]:
    return [f.name for f in table.schema if isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType))]


def open_footer(uri: str):
    """The metadata of a Parquet file; None if only Spark can reach it."""
    from pyarrow import fs
    from pyarrow import parquet

    try:
        files, path = (fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")) if uri.startswith("file:") else fs.FileSystem.from_uri(uri)
        return parquet.read_metadata(path, filesystem=files)
    except (OSError, ValueError, pa.ArrowException):
        return None


def column_range(metadata, name: str) -> tuple | None:
    """(rows, nulls, oldest, newest) of a column; None if a row group does not record them."""
    at = {metadata.schema.column(i).path: i for i in range(metadata.num_columns)}
    nulls, ends = 0, []
    for k in range(metadata.num_row_groups):
        statistics = metadata.row_group(k).column(at[name]).statistics if name in at else None
        if statistics is None or not statistics.has_null_count:
            return None
        nulls += statistics.null_count
        if statistics.has_min_max:
            ends += [statistics.min, statistics.max]
        elif statistics.null_count < metadata.row_group(k).num_rows:
            return None
    if not all(isinstance(end, dt.date) for end in ends):
        return None
    ends = [end.replace(tzinfo=None) if isinstance(end, dt.datetime) else dt.datetime.combine(end, dt.time()) for end in ends]
    return metadata.num_rows, nulls, min(ends, default=None), max(ends, default=None)


def footer_ranges(files: DataFrame, columns: list[str]) -> DataFrame:
    """Ranges per file and column; n is NULL where the footer does not tell."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("file", pa.string()), ("column_name", pa.string()), ("n", pa.int64()), ("nulls", pa.int64()),
                            ("oldest", pa.timestamp("us")), ("newest", pa.timestamp("us"))])
        for batch in batches:
            for file in batch["file"].to_pylist():
                metadata = open_footer(file)
                found = [(file, name, *((metadata and column_range(metadata, name)) or (None,) * 4)) for name in columns]
                yield pa.RecordBatch.from_arrays([pa.array(values, f.type) for values, f in zip(zip(*found), schema)], schema=schema)

    return files.mapInArrow(read, RANGES)


def date_ranges(spark: SparkSession, path: str) -> DataFrame:
    """One row per date or time column of a Parquet table: n, nulls, oldest and newest.

    Footers are read in parallel. Rows are read only from files whose footers
    lack statistics, and from those only the columns concerned.
    """
    table = spark.read.parquet(path)
    columns = date_columns(table)
    names = [(name,) for name in table.inputFiles()]
    files = spark.createDataFrame(names, "file string").repartition(max(1, min(len(names), spark.sparkContext.defaultParallelism)))
    # one row for each file and column; kept so that footers are read once
    found = footer_ranges(files, columns).collect()
    known = spark.createDataFrame([tuple(row)[1:] for row in found if row.n is not None], RANGES.split(", ", 1)[1])
    parts = [known]
    for name in columns:
        unknown = [row.file for row in found if row.n is None and row.column_name == name]
        if unknown:
            at = F.col(name).cast("timestamp_ntz")
            parts.append(spark.read.schema(table.schema).parquet(*unknown).agg(
                F.lit(name).alias("column_name"), F.count("*").alias("n"), F.count_if(at.isNull()).alias("nulls"),
                F.min(at).alias("oldest"), F.max(at).alias("newest")))
    every = spark.createDataFrame([(name, 0, 0, None, None) for name in columns], known.schema)
    for part in parts:
        every = every.unionByName(part)
    return every.groupBy("column_name").agg(F.sum("n").alias("n"), F.sum("nulls").alias("nulls"), F.min("oldest").alias("oldest"),
                                            F.max("newest").alias("newest"))
