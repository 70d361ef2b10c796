"""Reading the raw sources and the lunar calendar seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.session import table_path
from staymart.sources.schemas import (
    CALENDAR_DDL,
    RAW_SOURCE_SCHEMAS,
    SchemaMismatch,
    parse_ddl,
    schema_differences,
)


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a raw table by its logical name (listings, hosts, reviews, ...).

    The Parquet footer gives the schema, so nothing is inferred from rows;
    filters and column selections applied later are pushed into the scan.
    """
    return spark.read.parquet(table_path(root, name))


def raw_schema_problems(spark: SparkSession, root: str, *sources: str) -> list[tuple]:
    """(source, column, expected, actual) for each missing or retyped raw column,
    of the given sources or of all."""
    rows = []
    for source in sources or RAW_SOURCE_SCHEMAS:
        ddl = RAW_SOURCE_SCHEMAS[source]
        actual = read_source(spark, root, source).schema
        for column, expected, got in schema_differences(actual, parse_ddl(ddl), allow_extra=True):
            rows.append((source, column, expected, got))
    return rows


def require_raw_schemas(spark: SparkSession, root: str, *sources: str) -> None:
    """Fail before a build writes anything if a source that it reads (by default,
    any source) breaks its declaration."""
    problems = raw_schema_problems(spark, root, *sources)
    if problems:
        raise SchemaMismatch(f"raw sources do not match their declared schemas: {problems}")


def read_calendar(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the full-moon calendar with its declared one-date schema.

    CSV input is parsed in FAILFAST mode, so a value that is not a date fails
    the read instead of becoming NULL. Parquet input must already carry a date
    column. Repeated dates collapse to one and NULLs are dropped.
    """
    if fmt == "csv":
        df = spark.read.csv(path, schema=parse_ddl(CALENDAR_DDL), header=True, mode="FAILFAST",
                            dateFormat="yyyy-MM-dd")
    else:
        df = spark.read.parquet(path)
        problems = schema_differences(df.schema, parse_ddl(CALENDAR_DDL))
        if problems:
            raise SchemaMismatch(f"calendar does not match '{CALENDAR_DDL}': {problems}")
    return df.select("full_moon_date").where(F.col("full_moon_date").isNotNull()).distinct()
