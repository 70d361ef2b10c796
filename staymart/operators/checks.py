"""Data-quality checks. Each returns a DataFrame of violations; empty means pass.

Row checks return the offending rows. Aggregate checks return one row with
the observed value when it fails. NULL inputs pass row checks and are ignored
by aggregate checks; range bounds are inclusive and optional.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from staymart.session import new_work_dir
from staymart.sources.tables import read_table, replace_table, store_failures

# So many keys without a parent take some 20 MB in each executor.
SENT_KEYS = 1_000_000


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """(value, n) for non-NULL values held by two or more rows."""
    return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """(value, n) for non-NULL values outside the list; matching is exact."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
            .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n")))


def _stored(rows: DataFrame) -> DataFrame:
    """The same rows from a table of their own, whose size Spark knows when it plans a join."""
    spark = rows.sparkSession
    return read_table(spark, replace_table(rows, new_work_dir(spark, "check_keys")), rows.schema)


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL key names no parent row.

    The keys of both tables are grouped together first, and those that only the
    child has are stored. Up to ``SENT_KEYS`` of them are sent to every task and
    looked up while it reads the child table, which is neither shuffled nor sorted.
    """
    child_keys = child.select(F.col(col).alias("_k"), F.lit(False).alias("_known"))
    parent_keys = parent.select(F.col(field_name).alias("_k"), F.lit(True).alias("_known"))
    keys = child_keys.unionByName(parent_keys).where(F.col("_k").isNotNull())
    orphans = _stored(keys.groupBy("_k").agg(F.bool_or("_known").alias("_known")).where(~F.col("_known")).select("_k"))
    if orphans.count() <= SENT_KEYS:
        orphans = F.broadcast(orphans)
    return child.withColumn("_k", F.col(col)).join(orphans, "_k", "left_semi").drop("_k")


def check_positive(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col) <= 0)


def check_below(df: DataFrame, col: str, minimum) -> DataFrame:
    return df.where(F.col(col) < minimum)


def check_min_row_count(df: DataFrame, n: int) -> DataFrame:
    """One row (cnt) when the table holds fewer than n rows, including none."""
    return df.agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") < n)


def check_no_nulls(df: DataFrame) -> DataFrame:
    """Rows with a NULL in any column, the columns taken from the schema."""
    return df.where(reduce(or_, [F.col(c).isNull() for c in df.columns]))


def check_temporal_order(parent: DataFrame, child: DataFrame, key: str, created: str, event: str) -> DataFrame:
    """Joined pairs whose child event is at or before the parent's creation.

    Parents created no earlier than their first event are found and stored
    first. They are usually few, so that Spark looks them up while it reads the
    child table. Rows with a NULL time cannot violate and are filtered first.
    """
    p = parent.where(F.col(created).isNotNull())
    c = child.where(F.col(event).isNotNull())
    first = c.groupBy(key).agg(F.min(event).alias("_first"))
    late = _stored(p.join(first, key).where(F.col(created) >= F.col("_first")).select(*p.columns))
    return c.join(late, key).where(F.col(created) >= F.col(event))


def check_equal_row_count(df: DataFrame, other: DataFrame) -> DataFrame:
    """(count_a, count_b) when the two tables hold different numbers of rows.

    Both counts come out of one aggregation over the union of the two scans.
    """
    side = df.select(F.lit(True).alias("_a")).unionByName(other.select(F.lit(False).alias("_a")))
    counts = side.agg(F.count_if(F.col("_a")).alias("count_a"), F.count_if(~F.col("_a")).alias("count_b"))
    return counts.where(F.col("count_a") != F.col("count_b"))


def check_column_type(spark: SparkSession, schema: StructType, col: str, expected: str) -> DataFrame:
    """(column_name, expected, actual) when a column is not of the expected type family."""
    fields = {f.name.lower(): f.dataType for f in schema.fields}
    dtype = fields.get(col.lower())
    ok = dtype is not None and (isinstance(dtype, DecimalType) if expected == "decimal"
                                else dtype.simpleString() == expected)
    rows = [] if ok else [(col, expected, dtype.simpleString() if dtype is not None else None)]
    return spark.createDataFrame(rows, "column_name string, expected string, actual string")


def check_quantile_between(df: DataFrame, col: str, q: float, lo=None, hi=None) -> DataFrame:
    """The exact interpolated q-quantile, when it lies outside [lo, hi]."""
    v = F.col("quantile_value")
    out = df.agg(F.percentile(F.col(col).cast("double"), F.lit(q)).alias("quantile_value"))
    return out.where(v.isNotNull() & _outside(v, lo, hi))


def check_max_between(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    v = F.col("max_value")
    return df.agg(F.max(col).alias("max_value")).where(v.isNotNull() & _outside(v, lo, hi))


def check_values_between(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    return df.where(F.col(col).isNotNull() & _outside(F.col(col), lo, hi))


def _outside(v: F.Column, lo, hi) -> F.Column:
    conds = []
    if lo is not None:
        conds.append(v < F.lit(lo))
    if hi is not None:
        conds.append(v > F.lit(hi))
    return reduce(or_, conds) if conds else F.lit(False)


def check_distinct_count(df: DataFrame, col: str, n: int) -> DataFrame:
    """The exact distinct count of non-NULL values, when it is not n."""
    return (df.where(F.col(col).isNotNull()).select(col).distinct()
            .agg(F.count(F.lit(1)).alias("distinct_count")).where(F.col("distinct_count") != n))


def check_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose non-NULL value does not match the whole pattern."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).rlike(pattern))


def check_required_columns(spark: SparkSession, results: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """(result_name, column_name, problem) for missing columns and empty results.

    Names are compared lower-cased; extra columns are allowed. Emptiness is
    tested with ``isEmpty``, which stops at the first row.
    """
    rows = []
    for name, (df, required) in results.items():
        have = {c.lower() for c in df.columns}
        rows.extend((name, c, "missing column") for c in required if c.lower() not in have)
        if df.isEmpty():
            rows.append((name, None, "empty"))
    return spark.createDataFrame(rows, "result_name string, column_name string, problem string")


def count_violations(df: DataFrame, conditions: dict[str, Column]) -> dict[str, int]:
    """How many rows meet each condition, all counted in one pass."""
    return df.agg(*[F.count_if(condition).alias(name) for name, condition in conditions.items()]).first().asDict()


@dataclass
class Check:
    """A named check bound to a relation, with its severity."""
    name: str
    relation: str
    violations: Callable[[], DataFrame]
    severity: str = "error"
    needs: list = field(default_factory=list)


REPORT_DDL = "check_name string, relation string, severity string, failures bigint, status string"


def run_checks(spark: SparkSession, checks: list[Check], failures_dir: str | None = None,
               relation: str | None = None, parallelism: int = 8) -> DataFrame:
    """Run checks and report (check_name, relation, severity, failures, status).

    When ``failures_dir`` is given each check's violating rows are stored in
    their own table there (replacing the previous run's), and the failure
    count is read back from the stored table so each check runs once.
    Checks are submitted from several driver threads; Spark runs their jobs
    side by side, so many small checks share the executors.
    """
    from concurrent.futures import ThreadPoolExecutor

    selected = [c for c in checks if relation is None or c.relation == relation]

    def run_one(chk: Check) -> tuple:
        v = chk.violations()
        if failures_dir is not None:
            path = store_failures(v, failures_dir, chk.name)
            n = spark.read.parquet(path).count()
        else:
            n = v.count()
        status = "pass" if n == 0 else ("warn" if chk.severity == "warn" else "fail")
        return (chk.name, chk.relation, chk.severity, n, status)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(selected)))) as pool:
        rows = list(pool.map(run_one, selected))
    return spark.createDataFrame(rows, REPORT_DDL)
