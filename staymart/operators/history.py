"""Type-2 history of a daily feed of full exports, such as listings or hosts.

Each run merges one day's export into the history by ``id`` and ``updated_at``:

* an id without an open version gets one;
* an open version whose id arrives with a later ``updated_at`` is closed and
  a new version opened, even if nothing else changed;
* an equal or earlier ``updated_at`` changes nothing, even if other columns
  differ;
* an open id missing from the export is closed at the start of the export day.

A new version starts at the later of its ``updated_at`` and the id's last
``valid_to``, so versions never overlap; the replaced version ends there.
Intervals are half-open and a NULL ``valid_to`` marks the current version.

Each run stores the whole history as one new version, named for its export day.
A run that stopped leaves no version and is simply run again; a finished day is
not applied twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staymart.functions.columns import timestamp_text
from staymart.sources.tables import latest_version, read_table, write_version

SOURCE_COLUMNS = ["id", "listing_url", "name", "room_type", "minimum_nights", "host_id", "price",
                  "created_at", "updated_at"]
VERSION_DDL = "scd_id string, valid_from timestamp_ntz, valid_to timestamp_ntz"
HISTORY_COLUMNS = SOURCE_COLUMNS + ["scd_id", "valid_from", "valid_to"]


class InvalidExtract(ValueError):
    """A day's export cannot be merged (repeated or NULL id, NULL updated_at)."""


def version_key(id_col: F.Column, valid_from: F.Column) -> F.Column:
    """scd_id: lower-case MD5 hex of id and valid_from as text, joined by '-'."""
    return F.md5(F.concat_ws("-", F.coalesce(id_col.cast("string"), F.lit("<null>")),
                             F.coalesce(timestamp_text(valid_from), F.lit("<null>"))))


def history_schema(extracts: DataFrame) -> StructType:
    """The columns of the export without its day, then those of a version."""
    source = [f for f in extracts.schema if f.name != "extract_day"]
    return StructType(source + StructType.fromDDL(VERSION_DDL).fields)


def merge_day(history: DataFrame, day_rows: DataFrame, day: dt.date) -> DataFrame:
    """The whole history after merging one day's export."""
    source = [c for c in day_rows.columns if c != "extract_day"]
    closed = history.where(F.col("valid_to").isNotNull())
    ended = closed.groupBy(F.col("id").alias("n_id")).agg(F.max("valid_to").alias("last_end"))
    new = day_rows.select(*[F.col(c).alias(f"n_{c}") for c in source]).join(ended, "n_id", "left")
    both = history.where(F.col("valid_to").isNull()).join(new, F.col("id") == F.col("n_id"), "full_outer")

    opens = F.col("n_id").isNotNull() & (F.col("id").isNull() | (F.col("n_updated_at") > F.col("updated_at")))
    start = F.greatest("n_updated_at", "last_end")
    end = F.when(F.col("n_id").isNull(), F.lit(day).cast("timestamp_ntz")).when(opens, start)
    old = F.when(F.col("id").isNotNull(), F.struct(*source, "scd_id", "valid_from", end.alias("valid_to")))
    opened = F.when(opens, F.struct(*[F.col(f"n_{c}").alias(c) for c in source],
                                    version_key(F.col("n_id"), start).alias("scd_id"), start.alias("valid_from"),
                                    F.lit(None).cast("timestamp_ntz").alias("valid_to")))
    merged = both.select(F.explode(F.array(old, opened)).alias("version")).where(F.col("version").isNotNull())
    return closed.unionByName(merged.select("version.*"))


def extract_days(extracts: DataFrame) -> list[tuple[dt.date, dict]]:
    """The export days present, oldest first, each with the counts of its rows that cannot be merged."""
    days = extracts.groupBy("extract_day").agg(
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_if(F.col("updated_at").isNull()).alias("null_updated"),
        (F.count("id") - F.count_distinct("id")).alias("repeated_ids"))
    rows = [r.asDict() for r in days.where(F.col("extract_day").isNotNull()).orderBy("extract_day").collect()]
    return [(row.pop("extract_day"), row) for row in rows]


def replay_extracts(spark: SparkSession, extracts: DataFrame, base: str) -> DataFrame:
    """Apply every export day later than the newest run, oldest first, each as a
    run of its own; return the whole history.

    A day that cannot be merged raises ``InvalidExtract`` before anything of it
    is written. The days before it stay applied.
    """
    applied = latest_version(spark, base)
    later = extracts if applied is None else extracts.where(F.col("extract_day") > F.lit(applied[0]).cast("date"))
    schema = history_schema(extracts)
    history = spark.createDataFrame([], schema) if applied is None else read_table(spark, applied[1], schema)
    for day, problems in extract_days(later):
        if any(problems.values()):
            raise InvalidExtract(f"export of {day} rejected: {problems}")
        merged = merge_day(history, later.where(F.col("extract_day") == F.lit(day)), day)
        history = read_table(spark, write_version(merged, base, day.isoformat()), schema)
    return history


def timeline(history: DataFrame) -> DataFrame:
    """Cut the time of each id, from the beginning to the end, into its versions
    and the gaps around them.

    Returns ``id``, ``starts``, ``ends`` (NULL for no limit) and ``version``, a
    struct of the history's columns that is NULL in a gap.
    """
    versions = history.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    in_order = Window.partitionBy("id").orderBy("valid_from")
    row = F.struct(*history.columns)
    piece = lambda starts, ends, version: F.struct(starts.alias("starts"), ends.alias("ends"), version.alias("version"))
    no_version = F.when(F.lit(False), row)
    before = F.when(F.col("previous_end").isNull() | (F.col("previous_end") < F.col("valid_from")),
                    piece(F.col("previous_end"), F.col("valid_from"), no_version))
    after = F.when(F.col("next_start").isNull() & F.col("valid_to").isNotNull(),
                   piece(F.col("valid_to"), F.lit(None).cast("timestamp_ntz"), no_version))
    pieces = F.array(before, piece(F.col("valid_from"), F.col("valid_to"), row), after)
    return (versions.withColumn("previous_end", F.lag("valid_to").over(in_order))
            .withColumn("next_start", F.lead("valid_from").over(in_order))
            .select("id", F.explode(pieces).alias("piece")).where(F.col("piece").isNotNull())
            .select("id", "piece.*"))


def listings_with_host_versions(listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Split each listing version wherever a version of its host begins or ends.

    The host's name and flag are NULL in pieces where the host has no version.
    A host has at most a few versions for each export day, so a host with many
    listings adds only so many rows for each of them.
    """
    cuts = timeline(hosts).withColumnRenamed("id", "cut_host")
    versions = listings.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    meets = ((F.col("host_id") == F.col("cut_host"))
             & (F.col("ends").isNull() | (F.col("ends") > F.col("valid_from")))
             & (F.col("starts").isNull() | F.col("valid_to").isNull() | (F.col("starts") < F.col("valid_to"))))
    return versions.join(cuts, meets, "left").select(
        F.col("id").alias("listing_id"), "room_type", "price", "host_id", F.col("version.name").alias("host_name"),
        F.col("version.is_superhost").alias("host_is_superhost"),
        F.greatest("valid_from", "starts").alias("valid_from"), F.least("valid_to", "ends").alias("valid_to"))


def versions_as_of(history: DataFrame, at) -> DataFrame:
    """The version of each id valid at ``at`` (half-open intervals)."""
    t = F.lit(at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def history_problems(history: DataFrame) -> DataFrame:
    """(id, problem, n): several open versions, overlapping or empty intervals.

    Versions of an id are ordered by valid_from in a window; an interval
    overlaps an earlier one when it starts before the latest earlier end,
    and a later one when the next start falls before its own end. No pairs
    of versions are formed.
    """
    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    end = F.coalesce(F.col("valid_to"), far)
    v = history.select("id", "valid_from", "valid_to", end.alias("end_"))
    nonempty = v.where(F.col("end_") > F.col("valid_from"))
    w = Window.partitionBy("id").orderBy("valid_from", "end_")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    flagged = nonempty.select(
        "id",
        ((F.col("valid_from") < F.max("end_").over(before)) |
         (F.lead("valid_from").over(w) < F.col("end_"))).alias("overlaps"))
    overlap = (flagged.where(F.col("overlaps")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
               .select("id", F.lit("overlap").alias("problem"), "n"))
    several = (v.where(F.col("valid_to").isNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= 2).select("id", F.lit("several open").alias("problem"), "n"))
    empty = (v.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from")))
             .groupBy("id").agg(F.count(F.lit(1)).alias("n"))
             .select("id", F.lit("empty interval").alias("problem"), "n"))
    return several.unionByName(overlap).unionByName(empty)


def consecutive_days(extracts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Export rows paired with the same id's row of the previous export day.

    Days are numbered by a window over the distinct days (one row per day, a
    bounded lookup that is broadcast), and rows meet their predecessors in an
    equi-join on (id, day number). Returns (days, today, previous) where
    ``previous`` is already shifted to the following day's number.
    """

    days = extracts.select("extract_day").distinct()
    numbered = days.withColumn("day_no", F.row_number().over(Window.orderBy("extract_day")))
    numbered = F.broadcast(numbered)
    rows = extracts.join(numbered, "extract_day")
    previous = rows.select(*[F.col(c).alias(f"p_{c}") for c in rows.columns]) \
        .withColumn("p_day_no", F.col("p_day_no") + 1)
    return numbered, rows, previous
