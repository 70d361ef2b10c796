"""Joins: listings with hosts, and the lunar-calendar flag on reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions.columns import null_safe_greatest

FULL_MOON = "full moon"
NOT_FULL_MOON = "not full moon"

def listings_with_hosts(listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Wide listing table: each cleansed listing with its host's name and flag.

    A left join on host_id keeps listings with a NULL or unknown host; host
    ids are unique in the host dimension, so the row count is unchanged.
    updated_at is the later of the two, and NULL when either side is NULL or
    there is no host.
    """
    h = hosts.select(
        "host_id",
        F.col("host_name"),
        F.col("is_superhost").alias("host_is_superhost"),
        F.col("updated_at").alias("host_updated_at"),
    )
    joined = listings.join(h, on="host_id", how="left")
    return joined.select(
        "listing_id", "listing_name", "room_type", "minimum_nights", "price",
        "host_id", "host_name", "host_is_superhost", "created_at",
        null_safe_greatest(F.col("updated_at"), F.col("host_updated_at")).alias("updated_at"),
    )


def flag_full_moon(facts: DataFrame, calendar: DataFrame, time_col: str = "review_date",
                   offset_days: int = 1, flag_col: str = "is_full_moon") -> DataFrame:
    """Flag rows whose calendar day is ``offset_days`` after a full-moon date.

    The calendar has at most one row for each day, so it is broadcast and the
    fact is never shuffled. NULL times and days outside the calendar get
    'not full moon'.
    """
    cal = calendar.select(F.date_add("full_moon_date", offset_days).alias("_flag_day")).distinct()
    cal = F.broadcast(cal).withColumn("_hit", F.lit(True))
    joined = facts.join(cal, F.to_date(F.col(time_col)) == F.col("_flag_day"), "left")
    flag = F.when(F.col("_hit"), F.lit(FULL_MOON)).otherwise(F.lit(NOT_FULL_MOON))
    return joined.select(*[F.col(c) for c in facts.columns], flag.alias(flag_col))


# Keys holding at least this share of the large side's rows are salted.
HOT_KEY_FRACTION = 0.01
# Number of salt values a hot key's rows are spread over.
HOT_KEY_SALTS = 32


def skew_safe_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                   hot_fraction: float = HOT_KEY_FRACTION, salts: int = HOT_KEY_SALTS) -> DataFrame:
    """Equi-join that spreads hot keys of the large side over several tasks.

    Hot-key candidates come from one JVM-side frequent-items pass over the
    large side's key column (``freqItems``): every key with at least
    ``hot_fraction`` of the rows is among them, and there are at most about
    ``1 / hot_fraction`` candidates, so the list is broadcast with a proven
    size bound (a candidate that is not really hot is merely salted). Rows of
    hot keys get a salt derived
    from their own content on the large side, and the small side's rows of
    those keys are copied once per salt; all other rows keep salt 0. The
    join on (key, salt) then gives exactly the rows of the plain join, with
    no task receiving more than ``1 / salts`` of a hot key's rows. Tasks keep
    only their part of the small side in memory; the large side is not sorted.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_safe_join supports inner and left joins")
    candidates = big.select(key).stat.freqItems([key], hot_fraction).first()[0]
    key_type = big.schema[key].dataType.simpleString()
    hot = F.broadcast(big.sparkSession.createDataFrame(
        [(v,) for v in candidates if v is not None], f"_hot_key {key_type}").withColumn("_hot", F.lit(True)))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts))
    b = (big.join(hot, F.col(key) == F.col("_hot_key"), "left")
         .withColumn("_salt", F.when(F.col("_hot"), salt).otherwise(F.lit(0)))
         .drop("_hot_key", "_hot"))
    s = (small.join(hot, F.col(key) == F.col("_hot_key"), "left")
         .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                                        .otherwise(F.array(F.lit(0)))))
         .drop("_hot_key", "_hot"))
    return b.join(s.hint("shuffle_hash"), [key, "_salt"], how).drop("_salt")
