"""Setting rows aside that fail error-level rules, each with its reasons.

Relations are judged in the order in which they depend on each other: a
rejected host rejects its listings, and a rejected listing its reviews. A judged
relation holds all rows it was given; ``reasons`` is empty for the kept ones.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.operators.joins import skew_safe_join
from staymart.operators.staging import DIM_LISTINGS_COLUMNS, cleanse_hosts, cleanse_listings, review_fact

REASONS = "reasons"


def reasons(rules: dict[str, Column]) -> Column:
    """The names of the rules whose condition holds; a NULL condition does not."""
    return F.filter(F.array(*[F.when(condition, F.lit(name)) for name, condition in rules.items()]), lambda name: name.isNotNull())


def kept(judged: DataFrame) -> DataFrame:
    return judged.where(F.size(REASONS) == 0).drop(REASONS)


def judge_hosts(raw_hosts: DataFrame, flags: list[str]) -> DataFrame:
    """Cleansed hosts with reasons: a superhost flag outside the list."""
    hosts = cleanse_hosts(raw_hosts)
    return hosts.withColumn(REASONS, reasons({"superhost flag not allowed": ~F.col("is_superhost").isin(flags)}))


def judge_listings(raw_listings: DataFrame, kept_hosts: DataFrame, room_types: list[str], price_pattern: str) -> DataFrame:
    """Cleansed listings, the raw price text and reasons.

    Rows that pass every rule of their own must also have an id to themselves.
    Of equal rows one stays; of different rows with one id the latest stays, or
    none if several are latest.
    """
    rows = cleanse_listings(raw_listings, F.col("price_str").alias("price_text"))
    known = kept_hosts.select("host_id", F.lit(True).alias("_known")).distinct()
    rows = rows.join(known, "host_id", "left").select(*rows.columns, "_known")
    judged = rows.withColumn(REASONS, reasons({
        "missing value": reduce(or_, [F.col(c).isNull() for c in DIM_LISTINGS_COLUMNS]),
        "minimum stay below one night": F.col("minimum_nights") < 1,
        "room type not allowed": ~F.col("room_type").isin(room_types),
        "host not kept": F.col("host_id").isNotNull() & F.col("_known").isNull(),
        "price text not a dollar amount": ~F.col("price_text").rlike(price_pattern),
    })).drop("_known")

    # equal rows are counted before their id brings them together
    passed = judged.where(F.size(REASONS) == 0).groupBy(*DIM_LISTINGS_COLUMNS).agg(
        F.count("*").alias("copies"), F.min("price_text").alias("price_text"))
    same_id = Window.partitionBy("listing_id")
    latest = F.col("updated_at") == F.max("updated_at").over(same_id)
    ranked = passed.withColumn("_latest", latest).withColumn("_n_latest", F.count_if("_latest").over(same_id))
    own = reasons({"older row of its id": ~F.col("_latest"), "one of several latest rows of its id": F.col("_latest") & (F.col("_n_latest") > 1)})
    repeated = F.transform(F.sequence(F.lit(1), F.col("copies")),
                           lambda copy: F.when(copy == 1, F.col(REASONS)).otherwise(F.array(F.lit("repeated row"))))
    unique = ranked.withColumn(REASONS, own).withColumn(REASONS, F.explode(repeated)).select(*judged.columns)
    return judged.where(F.size(REASONS) > 0).unionByName(unique)


def judge_reviews(raw_reviews: DataFrame, kept_listings: DataFrame, sentiments: list[str]) -> DataFrame:
    """Review fact rows, any landing time, and reasons.

    Reviews without text are no fact rows and do not appear. A review without a
    date passes the comparison with its listing's creation.
    """
    known = kept_listings.select("listing_id", F.col("created_at").alias("_created_at"), F.lit(True).alias("_known"))
    # one listing can hold a large share of all reviews; their keys are made after the join, which then moves less
    rows = skew_safe_join(raw_reviews.where(F.col("comments").isNotNull()), known, "listing_id", "left")
    rows = review_fact(rows, *[c for c in ("loaded_at",) if c in raw_reviews.columns], "_created_at", "_known")
    return rows.withColumn(REASONS, reasons({
        "reviewer missing": F.col("reviewer_name").isNull(),
        "sentiment not allowed": ~F.col("review_sentiment").isin(sentiments),
        "listing not kept": F.col("_known").isNull(),
        "not after its listing's creation": F.col("review_date") <= F.col("_created_at"),
    })).drop("_known", "_created_at")
