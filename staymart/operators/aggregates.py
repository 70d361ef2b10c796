"""Aggregations for the dashboards and analyses.

Grouped aggregates run as partial (map-side) plus final aggregation, so a hot
group is combined on every executor before the shuffle. Group totals are
window sums over the already aggregated counts, never a join back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions.columns import clean_label
from staymart.functions.stats import is_significant, round_half_even, two_proportion_z
from staymart.operators.joins import FULL_MOON, NOT_FULL_MOON

POSITIVE = "positive"


def exact_mean(col: str) -> F.Column:
    """Mean of a decimal column as a double: exact decimal sum / non-NULL count."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def avg_price_by_room_type(listings: DataFrame) -> DataFrame:
    """Mean price per raw room type over cleansed listings -> (room_type, avg_price)."""
    return listings.groupBy("room_type").agg(exact_mean("price").alias("avg_price"))


def price_summary(listings_wide: DataFrame) -> DataFrame:
    """Mean price and row count per room type, dearest first -> (room_type, avg_price, n)."""
    return (listings_wide.groupBy("room_type")
            .agg(exact_mean("price").alias("avg_price"), F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc_nulls_last("avg_price"), F.asc_nulls_last("room_type")))


def top_hosts(listings_wide: DataFrame, n: int = 10) -> DataFrame:
    """Hosts with the most listings -> (host_id, host_name, listings), top n.

    Ties are broken by host_id, then host_name, NULLs last. The sort and limit
    are planned as a single top-k (TakeOrderedAndProject), so only n rows per
    partition reach the final merge.
    """
    if not 5 <= n <= 50:
        raise ValueError("n must lie between 5 and 50")
    return (listings_wide.groupBy("host_id", "host_name").agg(F.count(F.lit(1)).alias("listings"))
            .orderBy(F.desc("listings"), F.asc_nulls_last("host_id"), F.asc_nulls_last("host_name"))
            .limit(n))


def sentiment_counts(mart: DataFrame) -> DataFrame:
    """Reviews per raw (is_full_moon, review_sentiment), NULL sentiment kept."""
    return (mart.groupBy("is_full_moon", "review_sentiment").agg(F.count(F.lit(1)).alias("reviews"))
            .orderBy(F.asc_nulls_last("is_full_moon"), F.asc_nulls_last("review_sentiment")))


def labelled_reviews(mart: DataFrame) -> DataFrame:
    """Mart rows with a sentiment, flag and sentiment normalised -> (moon_flag, review_sentiment)."""
    return (mart.where(F.col("review_sentiment").isNotNull())
            .select(clean_label(F.col("is_full_moon")).alias("moon_flag"),
                    clean_label(F.col("review_sentiment")).alias("review_sentiment")))


def sentiment_share(mart: DataFrame) -> DataFrame:
    """Share of each sentiment within its flag -> (moon_flag, review_sentiment, n, total, pct)."""
    counts = labelled_reviews(mart).groupBy("moon_flag", "review_sentiment").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("moon_flag"))
    return (counts.withColumn("total", total)
            .withColumn("pct", F.try_divide(F.col("n").cast("double"), F.col("total").cast("double")))
            .orderBy(F.asc_nulls_last("moon_flag"), F.asc_nulls_last("review_sentiment")))


def sentiment_share_pivot(share: DataFrame) -> DataFrame:
    """Sentiment x flag table of percentages rounded to 2 places; absent cells 0."""
    pct = round_half_even(F.col("pct") * F.lit(100.0), 2)
    pivot = (share.groupBy("review_sentiment")
             .agg(F.max(F.when(F.col("moon_flag") == FULL_MOON, pct)).alias("full_moon"),
                  F.max(F.when(F.col("moon_flag") == NOT_FULL_MOON, pct)).alias("not_full_moon")))
    return pivot.fillna(0.0, subset=["full_moon", "not_full_moon"]).orderBy(F.asc_nulls_last("review_sentiment"))


def sentiment_count_pivot(mart: DataFrame) -> DataFrame:
    """Sentiment x flag contingency table of review counts; absent cells 0."""
    labelled = labelled_reviews(mart)
    return (labelled.groupBy("review_sentiment")
            .agg(F.count_if(F.col("moon_flag") == FULL_MOON).alias("full_moon"),
                 F.count_if(F.col("moon_flag") == NOT_FULL_MOON).alias("not_full_moon"))
            .orderBy(F.asc_nulls_last("review_sentiment")))


def ztest_columns(x1="x1", n1="n1", x2="x2", n2="n2") -> list:
    z = two_proportion_z(F.col(x1), F.col(n1), F.col(x2), F.col(n2))
    return [
        F.col(x1), F.col(n1), F.col(x2), F.col(n2),
        F.try_divide(F.col(x1).cast("double"), F.col(n1).cast("double")).alias("p1"),
        F.try_divide(F.col(x2).cast("double"), F.col(n2).cast("double")).alias("p2"),
        z.alias("z"), is_significant(z).alias("significant"),
    ]


def two_group_ztest(rows: DataFrame, group_col: str, group1, group2, success, by: list[str] | None = None) -> DataFrame:
    """Pooled z-test of a success rate between two groups, optionally per key.

    ``success`` is a boolean column. One aggregation gives x and n of both
    groups; groups where either side is empty return no row.
    """
    g = F.col(group_col)
    aggs = [
        F.count_if((g == group1) & success).cast("bigint").alias("x1"),
        F.count_if(g == group1).cast("bigint").alias("n1"),
        F.count_if((g == group2) & success).cast("bigint").alias("x2"),
        F.count_if(g == group2).cast("bigint").alias("n2"),
    ]
    counted = rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)
    counted = counted.where((F.col("n1") > 0) & (F.col("n2") > 0))
    return counted.select(*([F.col(c) for c in (by or [])] + ztest_columns()))


def fullmoon_ztest(mart: DataFrame) -> DataFrame:
    """Positive rate on the day after a full moon against all other days."""
    labelled = labelled_reviews(mart)
    return two_group_ztest(labelled, "moon_flag", FULL_MOON, NOT_FULL_MOON,
                           F.col("review_sentiment") == F.lit(POSITIVE))


def value_counts(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """(group..., value, _n): rows per group and non-NULL value, combined map-side."""
    return df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))


def median_from_counts(counts: DataFrame, group_cols: list[str], value_col: str, out_col: str = "median") -> DataFrame:
    """Exact median per group from ``value_counts`` output (mean of the two
    middle values for an even count).

    Each group's distinct values are walked in order by a window with a
    running count; the window sort spills to disk, so memory does not grow
    with the number of distinct values of a group.
    """
    ordered = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group_cols)
    counts = counts.withColumn("_cum", F.sum("_n").over(ordered)).withColumn("_total", F.sum("_n").over(whole))
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.ceil((F.col("_total") + 1) / 2)
    picked = counts.groupBy(*group_cols).agg(
        F.min(F.when(F.col("_cum") >= lo, F.col(value_col))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi, F.col(value_col))).alias("_hi"))
    return picked.select(*group_cols, ((F.col("_lo").cast("double") + F.col("_hi").cast("double")) / 2).alias(out_col))


def exact_median(df: DataFrame, group_cols: list[str], value_col: str, out_col: str = "median") -> DataFrame:
    """Exact median per group, from ordered per-value counts (see ``median_from_counts``)."""
    return median_from_counts(value_counts(df, group_cols, value_col), group_cols, value_col, out_col)
