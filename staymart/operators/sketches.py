"""Approximate aggregates with bounded memory per group.

* Quantiles: ``percentile_approx`` (a Greenwald-Khanna style summary) returns
  real values whose rank error is at most ``1 / accuracy`` of the group size.
* Distinct counts: DataSketches HLL sketches (``hll_sketch_agg``). A sketch
  stays a short exact list for small groups and a fixed-size register array
  for large ones, and sketches merge (``hll_union_agg``), so monthly sketches
  roll up to years without re-reading rows.
* Heavy hitters: ``approx_top_k`` keeps a bounded number of counters per
  partition, however skewed the keys are, and merges them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Register count exponent of the HLL sketches: 2^14 registers, a relative
# standard error of about 0.8%.
HLL_LG_K = 14


def approx_quantiles(df: DataFrame, group_cols: list[str], value_col: str, qs: list[float],
                     names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group, with the exact count of non-NULL values."""
    v = F.col(value_col).cast("double")
    out = (df.where(F.col(value_col).isNotNull()).groupBy(*group_cols)
           .agg(F.count(F.lit(1)).alias("n_priced"),
                F.percentile_approx(v, qs, accuracy).alias("_q")))
    return out.select(*group_cols, "n_priced", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_sketch(col: str, lg_k: int = HLL_LG_K) -> F.Column:
    """Mergeable HLL sketch of the distinct non-NULL values of a column."""
    return F.hll_sketch_agg(F.col(col), lg_k)


def sketch_estimate(sketch: F.Column) -> F.Column:
    return F.hll_sketch_estimate(sketch).cast("bigint")


def merge_sketches(sketch_col: str) -> F.Column:
    """Union of sketches, e.g. months into a year (aggregate function)."""
    return F.hll_union_agg(F.col(sketch_col), True)


def heavy_hitters(df: DataFrame, key: str, fraction: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Keys holding at least ``fraction`` of all rows, with estimated counts.

    Every key with at least ``fraction * N`` rows is returned and none with
    fewer than ``(fraction - slack) * N``; estimates overcount by at most
    ``slack * N``. One aggregate reads the data once. Rows without a key count
    towards N only.
    """
    # A summary with room for m items, of which three quarters are tracked, errs by at most 3.5 N / m.
    tracked = math.ceil(0.75 * 3.5 / slack)
    found = math.ceil(1 / (fraction - slack))
    summary = df.agg(F.count("*").alias("n"), F.expr(f"approx_top_k({key}, {found}, {tracked})").alias("top"))
    return (summary.select("n", F.explode("top").alias("top"))
            .where(F.col("top.item").isNotNull() & (F.col("top.count") >= fraction * F.col("n")))
            .select(F.col("top.item").alias(key), F.col("top.count").alias("est_reviews")))
