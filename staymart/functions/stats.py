"""Statistical column expressions: pooled z-test, exact quantiles, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 5% critical value of the standard normal distribution.
Z_CRITICAL_95 = 1.96


def two_proportion_z(x1: Column, n1: Column, x2: Column, n2: Column) -> Column:
    """Pooled two-proportion z statistic of x1/n1 against x2/n2.

    ``z = (p1 - p2) / sqrt(p (1 - p) (1/n1 + 1/n2))`` with the pooled rate
    ``p = (x1 + x2) / (n1 + n2)``. NULL when either group is empty or the
    standard error is 0 (all successes or none).
    """
    x1d, n1d, x2d, n2d = (c.cast("double") for c in (x1, n1, x2, n2))
    p1 = F.try_divide(x1d, n1d)
    p2 = F.try_divide(x2d, n2d)
    pooled = F.try_divide(x1d + x2d, n1d + n2d)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.try_divide(F.lit(1.0), n1d) + F.try_divide(F.lit(1.0), n2d)))
    return F.when(se > 0, (p1 - p2) / se)


def is_significant(z: Column, critical: float = Z_CRITICAL_95) -> Column:
    """``|z| > critical``; NULL when z is NULL."""
    return F.abs(z) > F.lit(critical)


def exact_quantile(col: Column, q) -> Column:
    """Exact quantile with linear interpolation at position ``(N - 1) q``.

    Spark's ``percentile`` keeps one counter per distinct value, so memory is
    bounded by the distinct values of a group, not by its row count.
    """
    return F.percentile(col.cast("double"), F.lit(q) if not isinstance(q, (list, tuple)) else F.array(*[F.lit(v) for v in q]))


def round_half_even(col: Column, places: int = 2) -> Column:
    """Round the binary double to ``places`` decimals, halves to even.

    ``rint(x * 10^k) / 10^k``: a share of 1/32 gives 3.12, as a dataframe
    library's ``round`` does.
    """
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)
