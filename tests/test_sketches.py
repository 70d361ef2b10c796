"""Approximate jobs against exact answers computed in DuckDB."""

import math

import pytest

from staymart.operators import sketches as sk
from staymart.plans import sketches as plans
from tests.support import data_root, duck

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_bounds(spark, scale):
    root = data_root(scale)
    con = duck(root)
    n = con.sql("SELECT count(*) FROM reviews").fetchall()[0][0]
    exact = dict(con.sql("SELECT listing_id, count(*) FROM reviews GROUP BY 1").fetchall())
    got = {r.listing_id: r.est_reviews for r in plans.heavy_hitter_listings(spark, root).collect()}
    assert all(k in got for k, v in exact.items() if v >= 0.01 * n)
    assert all(exact[k] >= 0.009 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_heavy_hitters_on_skewed_rows(spark):
    # one key holds a third of the rows, the rest are spread thin
    rows = [(1,)] * 3000 + [(i,) for i in range(2, 6002)] + [(7,)] * 200
    df = spark.createDataFrame(rows, "k bigint").repartition(5)
    got = {r.k: r.est_reviews for r in sk.heavy_hitters(df, "k", fraction=0.01, slack=0.002).collect()}
    n = len(rows)
    assert set(got) == {1, 7}
    assert abs(got[1] - 3000) <= 0.002 * n and abs(got[7] - 201) <= 0.002 * n


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_reviewers_bounds(spark, scale):
    root = data_root(scale)
    exact = {r[0]: (r[1], r[2]) for r in duck(root).sql(
        "SELECT listing_id, count(*), count(DISTINCT reviewer_name) FROM reviews GROUP BY 1").fetchall()}
    got = {r.listing_id: (r.reviews, r.approx_reviewers)
           for r in plans.approx_distinct_reviewers_per_listing(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(got[k][0] == exact[k][0] for k in exact)
    assert all(abs(got[k][1] - exact[k][1]) <= max(2, 0.05 * exact[k][1]) for k in exact)
    close = sum(abs(got[k][1] - exact[k][1]) <= max(1, 0.02 * exact[k][1]) for k in exact)
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("scale", SCALES)
def test_monthly_reviewer_sketches_roll_up(spark, scale):
    root = data_root(scale)
    con = duck(root)
    where = "WHERE date IS NOT NULL AND reviewer_name IS NOT NULL"
    months = {r[0]: (r[1], r[2]) for r in con.sql(
        f"SELECT date_trunc('month', date)::DATE, count(*), count(DISTINCT reviewer_name) FROM reviews {where} "
        "GROUP BY 1").fetchall()}
    got = {r.review_month: (r.reviews, r.approx_reviewers)
           for r in plans.approx_monthly_distinct_reviewers(spark, root).collect()}
    assert set(got) == set(months)
    assert all(got[m][0] == months[m][0] and abs(got[m][1] - months[m][1]) <= 0.03 * months[m][1] for m in months)
    years = dict(con.sql(f"SELECT year(date), count(DISTINCT reviewer_name) FROM reviews {where} GROUP BY 1").fetchall())
    rolled = {r.review_year: r.approx_reviewers
              for r in plans.yearly_reviewers_from_months(plans.monthly_reviewer_sketches(spark, root)).collect()}
    assert all(abs(rolled[y] - years[y]) <= 0.03 * years[y] for y in years)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_price_quantile_ranks(spark, scale):
    root = data_root(scale)
    from staymart.plans.common import PRICE_SQL
    con = duck(root)
    values = {}
    for room_type, price in con.sql(f"SELECT room_type, CAST({PRICE_SQL} AS DOUBLE) FROM listings").fetchall():
        if price is not None:
            values.setdefault(room_type, []).append(price)
    got = plans.approx_price_quantiles(spark, root).collect()
    assert {r.room_type for r in got} == set(values)
    for r in got:
        v = sorted(values[r.room_type])
        n = len(v)
        assert r.n_priced == n
        for q, est in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n, (r.room_type, q, est)
