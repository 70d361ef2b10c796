"""Type-2 listing history against a brute-force replay of the feed."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from staymart.operators import history as h
from staymart.plans import history as plans
from staymart.sources.tables import latest_version, list_children
from tests.support import data_root


def brute_force_history(extracts: pd.DataFrame) -> list[tuple]:
    """Replay the export days one by one with plain Python."""
    versions, open_by_id, last_end = [], {}, {}
    for day in sorted(extracts["extract_day"].unique()):
        as_of = dt.datetime(day.year, day.month, day.day)
        rows = extracts[extracts["extract_day"] == day]
        seen = set()
        for r in rows.itertuples(index=False):
            seen.add(r.id)
            current = open_by_id.get(r.id)
            if current is not None and not (r.updated_at > current["updated_at"]):
                continue
            start = r.updated_at if r.id not in last_end else max(r.updated_at, last_end[r.id])
            if current is not None:
                current["valid_to"] = start
                last_end[r.id] = max(last_end.get(r.id, start), start)
            v = {c: getattr(r, c) for c in h.SOURCE_COLUMNS}
            v.update(valid_from=start, valid_to=None)
            versions.append(v)
            open_by_id[r.id] = v
        for key in [k for k in open_by_id if k not in seen]:
            open_by_id.pop(key)["valid_to"] = as_of
            last_end[key] = max(last_end.get(key, as_of), as_of)
    def norm(x):
        return None if x is None or (not isinstance(x, str) and pd.isna(x)) else x
    return sorted((tuple(norm(v[c]) for c in h.SOURCE_COLUMNS + ["valid_from", "valid_to"]) for v in versions),
                  key=lambda t: (t[0], t[-2]))


def _rows(df):
    out = [tuple(r) for r in df.select(*h.SOURCE_COLUMNS, "valid_from", "valid_to").collect()]
    return sorted(out, key=lambda t: (t[0], t[-2]))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_history_equals_brute_force(spark, scale):
    root = data_root(scale)
    extracts = spark.read.parquet(f"{root}/listing_extracts.parquet")
    expected = brute_force_history(extracts.toPandas())
    got = plans.snapshot_listing_history(spark, root)
    assert _rows(got) == expected
    keys = got.where(F.col("scd_id") != F.md5(F.concat_ws(
        "-", F.col("id").cast("string"), F.date_format("valid_from", "yyyy-MM-dd HH:mm:ss.SSSSSS")))).count()
    assert keys == 0


def test_history_laws_and_views(spark):
    root = data_root("sf0.01")
    assert plans.listing_history_integrity(spark, root).count() == 0
    current = plans.current_listings_from_history(spark, root)
    assert current.count() == current.select("id").distinct().count()
    at = dt.datetime(2026, 6, 28, 12)
    as_of = plans.listing_history_as_of(spark, root, at)
    assert as_of.count() == as_of.select("id").distinct().count()
    assert as_of.where((F.col("valid_from") > F.lit(at)) ).count() == 0


def _extract(spark, rows):
    return spark.createDataFrame(rows, "extract_day date, " + ", ".join(
        f"{c} {t}" for c, t in zip(h.SOURCE_COLUMNS, ["bigint", "string", "string", "string", "bigint",
                                                       "bigint", "string", "timestamp_ntz", "timestamp_ntz"])))


def test_golden_history_case(spark, tmp_path):
    """Keys 1-3 at t0; then 1 updated, 2 changed with the same time, 3 gone, 4 new.

    The listing rows are made up for the test.
    """
    t0, t1 = dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 2)
    d1, d2 = dt.date(2026, 6, 2), dt.date(2026, 6, 3)
    def row(d, i, price, ua):
        return (d, i, "u", "n", "Private room", 1, 7, price, t0, ua)

    ext = _extract(spark, [row(d1, 1, "$1", t0), row(d1, 2, "$2", t0), row(d1, 3, "$3", t0),
                           row(d2, 1, "$9", t1), row(d2, 2, "$8", t0), row(d2, 4, "$4", t1)])
    base = str(tmp_path / "hist")
    hist = h.replay_extracts(spark, ext, base)
    got = sorted((r.id, r.price, r.valid_from, r.valid_to) for r in hist.collect())
    as_of2 = dt.datetime(2026, 6, 3)
    assert got == [(1, "$1", t0, t1), (1, "$9", t1, None), (2, "$2", t0, None),
                   (3, "$3", t0, as_of2), (4, "$4", t1, None)]
    # replaying a finished day changes nothing
    again = h.replay_extracts(spark, ext, base)
    assert sorted((r.id, r.price, r.valid_from, r.valid_to) for r in again.collect()) == got
    assert len(list_children(spark, base)) == 2


def _listing(day, i, price, updated):
    """A made-up listing row of an export."""
    return (day, i, "u", "n", "Private room", 1, 7, price, T0, updated)


T0 = dt.datetime(2026, 6, 1)
DAYS = [dt.date(2026, 6, day) for day in range(2, 8)]


def test_bad_day_keeps_the_days_before_it(spark, tmp_path):
    base = str(tmp_path / "hist")
    good = [_listing(DAYS[0], 1, "$1", T0)]
    # the second export repeats an id; it is corrected later
    repeated = [_listing(DAYS[1], 1, "$1", T0), _listing(DAYS[1], 1, "$2", T0)]
    with pytest.raises(h.InvalidExtract):
        h.replay_extracts(spark, _extract(spark, good + repeated), base)
    assert latest_version(spark, base)[0] == "2026-06-02"
    corrected = _extract(spark, good + [_listing(DAYS[1], 2, "$2", T0)])
    assert _rows(h.replay_extracts(spark, corrected, base)) == brute_force_history(corrected.toPandas())


def test_stopped_run_leaves_nothing(spark, tmp_path):
    base = str(tmp_path / "hist")
    first = [_listing(DAYS[0], 1, "$1", T0)]
    h.replay_extracts(spark, _extract(spark, first), base)
    # a run that stopped midway: its files lack the success marker
    wrong = h.replay_extracts(spark, _extract(spark, [_listing(DAYS[1], 9, "$9", T0)]), str(tmp_path / "other"))
    wrong.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{base}/version=2026-06-03~0")
    corrected = _extract(spark, first + [_listing(DAYS[1], 1, "$5", dt.datetime(2026, 6, 2, 9))])
    assert _rows(h.replay_extracts(spark, corrected, base)) == brute_force_history(corrected.toPandas())


def test_future_update_then_absence_and_return(spark, tmp_path):
    future = dt.datetime(2026, 6, 20)
    rows = [_listing(DAYS[0], 1, "$1", T0), _listing(DAYS[1], 1, "$2", future), _listing(DAYS[1], 2, "$3", T0),
            _listing(DAYS[2], 2, "$3", T0), _listing(DAYS[3], 1, "$4", dt.datetime(2026, 6, 4)), _listing(DAYS[3], 2, "$3", T0)]
    extracts = _extract(spark, rows)
    history = h.replay_extracts(spark, extracts, str(tmp_path / "hist"))
    assert set(_rows(history)) == set(brute_force_history(extracts.toPandas()))
    assert (1, "$4", future, None) in {(r.id, r.price, r.valid_from, r.valid_to) for r in history.collect()}
    assert h.history_problems(history).where("problem <> 'empty interval'").count() == 0


def test_listing_versions_are_split_by_host_versions(spark):
    """Made-up histories: host 7 has a gap, host 8 is unknown."""
    at = lambda day: dt.datetime(2026, 6, day)
    version = "valid_from timestamp_ntz, valid_to timestamp_ntz"
    listings = spark.createDataFrame(
        [(1, "r", "$1", 7, at(1), at(10)), (1, "r", "$2", 7, at(10), None), (2, "r", "$3", 8, at(3), None),
         (3, "r", "$4", None, at(3), at(4)), (4, "r", "$5", 7, at(5), at(5))],
        "id long, room_type string, price string, host_id long, " + version)
    hosts = spark.createDataFrame([(7, "Ann", "f", at(2), at(4)), (7, "Ann", "t", at(6), at(12))],
                                  "id long, name string, is_superhost string, " + version)
    got = {(r.listing_id, r.price, r.host_is_superhost, r.valid_from, r.valid_to)
           for r in h.listings_with_host_versions(listings, hosts).collect()}
    assert got == {(1, "$1", None, at(1), at(2)), (1, "$1", "f", at(2), at(4)), (1, "$1", None, at(4), at(6)),
                   (1, "$1", "t", at(6), at(10)), (1, "$2", "t", at(10), at(12)), (1, "$2", None, at(12), None),
                   (2, "$3", None, at(3), None), (3, "$4", None, at(3), at(4))}


def test_pieces_cover_each_listing_version(spark):
    root = data_root("odd")
    seconds = "sum(unix_micros(cast(coalesce(valid_to, timestamp_ntz'2030-01-01') as timestamp)) - unix_micros(cast(valid_from as timestamp)))"
    whole = plans.snapshot_listing_history(spark, root).where("valid_to is null or valid_to > valid_from")
    pieces = plans.build_listing_host_history(spark, root)
    assert pieces.selectExpr(seconds).first() == whole.selectExpr(seconds).first()
    assert pieces.count() == pieces.select("listing_id", "valid_from").distinct().count()
