"""Review fact loads: high-water mark runs, backfill, schema drift, replay equivalence."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staymart.operators import incremental as inc
from staymart.operators.facts import compact_fact, read_fact, write_fact
from staymart.operators.staging import review_fact
from staymart.sources.schemas import SchemaMismatch
from staymart.sources.tables import append_checked, read_table

REVIEWS_DDL = ("listing_id bigint, date timestamp_ntz, reviewer_name string, comments string, "
               "sentiment string, loaded_at timestamp_ntz")


def _reviews(spark, rows):
    return spark.createDataFrame(rows, REVIEWS_DDL)


def D(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


def test_mark_is_strict_and_empty_target_loads_all(spark, tmp_path):
    target = str(tmp_path / "fact")
    first = _reviews(spark, [(1, D(8), "a", "x", "positive", D(8, 3)), (1, D(10), "b", "y", None, D(10, 3))])
    inc.run_increment(spark, first, target)
    assert inc.current_mark(spark, target) == D(10)
    # new rows on Jan 9, 10 and 11: only the one strictly after the mark loads
    later = _reviews(spark, [(2, D(9), "c", "p", "neutral", D(11, 3)), (2, D(10), "d", "q", "neutral", D(11, 3)),
                             (2, D(11), "e", "r", "neutral", D(11, 3)), (2, None, "f", "s", None, D(11, 3)),
                             (2, D(12), "g", None, None, D(11, 3))])
    added = inc.run_increment(spark, later, target)
    assert [r.reviewer_name for r in added.collect()] == ["e"]
    assert read_fact(spark, target).count() == 3
    # running the same day again appends nothing
    inc.run_increment(spark, later, target)
    assert read_fact(spark, target).count() == 3


def test_backfill_appends_duplicates_unless_skipped(spark, tmp_path):
    target = str(tmp_path / "fact")
    rows = _reviews(spark, [(1, D(9), "a", "x", None, D(9, 2)), (1, D(10), "b", "y", None, D(10, 2)),
                            (1, D(11), "c", "z", None, D(11, 2))])
    write_fact(review_fact(rows), target)
    inc.backfill_range(spark, rows, target, D(9), D(11))
    assert read_fact(spark, target).count() == 5
    inc.backfill_range(spark, rows, target, D(9), D(11), skip_existing=True)
    assert read_fact(spark, target).count() == 5
    with pytest.raises(ValueError):
        inc.backfill_range(spark, rows, target, D(9), None)


def test_append_refuses_schema_drift(spark, tmp_path):
    target = str(tmp_path / "t")
    base = spark.createDataFrame([(1, "a")], "id bigint, name string")
    append_checked(base, target)
    append_checked(spark.createDataFrame([("b", 2)], "name string, id bigint"), target)
    for bad in [spark.createDataFrame([(1, "a", 1.0)], "id bigint, name string, extra double"),
                spark.createDataFrame([(1,)], "id bigint"),
                spark.createDataFrame([(1.0, "a")], "id double, name string")]:
        with pytest.raises(SchemaMismatch):
            append_checked(bad, target)
    assert sorted(tuple(r) for r in read_table(spark, target).collect()) == [(1, "a"), (2, "b")]


def test_daily_runs_equal_one_pass_replay(spark, tmp_path):
    # made-up arrivals over five days, with late, tied, undated and text-less rows
    rows = [
        (1, D(1, 10), "a", "t1", "positive", D(1, 12)), (1, D(1, 11), "a", "t2", None, D(1, 13)),
        (2, D(2, 9), "b", "t3", "negative", D(2, 10)), (2, D(1, 11), "b", "late", "neutral", D(2, 11)),
        (3, D(2, 9), "c", "tie", "positive", D(3, 1)), (3, None, "c", "undated", None, D(3, 2)),
        (3, D(3, 5), "c", None, None, D(3, 6)), (4, D(4, 1), "d", "t4", "positive", D(4, 2)),
        (4, D(4, 1), "d", "t4", "positive", D(4, 2)), (5, D(3, 23), "e", "t5", "mixed", D(5, 1)),
    ]
    reviews = _reviews(spark, rows)
    daily = str(tmp_path / "daily")
    for day in sorted({r[5].date() for r in rows}):
        arrivals = reviews.where(F.to_date("loaded_at") == F.lit(day))
        inc.run_increment(spark, arrivals, daily)
    replay = str(tmp_path / "replay")
    inc.replay_daily_loads(spark, reviews, replay)
    def key(r):
        return tuple("" if v is None else str(v) for v in r)
    got_daily = sorted((tuple(r) for r in read_fact(spark, daily).collect()), key=key)
    got_replay = sorted((tuple(r) for r in read_fact(spark, replay).collect()), key=key)
    assert got_daily == got_replay
    assert {r[4] for r in got_daily} == {"t1", "t2", "t3", "t4"}
    skipped = {r.reviewer_name + str(r.date) for r in inc.skipped_by_daily_loads(reviews).collect()}
    assert skipped == {"b" + str(D(1, 11)), "c" + str(D(2, 9)), "cNone", "e" + str(D(3, 23))}
    # replaying again (as after a stop) appends nothing
    inc.replay_daily_loads(spark, reviews, replay)
    assert read_fact(spark, replay).count() == len(got_replay)


def test_stopped_load_is_invisible_and_run_again(spark, tmp_path):
    target = str(tmp_path / "fact")
    inc.run_increment(spark, _reviews(spark, [(1, D(8), "a", "x", None, D(8, 3))]), target)
    arrivals = _reviews(spark, [(1, D(d), "b", f"day {d}", None, D(12)) for d in (9, 10, 11)])
    stopped = review_fact(arrivals.where("date > timestamp_ntz'2025-01-10'"))
    folder = write_fact(stopped, target).replace("-full~", "-more~")
    tmp_path.joinpath("fact").joinpath(folder.split("/")[-1].replace("-more~", "-full~")).rename(folder)
    (tmp_path / "fact" / folder.split("/")[-1] / "_SUCCESS").unlink()  # the load never finished
    assert read_fact(spark, target).count() == 1 and inc.current_mark(spark, target) == D(8)
    inc.run_increment(spark, arrivals, target)
    assert sorted(r.review_text for r in read_fact(spark, target).collect()) == ["day 10", "day 11", "day 9", "x"]


def test_compaction_keeps_the_rows_in_fewer_files(spark, tmp_path):
    target = str(tmp_path / "fact")
    for d in (8, 9, 10):
        inc.run_increment(spark, _reviews(spark, [(1, D(d), "a", str(d), None, D(d, 3))]), target)
    before = read_fact(spark, target)
    rows, files = sorted(map(tuple, before.collect())), len(before.inputFiles())
    compact_fact(spark, target)
    after = read_fact(spark, target)
    assert sorted(map(tuple, after.collect())) == rows and len(after.inputFiles()) < files
