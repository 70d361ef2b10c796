"""Rewriting months of the stored fact and its mart, and recovering skipped reviews."""

import datetime as dt

import pytest

from staymart.operators import facts, incremental as inc
from staymart.operators.staging import review_fact
from staymart.plans import upkeep
from staymart.sources.raw import read_calendar
from tests.support import assert_same_rows, data_root, duck

REVIEWS_DDL = "listing_id long, date timestamp_ntz, reviewer_name string, comments string, sentiment string"


def reviews(spark, days, start=1):
    return spark.createDataFrame([(1, None if day == 0 else dt.datetime(2025, 1, 1) + dt.timedelta(days=day), "Ana", f"day {day}", None)
                                  for day in days for _ in range(2)], REVIEWS_DDL)


def rows(spark, path):
    return sorted(map(str, facts.read_fact(spark, path).collect()))


def files(spark, path):
    return {(row.review_month, row.file) for row in facts.month_files(spark, path).collect()}


@pytest.fixture()
def daily_fact(spark, tmp_path):
    path = str(tmp_path / "fact")
    for day in (0, 3, 5, 9, 40):
        facts.append_fact(review_fact(reviews(spark, [day])), path)
    return path


def test_compaction_keeps_rows_and_leaves_other_months_alone(spark, daily_fact):
    before, old = rows(spark, daily_fact), files(spark, daily_fact)
    facts.compact_fact(spark, daily_fact)
    new = files(spark, daily_fact)
    assert rows(spark, daily_fact) == before
    assert sorted((str(month), sum(m == month for m, _ in new)) for month in {m for m, _ in new}) == [
        ("2025-01-01", 1), ("2025-02-01", 1), ("None", 1)]
    assert {f for m, f in old if m is None or m.month == 2} == {f for m, f in new if m is None or m.month == 2}
    facts.compact_fact(spark, daily_fact)
    assert files(spark, daily_fact) == new
    # the next daily run sees the same mark, and a new full load starts over
    inc.run_increment(spark, reviews(spark, [39, 41]), daily_fact)
    assert len(rows(spark, daily_fact)) == len(before) + 2
    facts.write_fact(review_fact(reviews(spark, [1])), daily_fact)
    assert len(rows(spark, daily_fact)) == 2


def test_a_rewrite_that_stops_changes_nothing(spark, daily_fact, monkeypatch):
    before, old = rows(spark, daily_fact), files(spark, daily_fact)

    new_folder = facts._new_folder

    def stop(path, prefix, kind):
        if prefix == facts.MANIFEST:
            raise KeyboardInterrupt
        return new_folder(path, prefix, kind)

    # new files are written, but the manifest is not
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(facts, "_new_folder", stop)
        facts.compact_fact(spark, daily_fact)
    assert (rows(spark, daily_fact), files(spark, daily_fact)) == (before, old)


def test_recovery_appends_missing_rows_with_repeats_once(spark, daily_fact, tmp_path):
    everything = reviews(spark, [0, 3, 4, 5, 20, 40])
    upkeep.recover_reviews(spark, everything, daily_fact, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 10))
    assert len(rows(spark, daily_fact)) == 12
    for _ in range(2):
        upkeep.recover_reviews(spark, everything, daily_fact)
        assert len(rows(spark, daily_fact)) == 14


def test_the_calendar_is_read_from_csv_and_bad_dates_stop_it(spark, tmp_path):
    (tmp_path / "moons.csv").write_text("full_moon_date\n2025-01-13\n2025-02-12\n2025-02-12\n")
    assert sorted(str(row[0]) for row in read_calendar(spark, str(tmp_path / "moons.csv"), "csv").collect()) == ["2025-01-13", "2025-02-12"]
    (tmp_path / "bad.csv").write_text("full_moon_date\nsoon\n")
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        read_calendar(spark, str(tmp_path / "bad.csv"), "csv").collect()


def test_only_months_that_fell_behind_are_rebuilt(spark, daily_fact, tmp_path):
    mart, moons = str(tmp_path / "mart"), spark.createDataFrame([(dt.date(2025, 1, 5),)], "full_moon_date date")
    upkeep.refresh_mart(spark, daily_fact, moons, mart)
    old = files(spark, mart)
    facts.append_fact(review_fact(reviews(spark, [4, 5])), daily_fact)
    upkeep.refresh_mart(spark, daily_fact, moons, mart)
    new = files(spark, mart)
    assert {month for month, file in old ^ new} == {dt.date(2025, 1, 1)}
    found = facts.read_fact(spark, mart)
    assert found.drop("is_full_moon").exceptAll(facts.read_fact(spark, daily_fact)).count() == 0 and found.count() == 14
    assert found.where("is_full_moon = 'full moon'").count() == 4
    upkeep.refresh_mart(spark, daily_fact, moons, mart)
    assert files(spark, mart) == new


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_the_refreshed_mart_equals_one_built_anew(spark, scale):
    assert_same_rows(upkeep.refresh_fullmoon_mart(spark, data_root(scale)), duck(data_root(scale)), upkeep.REFRESH_FULLMOON_MART_SQL)


def test_compaction_reports_every_month_of_the_fact(spark):
    report = upkeep.review_fact_compaction(spark, data_root("sf0.001")).collect()
    assert all(row.files_after == 1 <= row.files_before and row.review_keys <= row.reviews for row in report) and len(report) > 12


def test_a_table_derived_from_the_stored_fact_is_not_shuffled(spark, daily_fact, tmp_path):
    facts.append_fact(review_fact(reviews(spark, [400])), daily_fact)
    plans = []

    def change(stored):
        plans.append(stored._jdf.queryExecution().executedPlan().toString())
        return stored

    copy = str(tmp_path / "copy")
    facts.derive_fact(spark, daily_fact, copy, change)
    assert rows(spark, copy) == rows(spark, daily_fact)
    assert "Exchange" not in plans[0]


def test_missing_reviews_meet_the_stored_keys_once(spark, daily_fact):
    missing = upkeep.missing_reviews(reviews(spark, [0, 3, 4]), facts.read_fact(spark, daily_fact))
    assert sorted(map(str, missing.collect())) == sorted(map(str, review_fact(reviews(spark, [4])).collect()))
    plan = missing._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
