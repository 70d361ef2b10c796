"""Schema contracts: breaches are refused before anything is written."""

import datetime as dt

import pytest

from staymart.plans import dimensions
from staymart.sources.schemas import SchemaMismatch
from staymart.sources.tables import latest_version, path_exists, publish_view


def _write(spark, root, name, rows, ddl):
    spark.createDataFrame(rows, ddl).write.parquet(f"{root}/{name}.parquet")


def test_host_contract_breach_writes_nothing(spark, tmp_path):
    root, wh = str(tmp_path / "raw"), str(tmp_path / "wh")
    # made-up host export whose id arrives as text
    _write(spark, root, "hosts", [("1", "Ann", "t", dt.datetime(2020, 1, 1), None)],
           "id string, name string, is_superhost string, created_at timestamp_ntz, updated_at timestamp_ntz")
    with pytest.raises(SchemaMismatch):
        dimensions.build_dim_hosts(spark, root, warehouse=wh)
    assert not path_exists(spark, f"{wh}/dim_hosts_cleansed")
    problems = dimensions.check_hosts_contract(spark, root).collect()
    assert [tuple(r) for r in problems] == [("host_id", "bigint", "string")]


def test_raw_schema_check_and_calendar_type(spark, tmp_path):
    root = str(tmp_path / "raw")
    _write(spark, root, "listings", [(1, "u", "n", "Private room", 2, 3, "$5", None, None)],
           "id bigint, listing_url string, name string, room_type string, minimum_nights int, host_id bigint, "
           "price string, created_at timestamp_ntz, updated_at timestamp_ntz")
    _write(spark, root, "hosts", [(1, "a", "t", None, None)],
           "id bigint, name string, is_superhost string, created_at timestamp_ntz, updated_at timestamp_ntz")
    _write(spark, root, "reviews", [(1, None, "a", "x", "positive", None)],
           "listing_id bigint, date timestamp_ntz, reviewer_name string, comments string, sentiment string, "
           "extra timestamp_ntz")
    _write(spark, root, "full_moon_dates", [("2025-01-13",)], "full_moon_date string")
    rows = [tuple(r) for r in dimensions.raw_source_schema_check(spark, root).collect()]
    assert rows == [("listings", "minimum_nights", "bigint", "int")]
    with pytest.raises(SchemaMismatch):
        dimensions.seed_full_moon_calendar(spark, root, warehouse=str(tmp_path / "wh"))
    assert latest_version(spark, str(tmp_path / "wh" / "full_moon_calendar")) is None


def test_seed_replaces_calendar_and_dedups(spark, tmp_path):
    root, wh = str(tmp_path / "raw"), str(tmp_path / "wh")
    _write(spark, root, "full_moon_dates", [(dt.date(2025, 1, 13),), (dt.date(2025, 1, 13),), (None,)],
           "full_moon_date date")
    first = dimensions.seed_full_moon_calendar(spark, root, warehouse=wh).collect()
    second = dimensions.seed_full_moon_calendar(spark, root, warehouse=wh).collect()
    assert first == second == [(dt.date(2025, 1, 13),)]
    assert latest_version(spark, f"{wh}/full_moon_calendar")
    publish_view(spark.createDataFrame(first), "calendar_view")
    assert spark.sql("SELECT count(*) FROM calendar_view").first()[0] == 1
