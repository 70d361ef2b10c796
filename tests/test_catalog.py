"""Published views, footer statistics, quantile sketches and the checks of one relation."""

import datetime as dt
import math

import pytest
from staymart.plans import catalog
from staymart.sources.footers import date_ranges
from tests.support import assert_same_rows, data_root, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_equal_the_reference_sql(spark, scale):
    con = duck(data_root(scale))
    assert_same_rows(catalog.publish_views(spark, data_root(scale)), con, catalog.PUBLISH_VIEWS_SQL)
    assert_same_rows(catalog.check_one_relation(spark, data_root(scale)), con, catalog.CHECK_ONE_RELATION_SQL)


def test_views_see_files_delivered_later(spark, tmp_path):
    for name in ("listings", "hosts"):
        spark.read.parquet(f"{data_root('sf0.001')}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    catalog.publish_views(spark, str(tmp_path))
    before = spark.sql("SELECT count(*) FROM dim_hosts_cleansed").first()[0]
    spark.read.parquet(f"{data_root('sf0.001')}/hosts.parquet").limit(3).write.mode("append").parquet(str(tmp_path / "hosts.parquet"))
    assert spark.sql("SELECT count(*) FROM dim_hosts_cleansed").first()[0] == before + 3


def test_ranges_equal_a_scan_with_and_without_statistics(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    rows = [(1, dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, 3, 4, 5, 6)), (2, None, None), (3, dt.date(1950, 1, 1), dt.datetime(2030, 1, 1))]
    df = spark.createDataFrame(rows, "id int, day date, at timestamp_ntz")
    df.where("id = 1").write.parquet(path)
    df.where("id = 2").write.mode("append").parquet(path)
    without = lambda part: part.coalesce(1).write.mode("append").option("parquet.column.statistics.enabled", "false").parquet(path)
    without(df.where("id = 3"))
    found = {row.column_name: tuple(row)[1:] for row in date_ranges(spark, path).collect()}
    assert found == {"day": (3, 1, dt.datetime(1950, 1, 1), dt.datetime(2025, 1, 2)),
                     "at": (3, 1, dt.datetime(2025, 1, 2, 3, 4, 5, 6), dt.datetime(2030, 1, 1))}
    df.limit(0).write.parquet(str(tmp_path / "empty.parquet"))
    assert [tuple(row)[1:] for row in date_ranges(spark, str(tmp_path / "empty.parquet")).collect()] == [(0, 0, None, None)] * 2
