"""What must stop a build, and texts that only look like prices."""

import pytest

from staymart.functions.columns import parse_price
from staymart.operators import checks
from staymart.plans.checks import RAW_PRICE_PATTERN
from staymart.plans.dimensions import build_dim_hosts, check_hosts_contract
from staymart.sources.schemas import SchemaMismatch


def test_trailing_line_break_is_no_price(spark):
    df = spark.createDataFrame([("$85.00",), ("$85.00\n",)], "price string")
    assert [r[0] is None for r in df.select(parse_price(df.price)).collect()] == [False, True]
    assert [r.price for r in checks.check_regex(df, "price", RAW_PRICE_PATTERN).collect()] == ["$85.00\n"]


def test_missing_host_column_is_reported_and_stops_the_build(spark, tmp_path):
    hosts = spark.createDataFrame([], "id bigint, name string, created_at timestamp_ntz, updated_at timestamp_ntz")
    hosts.write.parquet(str(tmp_path / "hosts.parquet"))
    assert [tuple(r) for r in check_hosts_contract(spark, str(tmp_path)).collect()] == [("is_superhost", "string", None)]
    with pytest.raises(SchemaMismatch):
        build_dim_hosts(spark, str(tmp_path), warehouse=str(tmp_path / "wh"))
    assert not (tmp_path / "wh").exists()
