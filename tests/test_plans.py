"""Physical plans: no Python in SQL-expressible jobs, broadcast calendar,
pruned scans, pushed filters and pruned month folders of the fact."""

import datetime as dt
import importlib

import pytest
from pyspark.sql import functions as F

from staymart.operators.facts import PARTITION_COLUMN, read_fact_partitioned, write_fact
from staymart.operators.staging import review_fact
from staymart.plans import fullmoon
from tests.support import data_root
from tests.test_reference_sql import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,job", JOBS)
def test_no_python_in_plans(spark, module, job):
    mod = importlib.import_module(f"staymart.plans.{module}")
    if module == "streams":
        pytest.skip("streaming jobs return what they stored")
    text = plan_text(getattr(mod, job)(spark, data_root("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), text


def test_calendar_broadcast_and_pruned_scan(spark):
    text = plan_text(fullmoon.fullmoon_sentiment_counts(spark, data_root("sf0.01")))
    assert "BroadcastHashJoin" in text and "BroadcastExchange" in text
    assert "ReadSchema: struct<date:timestamp_ntz,comments:string,sentiment:string>" in text
    assert "PushedFilters: [IsNotNull(comments)]" in text


def test_fact_reads_prune_month_folders(spark, tmp_path):
    root = data_root("sf0.001")
    target = str(tmp_path / "fact")
    write_fact(review_fact(spark.read.parquet(f"{root}/reviews.parquet")), target)
    month = dt.date(2019, 6, 1)
    stored = read_fact_partitioned(spark, target).where(F.col(PARTITION_COLUMN) == F.lit(month))
    text = plan_text(stored.agg(F.max("review_date")))
    assert "PartitionFilters: [isnotnull(review_month" in text and "= 2019-06-01" in text
