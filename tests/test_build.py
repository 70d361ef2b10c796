"""The daily build: gating on failed checks, and an idempotent second run."""

from staymart.plans.build import daily_build
from tests.support import data_root


def _status(report):
    return {(r.step, r.relation): r.status for r in report.collect() if r.step in ("model", "audit")}


def test_error_gating_skips_dependents(spark, tmp_path):
    report = daily_build(spark, data_root("odd"), warehouse=str(tmp_path / "wh"), on_error="skip")
    status = _status(report)
    checks = {r.detail: r.status for r in report.collect() if r.step == "check"}
    assert checks["raw_listings_price_pattern"] == "fail"
    assert status[("model", "dim_listings_cleansed")] == "skipped"
    assert status[("model", "dim_listings_w_hosts")] == "skipped"
    assert status[("model", "dim_hosts_cleansed")] == "built"
    assert status[("model", "fct_reviews")] == "built"
    assert status[("model", "mart_fullmoon_reviews")] == "skipped"


def test_second_run_changes_nothing(spark, tmp_path):
    wh = str(tmp_path / "wh")
    first = {(r.step, r.relation): r.rows for r in daily_build(spark, data_root("sf0.001"), warehouse=wh, on_error="continue").collect()
             if r.step in ("model", "snapshot")}
    second = {(r.step, r.relation): r.rows for r in daily_build(spark, data_root("sf0.001"), warehouse=wh, on_error="continue").collect()
              if r.step in ("model", "snapshot")}
    assert first == second
    assert spark.read.parquet(f"{wh}/audit_log").count() == 12
