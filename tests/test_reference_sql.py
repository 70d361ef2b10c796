"""Every job that has reference SQL must return the same rows as DuckDB."""

import importlib

import pytest

from tests.support import assert_same_rows, data_root, duck

MODULES = ["fullmoon", "dimensions", "dashboards", "reviews", "checks", "history", "loads", "streams"]


def _jobs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(f"staymart.plans.{name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr[:-4].lower() != attr[:-4] and hasattr(mod, attr[:-4].lower()):
                out.append((name, attr[:-4].lower()))
    return sorted(out)


JOBS = _jobs()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job", JOBS)
def test_job_matches_reference_sql(spark, module, job, scale):
    mod = importlib.import_module(f"staymart.plans.{module}")
    root = data_root(scale)
    df = getattr(mod, job)(spark, root)
    assert_same_rows(df, duck(root), getattr(mod, job.upper() + "_SQL"))


def test_all_reference_sql_found():
    assert len(JOBS) >= 45
