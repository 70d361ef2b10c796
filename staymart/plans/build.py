"""The scheduled daily build as one Spark application.

Order: raw schema gate, calendar seed, source freshness, listing history,
dimensions, wide listings, review fact (daily high-water-mark runs), review
mart, the configured checks and one audit row per built model. Each stored
table is checked right after it is built. By default, rows that would fail an
error-level check are set aside first, with their reasons, and everything is
built from the others. With ``on_error='skip'`` all rows are used, and a failed
check skips every table that depends on the failed one (warnings never do);
with ``on_error='continue'`` the build goes on and only reports. A freshness failure never stops the build. Everything is stored
below ``warehouse``; running the build again applies only new extract days
and new reviews.
"""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from staymart.operators import checks as q
from staymart.operators import history as h
from staymart.operators import incremental as inc
from staymart.operators.aggregates import avg_price_by_room_type
from staymart.operators.facts import derive_fact, fact_exists, read_fact, write_fact
from staymart.operators.joins import flag_full_moon, listings_with_hosts
from staymart.operators.staging import cleanse_hosts, cleanse_listings, review_fact, unreadable_prices
from staymart.plans.checks import bind_checks
from staymart.plans.dimensions import hosts_contract_problems
from staymart.plans.quarantine import judge_sources, kept_sources
from staymart.plans.reviews import FRESHNESS_AS_OF, FRESHNESS_WARN_SECONDS, source_freshness
from staymart.plans.upkeep import refresh_mart
from staymart.session import join_path, new_work_dir, table_path
from staymart.sources.raw import read_calendar, read_source, require_raw_schemas
from staymart.sources.schemas import SchemaMismatch
from staymart.sources.tables import audit_log, latest_version_path, read_current, read_table, replace_table

REPORT_DDL = "step string, relation string, rows bigint, status string, detail string, seconds double"

# What each stored relation is built from.
DEPENDS_ON = {
    "dim_listings_cleansed": ["raw_listings"],
    "dim_hosts_cleansed": [],
    "dim_listings_w_hosts": ["dim_listings_cleansed", "dim_hosts_cleansed"],
    "avg_price_by_room_type": ["dim_listings_cleansed"],
    "fct_reviews": [],
    "mart_fullmoon_reviews": ["fct_reviews"],
}


class _Steps:
    """Report rows of one branch of the build, each with its elapsed seconds."""

    def __init__(self):
        self.rows: list[tuple] = []
        self._clock = time.perf_counter()

    def append(self, row: tuple) -> None:
        now = time.perf_counter()
        self.rows.append((*row, round(now - self._clock, 3)))
        self._clock = now


def daily_build(spark: SparkSession, root: str, warehouse: str | None = None,
                as_of: dt.datetime = FRESHNESS_AS_OF, on_error: str = "quarantine",
                run_at: dt.datetime | None = None, start: dt.datetime | None = None,
                end: dt.datetime | None = None) -> DataFrame:
    """Run the daily build over the raw tables in ``root``; return its report.

    The listing history, the listing and host dimensions, and the review fact
    do not depend on each other, so they are built side by side from three
    driver threads (their Spark jobs share the executors); the fact's checks,
    which also read the listing dimension, and the mart follow.

    With ``start`` and ``end``, the fact gets the reviews written in that range
    that it does not hold yet, instead of those after the newest one stored. A
    fact that does not exist yet gets all reviews, whatever the range.
    """
    if on_error not in ("quarantine", "continue", "skip"):
        raise ValueError("on_error must be 'quarantine', 'continue' or 'skip'")
    if (start is None) != (end is None):
        raise ValueError("a date range needs both start and end")
    wh = warehouse or new_work_dir(spark, "warehouse")
    failed: set[str] = set()
    skipped: set[str] = set()
    built: list[str] = []

    def path(name: str) -> str:
        return join_path(wh, name)

    def blocked(relation: str) -> bool:
        return on_error == "skip" and any(d in failed for d in DEPENDS_ON.get(relation, []))

    # What the models are built from: functions that return the source rows.
    listings = lambda: read_source(spark, root, "listings")
    sources = {"raw_listings": listings, "hosts": lambda: cleanse_hosts(read_source(spark, root, "hosts")),
               "listings": lambda: cleanse_listings(listings()), "reviews": lambda: read_source(spark, root, "reviews")}

    def stored(name: str):
        return lambda: read_fact(spark, path(name)) if name == "fct_reviews" else read_current(spark, path(name))

    tables = {
        "raw_listings": lambda: sources["raw_listings"](),
        "dim_listings_cleansed": stored("dim_listings_cleansed"),
        "dim_hosts_cleansed": stored("dim_hosts_cleansed"),
        "dim_listings_w_hosts": stored("dim_listings_w_hosts"),
        "fct_reviews": stored("fct_reviews"),
        "avg_price_by_room_type": stored("avg_price_by_room_type"),
    }
    checks = bind_checks(spark, tables)
    failures_dir = path("check_failures")

    def run_relation_checks(relation: str, steps: _Steps) -> None:
        runnable = []
        for c in checks:
            if c.relation != relation:
                continue
            if any(n in skipped for n in c.needs):
                steps.append(("check", relation, None, "skipped", c.name))
            else:
                runnable.append(c)
        result = q.run_checks(spark, runnable, failures_dir).collect() if runnable else []
        for r in result:
            steps.append(("check", relation, r["failures"], r["status"], r["check_name"]))
            if r["status"] == "fail":
                failed.add(relation)

    def build_model(name: str, make, steps: _Steps, before=None) -> bool:
        if blocked(name):
            steps.append(("model", name, None, "skipped", "upstream check failed"))
            failed.add(name)
            skipped.add(name)
            return False
        if before is not None:
            before()
        replace_table(make(), path(name))
        steps.append(("model", name, read_current(spark, path(name)).count(), "built", ""))
        built.append(name)
        return True

    # 1. Sources must match their declarations before anything is written.
    head = _Steps()
    require_raw_schemas(spark, root)
    head.append(("schema", "raw sources", None, "pass", ""))
    problems = hosts_contract_problems(sources["hosts"]())
    if problems:
        raise SchemaMismatch(f"host dimension breaks its contract: {problems}")
    if on_error == "quarantine":
        judged = judge_sources(spark, root, path("judged"))
        for relation, rows in judged.items():
            head.append(("quarantine", relation, rows.where("set_aside").count(), "set aside", ""))
        sources |= kept_sources(judged)

    # 2. Calendar seed, replaced as a whole.
    moons = read_calendar(spark, table_path(root, "full_moon_dates")).coalesce(1)
    known = latest_version_path(spark, path("full_moon_calendar"))
    same_moons = known is not None and read_table(spark, known).exceptAll(moons).union(moons.exceptAll(read_table(spark, known))).isEmpty()
    replace_table(moons, path("full_moon_calendar"))
    head.append(("seed", "full_moon_calendar", read_current(spark, path("full_moon_calendar")).count(), "built", ""))

    # 3. Freshness of the review source; reported, never blocking.
    fresh = source_freshness(read_source(spark, root, "reviews"), "date", as_of, FRESHNESS_WARN_SECONDS).first()
    head.append(("freshness", "raw_reviews", None, fresh["status"], f"age_seconds={fresh['age_seconds']}"))

    # 4a. Type-2 history of the listing feed (only days not yet applied).
    def history_branch() -> _Steps:
        steps = _Steps()
        history = h.replay_extracts(spark, read_source(spark, root, "listing_extracts"), path("scd_raw_listings"))
        steps.append(("snapshot", "scd_raw_listings", history.count(), "built", ""))
        return steps

    # 4b. Dimensions, the wide listing table and the price averages.
    def dimension_branch() -> _Steps:
        steps = _Steps()
        run_relation_checks("raw_listings", steps)
        if build_model("dim_hosts_cleansed", sources["hosts"], steps):
            run_relation_checks("dim_hosts_cleansed", steps)
        def quarantine() -> None:
            replace_table(unreadable_prices(listings()), path("quarantine_listing_prices"))

        if build_model("dim_listings_cleansed", sources["listings"], steps, before=quarantine):
            run_relation_checks("dim_listings_cleansed", steps)
        if build_model("dim_listings_w_hosts", lambda: listings_with_hosts(tables["dim_listings_cleansed"](),
                                                                         tables["dim_hosts_cleansed"]()), steps):
            run_relation_checks("dim_listings_w_hosts", steps)
        if build_model("avg_price_by_room_type", lambda: avg_price_by_room_type(tables["dim_listings_cleansed"]()),
                       steps):
            run_relation_checks("avg_price_by_room_type", steps)
        return steps

    # 4c. Review fact: the daily high-water-mark runs not yet applied.
    def fact_branch() -> _Steps:
        steps = _Steps()
        reviews = sources["reviews"]()
        if start is not None and not fact_exists(spark, path("fct_reviews")):
            write_fact(review_fact(reviews), path("fct_reviews"))
        elif start is None:
            inc.replay_daily_loads(spark, reviews, path("fct_reviews"))
        else:
            inc.backfill_range(spark, reviews, path("fct_reviews"), start, end, skip_existing=True)
        steps.append(("model", "fct_reviews", read_fact(spark, path("fct_reviews")).count(), "built", ""))
        built.append("fct_reviews")
        return steps

    with ThreadPoolExecutor(max_workers=3) as pool:
        branches = [pool.submit(history_branch), pool.submit(dimension_branch), pool.submit(fact_branch)]
        parts = [b.result() for b in branches]

    # 5. The fact's checks (they also read the listing dimension) and the mart.
    tail = _Steps()
    run_relation_checks("fct_reviews", tail)
    mart = path("mart_fullmoon_reviews")
    if blocked("mart_fullmoon_reviews"):
        tail.append(("model", "mart_fullmoon_reviews", None, "skipped", "upstream check failed"))
    else:
        moons = read_current(spark, path("full_moon_calendar"))
        if same_moons:
            refresh_mart(spark, path("fct_reviews"), moons, mart)
        else:
            derive_fact(spark, path("fct_reviews"), mart, lambda rows: flag_full_moon(rows, moons))
        tail.append(("model", "mart_fullmoon_reviews", read_fact(spark, mart).count(), "built", ""))
        built.append("mart_fullmoon_reviews")

    # 6. Audit rows for the built models.
    audit_log(spark, path("audit_log"), sorted(built), run_at or dt.datetime.now())
    tail.append(("audit", "audit_log", len(built), "built", ""))
    rows = head.rows + [r for p in parts for r in p.rows] + tail.rows
    return spark.createDataFrame(rows, REPORT_DDL)
