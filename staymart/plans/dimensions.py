"""Building the stored tables: calendar seed, dimensions, wide listings, fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.operators.facts import read_fact, write_fact
from staymart.operators.joins import listings_with_hosts
from staymart.operators.staging import cleanse_hosts, cleanse_listings, unreadable_prices
from staymart.plans.common import (
    DIM_HOSTS_CTE, DIM_LISTINGS_CTE, FACT_CTE, PRICE_SQL, WIDE_CTE, fact, raw,
)
from staymart.session import join_path, new_work_dir, table_path
from staymart.sources.raw import raw_schema_problems, read_calendar, require_raw_schemas
from staymart.sources.schemas import (
    HOSTS_CONTRACT_DDL, RAW_HOSTS_DDL, SchemaMismatch, parse_ddl, schema_differences, schema_differences_frame,
)
from staymart.sources.tables import read_current, replace_table


def _target(spark: SparkSession, warehouse: str | None, name: str) -> str:
    return join_path(warehouse or new_work_dir(spark, "warehouse"), name)


def seed_full_moon_calendar(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the lunar calendar with its declared schema and replace the stored lookup."""
    target = _target(spark, warehouse, "full_moon_calendar")
    replace_table(read_calendar(spark, table_path(root, "full_moon_dates")).coalesce(1), target)
    return read_current(spark, target)


SEED_FULL_MOON_CALENDAR_SQL = """SELECT DISTINCT full_moon_date FROM full_moon_dates WHERE full_moon_date IS NOT NULL"""


def hosts_contract_problems(df: DataFrame) -> list[tuple]:
    return schema_differences(df.schema, parse_ddl(HOSTS_CONTRACT_DDL))


def build_dim_hosts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Cleanse hosts and write the host dimension after checking its contract.

    A missing, extra or retyped column raises before anything is written, so
    the stored dimension stays as it was.
    """
    require_raw_schemas(spark, root, "hosts")
    target = _target(spark, warehouse, "dim_hosts_cleansed")
    dim = cleanse_hosts(raw(spark, root, "hosts"))
    problems = hosts_contract_problems(dim)
    if problems:
        raise SchemaMismatch(f"host dimension breaks its contract: {problems}")
    replace_table(dim, target)
    return read_current(spark, target)


BUILD_DIM_HOSTS_SQL = "WITH " + DIM_HOSTS_CTE + "\nSELECT * FROM dim_hosts"


def check_hosts_contract(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the cleansed hosts' schema and the declared contract."""
    hosts = raw(spark, root, "hosts")
    missing = [f.name for f in parse_ddl(RAW_HOSTS_DDL) if f.name not in hosts.columns]
    names = {"id": "host_id", "name": "host_name"}
    dim = cleanse_hosts(hosts.withColumns({c: F.lit(None) for c in missing})).drop(*[names.get(c, c) for c in missing])
    return schema_differences_frame(spark, dim.schema, parse_ddl(HOSTS_CONTRACT_DDL))


CHECK_HOSTS_CONTRACT_SQL = """SELECT * FROM (VALUES (NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR))
  AS t(column_name, expected, actual) WHERE false"""


def build_dim_listings(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Cleanse listings into the listing dimension, quarantining unreadable prices."""
    require_raw_schemas(spark, root, "listings")
    base = warehouse or new_work_dir(spark, "warehouse")
    listings = raw(spark, root, "listings")
    replace_table(unreadable_prices(listings), join_path(base, "quarantine_listing_prices"))
    target = join_path(base, "dim_listings_cleansed")
    replace_table(cleanse_listings(listings), target)
    return read_current(spark, target)


BUILD_DIM_LISTINGS_SQL = "WITH " + DIM_LISTINGS_CTE + "\nSELECT * FROM dim_listings"


def price_parse_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw listings whose non-NULL price text cannot be read as an amount."""
    return unreadable_prices(raw(spark, root, "listings"))


PRICE_PARSE_QUARANTINE_SQL = f"""SELECT id, price FROM listings
WHERE price IS NOT NULL AND ({PRICE_SQL}) IS NULL"""


def build_listings_with_hosts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Join cleansed listings to cleansed hosts and store the wide table.

    Its row count must equal the raw listing count; a join that fans out or
    loses rows fails the build before anything is stored.
    """
    require_raw_schemas(spark, root, "listings", "hosts")
    target = _target(spark, warehouse, "dim_listings_w_hosts")
    listings = raw(spark, root, "listings")
    wide = listings_with_hosts(cleanse_listings(listings), cleanse_hosts(raw(spark, root, "hosts")))
    wide_rows, raw_rows = wide.count(), listings.count()
    if wide_rows != raw_rows:
        raise ValueError(f"wide listing table would have {wide_rows} rows, raw listings have {raw_rows}")
    replace_table(wide, target)
    return read_current(spark, target)


BUILD_LISTINGS_WITH_HOSTS_SQL = "WITH " + WIDE_CTE + "\nSELECT * FROM wide"


def load_review_fact_full(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """First full load of the review fact: every review with text, keyed."""
    require_raw_schemas(spark, root, "reviews")
    target = _target(spark, warehouse, "fct_reviews")
    write_fact(fact(spark, root), target)
    return read_fact(spark, target)


LOAD_REVIEW_FACT_FULL_SQL = "WITH " + FACT_CTE + "\nSELECT * FROM fact"


def raw_source_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing or retyped declared columns of the three raw sources."""
    return spark.createDataFrame(raw_schema_problems(spark, root),
                                 "source string, column_name string, expected string, actual string")


RAW_SOURCE_SCHEMA_CHECK_SQL = """SELECT * FROM (VALUES (NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR))
  AS t(source, column_name, expected, actual) WHERE false"""
