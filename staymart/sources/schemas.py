"""Declared schemas and by-name schema comparison.

Schemas are compared by column name (case-insensitive) and Spark SQL type;
nullability and column order are ignored, because producers reorder columns
freely while consumers address them by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Raw listing export as delivered.
RAW_LISTINGS_DDL = (
    "id bigint, listing_url string, name string, room_type string, minimum_nights bigint, "
    "host_id bigint, price string, created_at timestamp_ntz, updated_at timestamp_ntz"
)
# Raw host accounts as delivered.
RAW_HOSTS_DDL = "id bigint, name string, is_superhost string, created_at timestamp_ntz, updated_at timestamp_ntz"
# Raw guest reviews: the declared part (loaded_at comes with the delivery).
RAW_REVIEWS_DDL = "listing_id bigint, date timestamp_ntz, reviewer_name string, comments string, sentiment string"
# Full delivered review rows, including the landing time.
RAW_REVIEWS_DELIVERY_DDL = RAW_REVIEWS_DDL + ", loaded_at timestamp_ntz"
# Daily listing feed: the export day, then the listing columns.
LISTING_EXTRACTS_DDL = "extract_day date, " + RAW_LISTINGS_DDL
# Lunar calendar lookup.
CALENDAR_DDL = "full_moon_date date"

# Host dimension contract enforced before every write.
HOSTS_CONTRACT_DDL = (
    "host_id bigint, host_name string, is_superhost string, created_at timestamp_ntz, updated_at timestamp_ntz"
)
# Review fact columns, in stored order.
REVIEW_FACT_DDL = (
    "review_id string, listing_id bigint, review_date timestamp_ntz, reviewer_name string, "
    "review_text string, review_sentiment string"
)

RAW_SOURCE_SCHEMAS = {
    "listings": RAW_LISTINGS_DDL,
    "hosts": RAW_HOSTS_DDL,
    "reviews": RAW_REVIEWS_DDL,
}


def parse_ddl(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def type_names(schema: StructType) -> dict[str, str]:
    """Lower-cased column name -> Spark SQL type name."""
    return {f.name.lower(): f.dataType.simpleString() for f in schema.fields}


def schema_differences(actual: StructType, expected: StructType, allow_extra: bool = False) -> list[tuple]:
    """(column, expected type, actual type) for every mismatch.

    A missing column has actual None; an extra column has expected None unless
    ``allow_extra``. Rows follow the expected order, then extra columns.
    """
    have = type_names(actual)
    want = type_names(expected)
    rows = []
    for name, dtype in want.items():
        got = have.get(name)
        if got != dtype:
            rows.append((name, dtype, got))
    if not allow_extra:
        for name, dtype in have.items():
            if name not in want:
                rows.append((name, None, dtype))
    return rows


SCHEMA_DIFF_DDL = "column_name string, expected string, actual string"


def schema_differences_frame(spark: SparkSession, actual: StructType, expected: StructType,
                             allow_extra: bool = False) -> DataFrame:
    """Schema comparison as a DataFrame; reads no rows of the data."""
    return spark.createDataFrame(schema_differences(actual, expected, allow_extra), SCHEMA_DIFF_DDL)


class SchemaMismatch(ValueError):
    """Raised when a write or a read would break a declared schema."""
