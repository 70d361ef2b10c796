"""Scalar column expressions shared by the jobs. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

# Text written for NULL fields inside a surrogate key, so that NULL and the
# empty string give different keys (concat_ws would silently skip NULLs).
NULL_MARKER = "<null>"

# Timestamps inside keys are written with microseconds.
TIMESTAMP_KEY_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# A readable price: optional sign, digits with at most one dot, at least one digit.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# Money is stored with 10 digits, 2 after the point.
PRICE_TYPE = "decimal(10,2)"


def timestamp_text(col: Column) -> Column:
    """A zoneless timestamp as key text, e.g. ``2025-01-14 23:59:59.000000``.

    Built from the value's own text, so the session time zone (and its
    daylight-saving gaps) cannot change it.
    """
    plain = col.cast("timestamp_ntz").cast("string")
    return F.when(plain.contains("."), F.rpad(plain, 26, "0")).otherwise(F.concat(plain, F.lit(".000000")))


def epoch_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zoneless timestamp, zone-free."""
    days = F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("bigint")
    clock = (F.hour(col) * 3600 + F.minute(col) * 60).cast("bigint")
    seconds = (F.date_part(F.lit("SECOND"), col) * F.lit(1_000_000)).cast("bigint")
    return days * F.lit(86_400_000_000) + clock * F.lit(1_000_000) + seconds


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end (zoneless timestamps), truncated toward zero."""
    diff = epoch_micros(end) - epoch_micros(start)
    return F.when(diff >= 0, F.floor(diff / F.lit(1_000_000))).otherwise(-F.floor(-diff / F.lit(1_000_000))) \
        .cast("bigint")


def _key_text(col: Column, data_type) -> Column:
    if isinstance(data_type, TimestampNTZType):
        text = timestamp_text(col)
    elif isinstance(data_type, TimestampType):
        text = F.date_format(col, TIMESTAMP_KEY_FORMAT)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(NULL_MARKER))


def surrogate_key(df, *names: str) -> Column:
    """Deterministic key: lower-case MD5 hex of the fields as text joined by '-'.

    NULL fields are written as ``<null>`` and timestamps with microseconds, so
    the same values always give the same key on any engine.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    parts = [_key_text(F.col(n), fields[n]) for n in names]
    return F.md5(F.concat_ws("-", *parts))


def price_text_is_readable(raw: Column) -> Column:
    """True when a price text without '$' and outer spaces is a plain decimal."""
    body = F.trim(F.regexp_replace(raw, r"\$", ""))
    return body.rlike(PLAIN_DECIMAL)


def parse_price(raw: Column) -> Column:
    """Price text such as ``$1250.00`` as ``decimal(10,2)``, rounded half-up.

    Every '$' is removed and surrounding spaces ignored. Anything that is not a
    plain decimal number (thousands separators, several dots, 'N/A', empty) or
    that does not fit 10 digits with 2 decimals gives NULL.
    """
    body = F.trim(F.regexp_replace(raw, r"\$", ""))
    return F.when(body.rlike(PLAIN_DECIMAL), body.try_cast(PRICE_TYPE))


def clean_label(col: Column) -> Column:
    """Label with leading and trailing spaces removed (tabs stay), lower-cased."""
    return F.lower(F.trim(col))


def is_blank_text(col: Column) -> Column:
    """True for empty text or text made only of Unicode white space."""
    return col.rlike(r"(?U)^\s*$")


def null_safe_greatest(*cols: Column) -> Column:
    """GREATEST that is NULL when any input is NULL (Spark's skips NULLs)."""
    any_null = None
    for c in cols:
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    return F.when(any_null, F.lit(None)).otherwise(F.greatest(*cols))
