"""Column-level building blocks: parsing, keys, label normalisation, statistics."""

from staymart.functions.columns import (
    clean_label,
    is_blank_text,
    null_safe_greatest,
    parse_price,
    price_text_is_readable,
    surrogate_key,
    timestamp_text,
)
from staymart.functions.stats import (
    exact_quantile,
    is_significant,
    round_half_even,
    two_proportion_z,
)

__all__ = [
    "clean_label", "is_blank_text", "null_safe_greatest", "parse_price",
    "price_text_is_readable", "surrogate_key", "timestamp_text",
    "exact_quantile", "is_significant", "round_half_even", "two_proportion_z",
]
