"""Column expressions: every function maps Columns to a Column and runs as a native Spark expression."""

from gridcube.functions.cleaning import fold_enye, hub_name, match_key
from gridcube.functions.keys import link_key, measure_key, row_diff_key, sha1_key, sha256_hex
from gridcube.functions.numbers import parse_decimal_comma
from gridcube.functions.periods import (
    hour_from_day_and_hour,
    month_label,
    round_half_even,
    safe_percentage,
    truncate_to_hour,
    week_label,
)

__all__ = [
    "fold_enye", "hub_name", "match_key",
    "link_key", "measure_key", "row_diff_key", "sha1_key", "sha256_hex",
    "parse_decimal_comma",
    "hour_from_day_and_hour", "month_label", "round_half_even", "safe_percentage",
    "truncate_to_hour", "week_label",
]
