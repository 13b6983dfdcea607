"""Column expressions used inside the table operators."""

from areastats.functions.keys import (
    district_of,
    make_geoid,
    normalize_at_large,
    normalize_key,
    padded,
    parse_int,
    recode,
    state_of,
)
from areastats.functions.numbers import (
    count_label,
    fallback_label,
    fixed_decimals,
    money_label,
    nan_to_null,
    percentage,
    round_half_even,
    safe_ratio,
    scale_units,
    whole_number_label,
)

__all__ = [
    "count_label",
    "district_of",
    "fallback_label",
    "fixed_decimals",
    "make_geoid",
    "money_label",
    "nan_to_null",
    "normalize_at_large",
    "normalize_key",
    "padded",
    "parse_int",
    "percentage",
    "recode",
    "round_half_even",
    "safe_ratio",
    "scale_units",
    "state_of",
    "whole_number_label",
]
