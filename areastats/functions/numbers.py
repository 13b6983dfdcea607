"""Numeric column expressions: NaN handling, rounding, safe ratios and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NULL where the value is NaN, the value otherwise."""
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(c: Column, digits: int = 0) -> Column:
    """Round half to even at ``digits`` decimals, as pandas ``round`` does.

    ``rint(x * 10^d) / 10^d`` matches pandas on ties where ``bround`` (decimal
    arithmetic on the printed value) and ``round`` (half up) do not.
    """
    if digits == 0:
        return F.rint(c)
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percentage(numerator: Column, denominator: Column, digits: int | None = None) -> Column:
    """100 * numerator / denominator, NULL on a zero denominator, optionally rounded."""
    # Multiplied first: 100 * 23 / 80 is exactly 28.75, which dividing first would miss.
    pct = safe_ratio(numerator.cast("double") * F.lit(100.0), denominator)
    return pct if digits is None else round_half_even(pct, digits)


def scale_units(c: Column, unit: str) -> Column:
    """Express a value in thousands, millions or billions, or a ratio as percent."""
    divisors = {"thousands": 1e3, "millions": 1e6, "billions": 1e9}
    if unit == "percent":
        return c * F.lit(100.0)
    return c / F.lit(divisors[unit])


def fixed_decimals(c: Column, digits: int) -> Column:
    """Round half-even and print with exactly ``digits`` decimals, no separators."""
    return F.format_string(f"%.{digits}f", round_half_even(c, digits))


def money_label(c: Column, unit: str = "millions", digits: int = 1, prefix: str = "$") -> Column:
    """Labels such as ``$475.0M`` or ``$1.25B``; NULL when the value is NULL."""
    suffix = {"thousands": "K", "millions": "M", "billions": "B"}[unit]
    text = fixed_decimals(scale_units(c, unit), digits)
    return F.when(c.isNotNull(), F.concat(F.lit(prefix), text, F.lit(suffix)))


def count_label(c: Column, unit: str = "thousands", digits: int = 1) -> Column:
    """Labels such as ``12.3K``; NULL when the value is NULL."""
    return money_label(c, unit, digits, prefix="")


def whole_number_label(c: Column) -> Column:
    """Half-even whole number with a ',' every three digits, e.g. ``1,234``."""
    return F.when(c.isNotNull(), F.format_number(F.rint(c), 0))


def fallback_label(*cols: Column, default: str | None = None) -> Column:
    """The first label that is present and not empty, else ``default``."""
    options = [F.nullif(c, F.lit("")) for c in cols]
    if default is not None:
        options.append(F.lit(default))
    return F.coalesce(*options)
