"""Key expressions: postcode normalization, district ids and code recoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space of any kind (spaces, tabs, Unicode spaces), not inner spaces.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def normalize_key(c: Column) -> Column:
    """Strip outer white space (tabs included) and upper-case; inner spaces stay.

    ``trim`` only removes spaces, so a regex does the stripping.  A missing inner
    space is not repaired: ``AA11AA`` stays ``AA11AA``.
    """
    return F.upper(F.regexp_replace(c, _OUTER_SPACE, ""))


def parse_int(c: Column) -> Column:
    """Text to integer, ``'0601'`` gives 601; malformed text gives NULL."""
    return c.try_cast("int")


def state_of(geoid: Column) -> Column:
    """State code of a district id (state * 100 + district)."""
    return F.floor(geoid / F.lit(100)).cast("int")


def district_of(geoid: Column) -> Column:
    """District number of a district id."""
    return F.pmod(geoid, F.lit(100)).cast("int")


def padded(c: Column, width: int) -> Column:
    """Decimal text of an integer left-padded with zeros, ``601`` to ``0601``."""
    return F.lpad(c.cast("string"), width, "0")


def make_geoid(state: Column, district: Column) -> Column:
    """District id from a state code and a district number."""
    return (state.cast("int") * F.lit(100) + district.cast("int")).cast("int")


def recode(c: Column, mapping: Mapping[int, int] | Mapping[str, str]) -> Column:
    """Replace the listed values and pass every other value through."""
    if not mapping:
        return c
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c)


def normalize_at_large(state_text: Column, district_text: Column) -> Column:
    """District id of a boundary row from its two-character state and district codes.

    At-large (``00``) and delegate (``98``) districts become state * 100 + 1, the
    code the district report uses; a district code that is not two digits
    (``ZZ``, undefined) gives NULL.
    """
    state = state_text.try_cast("int")
    is_two_digits = district_text.rlike(r"^[0-9]{2}$")
    return (
        F.when(district_text.isin("00", "98"), make_geoid(state, F.lit(1)))
        .when(is_two_digits, make_geoid(state, district_text.try_cast("int")))
        .otherwise(F.lit(None).cast("int"))
    )
