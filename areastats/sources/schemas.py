"""Explicit schemas of every input table.

Nothing is inferred: zero-padded codes stay strings, ids stay 64-bit and money
stays DOUBLE or BIGINT exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.ArrayType(T.DoubleType())
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(RING)
MULTIPOLYGON = T.ArrayType(POLYGON)

# A Polygon is stored as a one-part MultiPolygon; ``type`` remembers which it was.
GEOMETRY = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", MULTIPOLYGON),
    ]
)


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in spec])


S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()

HOUSEHOLDS = _fields(
    ("household_id", L),
    ("household_weight", D),
    ("congressional_district_geoid", I),
    ("state_fips", I),
    ("household_market_income", D),
    ("snap", D),
)

PERSONS = _fields(
    ("person_id", L),
    ("person_household_id", L),
    ("age", D),
    ("employment_income", D),
)

UNIT_MONTH = _fields(
    ("unit_id", L),
    ("period", S),
    ("weight", D),
    ("snap", D),
    ("snap_gross_income_fpg_ratio", D),
    ("snap_net_income_fpg_ratio", D),
)

PERSON_MONTH = _fields(
    ("person_id", L),
    ("period", S),
    ("weight", D),
    ("snap", D),
    ("snap_gross_income_fpg_ratio", D),
    ("snap_net_income_fpg_ratio", D),
    ("has_usda_elderly_disabled", B),
    ("ssi", D),
)

# The 16 positional columns of a monthly price-paid file, in file order.
SALES_SOURCE_COLUMNS = [
    ("transaction_id", S),
    ("price", L),
    ("date", S),
    ("postcode", S),
    ("property_type", S),
    ("old_new", S),
    ("duration", S),
    ("paon", S),
    ("saon", S),
    ("street", S),
    ("locality", S),
    ("town", S),
    ("district", S),
    ("county", S),
    ("ppd_category", S),
    ("record_status", S),
]

SALES_FILE = _fields(*SALES_SOURCE_COLUMNS)

PROPERTY_SALES = _fields(*SALES_SOURCE_COLUMNS, ("published_at", T.TimestampType()))

POSTCODES = _fields(
    ("pcd", S),
    ("pcds", S),
    ("dointr", S),
    ("doterm", S),
    ("laua", S),
    ("pcon", S),
    ("lat", D),
    ("long", D),
    ("source_file", S),
)

CONSTITUENCIES = _fields(("PCON24CD", S), ("PCON24NM", S))

HOUSEHOLD_CENSUS = _fields(
    ("constituency_code", S),
    ("constituency_name", S),
    ("category", S),
    ("observation", L),
)

UK_HEXES = _fields(
    ("layout", S),
    ("gss", S),
    ("n", S),
    ("q", I),
    ("r", I),
    ("region", S),
    ("colour", S),
)

UK_BOUNDARIES = _fields(("Name", S), ("GSScode", S), ("geometry", GEOMETRY))

DISTRICT_SHAPES = _fields(
    ("STATEFP", S),
    ("CD118FP", S),
    ("GEOID", S),
    ("NAMELSAD", S),
    ("geometry", GEOMETRY),
)

HEX_SHAPES = _fields(
    ("layer", S),
    ("GEOID", S),
    ("STATEAB", S),
    ("STATENAME", S),
    ("CDLABEL", S),
    ("ABBREV", S),
    ("NAME", S),
    ("geometry", GEOMETRY),
)

TABLES: dict[str, T.StructType] = {
    "households": HOUSEHOLDS,
    "persons": PERSONS,
    "unit_month": UNIT_MONTH,
    "person_month": PERSON_MONTH,
    "property_sales": PROPERTY_SALES,
    "postcodes": POSTCODES,
    "constituencies": CONSTITUENCIES,
    "household_census": HOUSEHOLD_CENSUS,
    "uk_hexes": UK_HEXES,
    "uk_boundaries": UK_BOUNDARIES,
    "district_shapes": DISTRICT_SHAPES,
    "hex_shapes": HEX_SHAPES,
}
