"""Map layers: district hexes and boundaries keyed to the district report,
constituency hexes and boundaries for the levy, and their page geometry.

Boundary and cell tables have one row per area, so the per-layer extent is a
small aggregate (four numbers) taken once; all per-vertex work is nested array
arithmetic inside each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.functions.keys import normalize_at_large, parse_int, recode
from areastats.functions.numbers import fallback_label, safe_ratio
from areastats.operators import geometry as geo
from areastats.operators.columns import align_columns, filter_codes, join_metrics, union_layers
from areastats.plans import benefits, levy
from areastats.sources.tables import read_table

# Territories without a voting district, dropped from the boundary layer:
# American Samoa, Guam, Northern Mariana Islands, Puerto Rico, Virgin Islands.
TERRITORY_STATE_CODES = ("60", "66", "69", "72", "78")
# The capital's delegate cell kept from the delegates layer.
CAPITAL_DELEGATE_GEOID = "1198"
# Hex cell ids that differ from the district report's ids: old at-large codes
# (state * 100) become state * 100 + 1, and the capital's delegate code 1198 becomes 1101.
HEX_ID_RECODES = {200: 201, 1000: 1001, 3800: 3801, 4600: 4601, 5000: 5001, 5600: 5601, 1198: 1101}
DEFAULT_METRIC = "total_weighted_snap"
SIMPLIFY_POINTS = 15


def hex_layer(hex_shapes: DataFrame) -> DataFrame:
    """District hex cells plus the capital's delegate cell, keyed like the district report."""
    districts = hex_shapes.where(F.col("layer") == "districts").select(
        "GEOID", "STATEAB", "STATENAME", "CDLABEL", "geometry"
    )
    capital = hex_shapes.where(
        (F.col("layer") == "delegates") & (F.col("GEOID") == CAPITAL_DELEGATE_GEOID)
    ).select(
        "GEOID",
        F.col("ABBREV").alias("STATEAB"),
        F.col("NAME").alias("STATENAME"),
        "geometry",
    )
    stacked = union_layers([districts, capital])
    geoid = recode(parse_int(F.col("GEOID")), HEX_ID_RECODES).cast("int")
    return stacked.select(
        "GEOID", geoid.alias("congressional_district_geoid"), "STATEAB", "STATENAME", "CDLABEL", "geometry"
    )


def boundary_layer(district_shapes: DataFrame) -> DataFrame:
    """Geographic district boundaries without territories, with the fields the map reads."""
    kept = filter_codes(district_shapes, "STATEFP", exclude=TERRITORY_STATE_CODES)
    return align_columns(
        kept,
        keep=["GEOID", "STATEFP", "CD118FP", "GEOID", "NAMELSAD"],
        rename={"STATEFP": "STATE", "CD118FP": "CD", "NAMELSAD": "NAME"},
        copy={"geometry": "geometry"},
    ).toDF("GEOID", "STATE", "CD", "GEOID_FULL", "NAME", "geometry")


def district_hex_map(hexes: DataFrame, report: DataFrame, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Hex map rows: metric (0 when missing), 0..1 linear scale, state name, label and shape."""
    joined = join_metrics(hexes, report, "congressional_district_geoid", metric, out="_metric")
    value = F.col("_metric")
    every = Window.partitionBy()
    lo, hi = F.min(value).over(every), F.max(value).over(every)
    return joined.select(
        "GEOID",
        "congressional_district_geoid",
        F.coalesce(F.col("STATENAME"), F.lit("Unknown")).alias("state_name"),
        fallback_label(F.col("CDLABEL"), F.col("GEOID")).alias("label"),
        value.alias("value"),
        F.when(hi != lo, safe_ratio(value - lo, hi - lo)).alias("scaled"),
        "geometry",
    )


def district_boundary_map(boundaries: DataFrame, report: DataFrame, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Boundary map rows keyed to report districts; at-large and delegate codes remapped."""
    keyed = boundaries.withColumn("congressional_district_geoid", normalize_at_large(F.col("STATE"), F.col("CD")))
    joined = join_metrics(keyed, report, "congressional_district_geoid", metric)
    return joined.select(
        "GEOID",
        "congressional_district_geoid",
        fallback_label(F.col("NAME"), F.col("GEOID_FULL")).alias("label"),
        "value",
        "geometry",
    )


def hex_box(hexes: DataFrame) -> dict:
    """Column and row range of a hex layout (four numbers)."""
    row = hexes.agg(
        F.min("q").alias("q_min"), F.max("q").alias("q_max"), F.min("r").alias("r_min"), F.max("r").alias("r_max")
    ).first()
    return row.asDict()


def layer_box(boundaries: DataFrame) -> dict:
    """Vertex extent of a boundary layer (four numbers)."""
    return geo.extent(boundaries).first().asDict()


def cell_positions(hexes: DataFrame) -> DataFrame:
    """Page position of every hex cell."""
    cells = hexes.dropDuplicates(["gss"])
    return geo.hex_centers(cells, hex_box(cells)).select("gss", "q", "r", "x", "y")


def cell_polygons(hexes: DataFrame) -> DataFrame:
    """Closed hexagon around every cell center."""
    return cell_positions(hexes).select("gss", geo.hex_polygon(F.col("x"), F.col("y")).alias("points"))


def constituency_hex_map(hexes: DataFrame, impact: DataFrame, threshold: int = levy.LEVY_THRESHOLDS[0]) -> DataFrame:
    """One hex per constituency: share of households hit (0 when missing), sqrt-scaled, and position."""
    at = impact.where(F.col("threshold") == F.lit(threshold)).select(
        F.col("constituency_name").alias("n"),
        F.col("pct_households_affected").alias("_pct"),
        F.col("num_sales").alias("_num"),
        F.col("estimated_annual_revenue").alias("_rev"),
    )
    cells = cell_positions(hexes).join(hexes.dropDuplicates(["gss"]).select("gss", "n"), "gss")
    joined = cells.join(at, "n", "left")
    pct = F.coalesce(F.col("_pct"), F.lit(0.0))
    top = F.max(pct).over(Window.partitionBy())
    return joined.select(
        "gss",
        "n",
        pct.alias("pct"),
        F.coalesce(F.col("_num"), F.lit(0)).cast("bigint").alias("num"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast("bigint").alias("rev"),
        F.when(top != 0, F.sqrt(pct / top)).alias("scaled"),
        "x",
        "y",
    )


def coverage(
    hexes: DataFrame, report: DataFrame, uk_hexes: DataFrame, impact: DataFrame, threshold: int = levy.LEVY_THRESHOLDS[0]
) -> DataFrame:
    """Shapes, report rows, matches and match rate for both map layers (two rows)."""
    report_ids = report.select("congressional_district_geoid").distinct().withColumn("_hit", F.lit(True))
    districts = hexes.join(report_ids, "congressional_district_geoid", "left").agg(
        F.count(F.lit(1)).alias("shapes"), F.count("_hit").alias("matched")
    )
    district_rows = report.agg(F.count(F.lit(1)).alias("report_rows"))
    at = impact.where(F.col("threshold") == F.lit(threshold))
    names = at.select(F.col("constituency_name").alias("n")).distinct().withColumn("_hit", F.lit(True))
    cons = uk_hexes.join(names, "n", "left").agg(F.count(F.lit(1)).alias("shapes"), F.count("_hit").alias("matched"))
    cons_rows = at.agg(F.count(F.lit(1)).alias("report_rows"))

    def tagged(layer: str, shapes: DataFrame, rows: DataFrame) -> DataFrame:
        a = shapes.select(F.lit(layer).alias("layer"), "shapes", "matched", F.lit(None).cast("bigint").alias("report_rows"))
        b = rows.select(
            F.lit(layer).alias("layer"),
            F.lit(None).cast("bigint").alias("shapes"),
            F.lit(None).cast("bigint").alias("matched"),
            "report_rows",
        )
        return a.unionByName(b)

    both = tagged("districts", districts, district_rows).unionByName(tagged("constituencies", cons, cons_rows))
    out = both.groupBy("layer").agg(
        F.max("shapes").alias("shapes"), F.max("report_rows").alias("report_rows"), F.max("matched").alias("matched")
    )
    return out.select(
        "layer",
        F.col("shapes").cast("bigint").alias("shapes"),
        F.col("report_rows").cast("bigint").alias("report_rows"),
        F.col("matched").cast("bigint").alias("matched"),
        safe_ratio(F.col("matched"), F.col("shapes")).alias("match_rate"),
    )


def simplified(boundaries: DataFrame, target_points: int = SIMPLIFY_POINTS) -> DataFrame:
    """Constituency boundaries with thinned rings and whole-unit coordinates."""
    return boundaries.select("Name", "GSScode", geo.simplify(F.col("geometry"), target_points).alias("geometry"))


def fitted(boundaries: DataFrame, target_points: int = SIMPLIFY_POINTS) -> DataFrame:
    """Simplified boundaries projected into the page."""
    thin = simplified(boundaries, target_points)
    box = layer_box(thin)
    return thin.select("GSScode", geo.fit_to_page(F.col("geometry"), box).alias("geometry"))


def layers_extent(boundaries: DataFrame, hexes: DataFrame) -> DataFrame:
    """One row: vertex extent of the boundaries and cell range of the hex layout, one aggregation."""
    pts = geo.feature_bounds(boundaries.where(F.col("geometry").isNotNull()).select("geometry"))
    a = pts.select(
        "x_min", "x_max", "y_min", "y_max",
        F.lit(None).cast("int").alias("q"), F.lit(None).cast("int").alias("r"),
    )
    b = hexes.select(
        *[F.lit(None).cast("double").alias(c) for c in ("x_min", "x_max", "y_min", "y_max")],
        F.col("q").cast("int").alias("q"),
        F.col("r").cast("int").alias("r"),
    )
    return a.unionByName(b).agg(
        F.min("x_min").alias("x_min"),
        F.max("x_max").alias("x_max"),
        F.min("y_min").alias("y_min"),
        F.max("y_max").alias("y_max"),
        F.min("q").alias("q_min"),
        F.max("q").alias("q_max"),
        F.min("r").alias("r_min"),
        F.max("r").alias("r_max"),
    )


def features(layer: DataFrame, key: str = "GEOID") -> DataFrame:
    """GeoJSON Feature text per row, keyed."""
    return layer.select(F.col(key), geo.feature_json(layer).alias("feature"))


# ---------------------------------------------------------------- table jobs


def prepare_hex_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """District hex layer keyed to the report."""
    return hex_layer(read_table(spark, data_dir, "hex_shapes"))


def prepare_boundary_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """District boundary layer without territories."""
    return boundary_layer(read_table(spark, data_dir, "district_shapes"))


def district_map_layer(spark: SparkSession, data_dir: str, metric: str = DEFAULT_METRIC) -> DataFrame:
    """District hex map rows with the chosen report metric."""
    return district_hex_map(prepare_hex_layer(spark, data_dir), benefits.benefits_by_district(spark, data_dir), metric)


def boundary_map_layer(spark: SparkSession, data_dir: str, metric: str = DEFAULT_METRIC) -> DataFrame:
    """District boundary map rows with the chosen report metric."""
    return district_boundary_map(
        prepare_boundary_layer(spark, data_dir), benefits.benefits_by_district(spark, data_dir), metric
    )


def constituency_map_layer(spark: SparkSession, data_dir: str, threshold: int = levy.LEVY_THRESHOLDS[0]) -> DataFrame:
    """Constituency hex map rows at a levy threshold."""
    return constituency_hex_map(read_table(spark, data_dir, "uk_hexes"), levy.threshold_impact(spark, data_dir), threshold)


def simplify_boundaries(spark: SparkSession, data_dir: str, target_points: int = SIMPLIFY_POINTS) -> DataFrame:
    """Constituency boundaries thinned for the map payload."""
    return simplified(read_table(spark, data_dir, "uk_boundaries"), target_points)


def fit_boundaries_to_viewport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplified constituency boundaries in page coordinates."""
    return fitted(read_table(spark, data_dir, "uk_boundaries"))


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box, size and box center of every constituency boundary."""
    b = read_table(spark, data_dir, "uk_boundaries").where(F.col("geometry").isNotNull())
    return geo.feature_bounds(b).select("GSScode", "x_min", "x_max", "y_min", "y_max", "width", "height", "cx", "cy")


def layer_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent of the boundary layer and of the hex layout."""
    return layers_extent(read_table(spark, data_dir, "uk_boundaries"), read_table(spark, data_dir, "uk_hexes"))


def hex_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page position of every constituency hex cell."""
    return cell_positions(read_table(spark, data_dir, "uk_hexes"))


def hex_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hexagon polygon of every constituency cell."""
    return cell_polygons(read_table(spark, data_dir, "uk_hexes"))


def map_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match coverage of both map layers against their reports."""
    return coverage(
        prepare_hex_layer(spark, data_dir),
        benefits.benefits_by_district(spark, data_dir),
        read_table(spark, data_dir, "uk_hexes"),
        levy.threshold_impact(spark, data_dir),
    )


def write_geojson_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """GeoJSON feature text of every district boundary."""
    return features(prepare_boundary_layer(spark, data_dir))
