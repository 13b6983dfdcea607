"""areastats: how a benefit or a tax falls across people and places, on Spark.

Composable DataFrame -> DataFrame operators for survey-weighted statistics
(totals, medians, cumulative shares, calibration), area impact of a levy
(uprating, thresholds, postcode geocoding, area statistics) and map-ready
boundary and hexagon tables, plus the reports built from them.
"""

__version__ = "0.1.0"
