"""Property levy by constituency: which sales a high-value levy would hit, where,
and what it would raise.

Sales records arrive as add / change / delete records; the current sales are
resolved first (one shuffle on the transaction id), then uprated by a price
index, cut at the lowest threshold, geocoded through a normalized postcode key
and summarized per (threshold, constituency).  Thresholds are exploded per
sale, so the sales table is scanned once whatever the number of thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.functions.numbers import percentage, round_half_even, safe_ratio
from areastats.operators.changes import current_rows
from areastats.operators.columns import flat_levy, left_lookup
from areastats.operators.reuse import materialized
from areastats.operators.impact import (
    area_stats,
    collapse_categories,
    explode_thresholds,
    geocode,
    last_by_key,
    postcode_lookup,
    rank_within,
    uprate,
    uprate_factor,
    with_postcode_key,
)
from areastats.sources.tables import read_table, read_table_in_order

# House price index forecast (index points, January 2015 = 100) by period label;
# sale prices are uprated from calendar 2024 to financial year 2026-27.
HOUSE_PRICE_INDEX = {
    "2024": 148.743,
    "2025": 150.367,
    "2026": 153.098,
    "2026-27": 154.030,
    "2027-28": 158.305,
}
UPRATE_FROM = "2024"
UPRATE_TO = "2026-27"
UPRATE_FACTOR = uprate_factor(HOUSE_PRICE_INDEX, UPRATE_FROM, UPRATE_TO)

# Levy thresholds on the uprated price (pounds) and the flat yearly levy per property.
LEVY_THRESHOLDS = (1_500_000, 2_000_000)
LEVY_AMOUNT = 2000
# Threshold grid for the sensitivity table: 1,000,000 to 5,000,000 in steps of 250,000.
SENSITIVITY_THRESHOLDS = tuple(range(1_000_000, 5_000_001, 250_000))
SALE_YEAR = "2024"
CENSUS_EXCLUDED = ("Does not apply",)

SALE_COLUMNS = ["transaction_id", "price", "date", "postcode", "record_status", "published_at"]
# A record published more than this many days after its sale date counts as late.
LATE_AFTER_DAYS = 90


def current_sales(sales: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current sales after applying add, change and delete records."""
    return current_rows(sales, "transaction_id", columns)


def sales_of_year(
    sales: DataFrame, year: str = SALE_YEAR, factor: float = UPRATE_FACTOR, columns: Sequence[str] = SALE_COLUMNS
) -> DataFrame:
    """Current sales dated in ``year``, with the uprated price and the postcode key."""
    cur = current_sales(sales, columns).where(F.col("date").startswith(year))
    return with_postcode_key(uprate(cur, "price", factor, "uprated_price"))


def constituency_names(constituencies: DataFrame) -> DataFrame:
    """Code-to-name lookup, one row per code."""
    return constituencies.select("PCON24CD", "PCON24NM").dropDuplicates(["PCON24CD"])


def named_areas(geocoded: DataFrame, constituencies: DataFrame) -> DataFrame:
    """Add ``constituency_name`` to geocoded rows (NULL when the code has no name)."""
    names = constituency_names(constituencies).select("PCON24CD", F.col("PCON24NM").alias("constituency_name"))
    # Unmatched sales (NULL code) are spread over all partitions rather than sharing one.
    return left_lookup(geocoded, names, "pcon", "PCON24CD", ["constituency_name"])


def geocoded_sales(sales: DataFrame, postcodes: DataFrame, constituencies: DataFrame, min_price: float | None = None) -> DataFrame:
    """Current sales of the year geocoded to constituencies, optionally at or above ``min_price`` uprated."""
    s = sales_of_year(sales)
    if min_price is not None:
        s = s.where(F.col("uprated_price") >= F.lit(float(min_price)))
    return named_areas(geocode(s, postcode_lookup(postcodes)), constituencies)


def census_households(census: DataFrame, by: Sequence[str]) -> DataFrame:
    """Total households per ``by`` from the long census table, 'Does not apply' excluded."""
    return collapse_categories(census, by, exclude=CENSUS_EXCLUDED)


def impact_by_area(
    sales: DataFrame,
    postcodes: DataFrame,
    constituencies: DataFrame,
    census: DataFrame,
    thresholds: Sequence[int] = LEVY_THRESHOLDS,
    amount: int = LEVY_AMOUNT,
) -> DataFrame:
    """Per (threshold, constituency): count, mean, median, total, revenue and share of households."""
    hit = geocoded_sales(sales, postcodes, constituencies, min_price=min(thresholds))
    hit = explode_thresholds(hit.where(F.col("constituency_name").isNotNull()), "uprated_price", thresholds)
    # High-value sales are a small share of all sales and are read by several passes.
    hit = materialized(hit.select("threshold", "constituency_name", "uprated_price"))
    stats = area_stats(hit, ["threshold", "constituency_name"], "uprated_price")
    households = census_households(census, ["constituency_name"])
    joined = stats.join(households, "constituency_name", "left")
    return joined.select(
        F.col("threshold").cast("bigint").alias("threshold"),
        "constituency_name",
        "num_sales",
        "mean_price",
        "median_price",
        "total_value",
        flat_levy(F.col("num_sales"), amount).alias("estimated_annual_revenue"),
        F.col("total_households").cast("bigint").alias("total_households"),
        percentage(F.col("num_sales"), F.col("total_households"), 3).alias("pct_households_affected"),
    )


def household_losses(impact: DataFrame, amount: int = LEVY_AMOUNT) -> DataFrame:
    """Areas with the share of households hit and the flat yearly loss per affected household."""
    return impact.select(
        "threshold",
        "constituency_name",
        "pct_households_affected",
        F.lit(amount).cast("bigint").alias("avg_loss_per_household"),
    )


def keyed_documents(impact: DataFrame) -> DataFrame:
    """One JSON document per threshold: name -> {pct, num, rev}, names in binary order.

    A document holds one entry per constituency, a bounded set, so it is built
    in one task per threshold.
    """
    entry = F.struct(
        F.col("constituency_name").alias("k"),
        F.struct(
            F.col("pct_households_affected").alias("pct"),
            F.col("num_sales").alias("num"),
            F.col("estimated_annual_revenue").alias("rev"),
        ).alias("v"),
    )
    doc = F.to_json(
        F.map_from_entries(F.array_sort(F.collect_list(entry))), {"ignoreNullFields": "false"}
    )
    return impact.where(F.col("constituency_name").isNotNull()).groupBy("threshold").agg(doc.alias("doc"))


def ranked_areas(impact: DataFrame) -> DataFrame:
    """Distinct ranks of areas by high-value sales within each threshold, ties by name."""
    ranked = rank_within(
        impact, ["threshold"], [F.col("num_sales").desc(), F.col("constituency_name").asc()]
    )
    return ranked.select("threshold", "rank", "constituency_name", "num_sales")


def _per_threshold_counts(sales: DataFrame, thresholds: Sequence[int], with_value: bool) -> DataFrame:
    """One aggregation over the sales, a row per threshold (all thresholds, zeros included)."""
    up = F.col("uprated_price")
    aggs = [F.count(F.lit(1)).alias("all_sales")]
    for i, t in enumerate(thresholds):
        aggs.append(F.count_if(up >= F.lit(float(t))).alias(f"n_{i}"))
        if with_value:
            aggs.append(F.sum(F.when(up >= F.lit(float(t)), up)).alias(f"v_{i}"))
    row = sales.agg(*aggs)
    structs = []
    for i, t in enumerate(thresholds):
        parts = [F.lit(int(t)).cast("bigint").alias("threshold"), F.col(f"n_{i}").alias("sales_above")]
        if with_value:
            parts.append(F.col(f"v_{i}").alias("value_above"))
        structs.append(F.struct(*parts))
    return row.select("all_sales", F.inline(F.array(*structs)))


def sensitivity(sales: DataFrame, thresholds: Sequence[int] = SENSITIVITY_THRESHOLDS, amount: int = LEVY_AMOUNT) -> DataFrame:
    """Sales affected, their value and the revenue over a grid of thresholds."""
    counts = _per_threshold_counts(sales_of_year(sales), thresholds, with_value=True)
    return counts.select(
        "threshold",
        "sales_above",
        F.coalesce(round_half_even(F.col("value_above")), F.lit(0.0)).alias("value_above"),
        flat_levy(F.col("sales_above"), amount).alias("revenue"),
    )


def overview(
    sales: DataFrame,
    postcodes: DataFrame,
    constituencies: DataFrame,
    thresholds: Sequence[int] = LEVY_THRESHOLDS,
    amount: int = LEVY_AMOUNT,
) -> DataFrame:
    """Per threshold: sales affected (matched or not), their share, areas affected and revenue."""
    counts = _per_threshold_counts(sales_of_year(sales), thresholds, with_value=False)
    hit = geocoded_sales(sales, postcodes, constituencies, min_price=min(thresholds))
    areas = (
        explode_thresholds(hit.where(F.col("constituency_name").isNotNull()), "uprated_price", thresholds)
        .groupBy("threshold")
        .agg(F.count_distinct("constituency_name").alias("areas"))
    )
    return counts.join(areas, "threshold", "left").select(
        "threshold",
        "sales_above",
        percentage(F.col("sales_above"), F.col("all_sales")).alias("share_pct"),
        F.coalesce(F.col("areas"), F.lit(0)).cast("bigint").alias("areas"),
        flat_levy(F.col("sales_above"), amount).alias("revenue"),
    ).orderBy("threshold")


def match_report(sales: DataFrame, postcodes: DataFrame, constituencies: DataFrame) -> DataFrame:
    """Coverage of postcode geocoding over the year's current sales, in one aggregation.

    Each lookup key is first reduced to whether it matches an area and whether
    one of its areas has a name, so a sale meets at most one lookup row.
    """
    lookup = postcode_lookup(postcodes)
    status = (
        named_areas(lookup.withColumnRenamed("pcds", "postcode_key"), constituencies)
        .groupBy("postcode_key")
        .agg(F.max(F.col("constituency_name").isNotNull()).alias("_named"))
    )
    s = sales_of_year(sales)
    per_sale = left_lookup(s, status, "postcode_key", "postcode_key", ["_named"]).select(
        F.lit(1).alias("_sale"),
        F.col("postcode").isNull().alias("_null_postcode"),
        F.col("_named").isNotNull().alias("_matched"),
        F.coalesce(F.col("_named"), F.lit(False)).alias("_named"),
        F.lit(0).alias("_lookup"),
    )
    lookup_rows = postcodes.where(F.col("pcon").isNotNull()).select(
        F.lit(0).alias("_sale"),
        F.lit(False).alias("_null_postcode"),
        F.lit(False).alias("_matched"),
        F.lit(False).alias("_named"),
        F.lit(1).alias("_lookup"),
    )
    row = per_sale.unionByName(lookup_rows).agg(
        F.sum("_sale").cast("bigint").alias("sales"),
        F.count_if(F.col("_null_postcode")).alias("null_postcode"),
        F.count_if(F.col("_matched")).alias("matched"),
        F.count_if(F.col("_named")).alias("named"),
        F.sum("_lookup").cast("bigint").alias("lookup_rows"),
    )
    return row.select(
        F.coalesce(F.col("sales"), F.lit(0)).cast("bigint").alias("sales"),
        "null_postcode",
        "matched",
        "named",
        safe_ratio(F.col("matched"), F.col("sales")).alias("match_rate"),
        F.coalesce(F.col("lookup_rows"), F.lit(0)).cast("bigint").alias("lookup_rows"),
    )


def concentration(impact: DataFrame, top_fraction: float = 0.1) -> DataFrame:
    """Per threshold: areas, mean and median sales per area, and the top tenth's share.

    The input has one row per (threshold, area), a bounded table, so the per
    threshold window and exact median are cheap.
    """
    per = Window.partitionBy("threshold")
    ranked = impact.withColumns(
        {
            "_rank": F.row_number().over(per.orderBy(F.col("num_sales").desc(), F.col("constituency_name").asc())),
            "_areas": F.count(F.lit(1)).over(per),
        }
    ).withColumn("_top", F.ceil(F.lit(top_fraction) * F.col("_areas")))
    return ranked.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("areas"),
        F.avg("num_sales").alias("mean_sales"),
        F.median("num_sales").cast("double").alias("median_sales"),
        F.first("_top").cast("bigint").alias("top_areas"),
        (
            F.lit(100.0)
            * F.sum(F.when(F.col("_rank") <= F.col("_top"), F.col("num_sales")))
            / F.sum("num_sales")
        ).alias("top_share_pct"),
    )


def regions(
    sales: DataFrame,
    postcodes: DataFrame,
    census: DataFrame,
    hexes: DataFrame,
    thresholds: Sequence[int] = LEVY_THRESHOLDS,
    amount: int = LEVY_AMOUNT,
) -> DataFrame:
    """Levy impact rolled up from constituency codes to map regions."""
    s = sales_of_year(sales).where(F.col("uprated_price") >= F.lit(float(min(thresholds))))
    matched = geocode(s, postcode_lookup(postcodes)).where(F.col("pcon").isNotNull())
    per_code = explode_thresholds(matched, "uprated_price", thresholds).groupBy("threshold", "pcon").agg(
        F.count(F.lit(1)).alias("n")
    )
    region_of = hexes.dropDuplicates(["gss"]).select(F.col("gss").alias("pcon"), "region")
    households = census_households(census, ["constituency_code"]).withColumnRenamed("constituency_code", "pcon")
    rows = per_code.join(region_of, "pcon", "left").join(households, "pcon", "left")
    return rows.groupBy("threshold", "region").agg(
        F.count(F.lit(1)).alias("areas"),
        F.sum("n").cast("bigint").alias("num_sales"),
        flat_levy(F.sum("n"), amount).alias("revenue"),
        F.sum("total_households").cast("bigint").alias("households"),
    ).select(F.col("threshold").cast("bigint").alias("threshold"), "region", "areas", "num_sales", "revenue", "households")


def impact_by_tenure(sales: DataFrame, thresholds: Sequence[int] = LEVY_THRESHOLDS, amount: int = LEVY_AMOUNT) -> DataFrame:
    """Per threshold, property type and tenure: all sales, those that the levy hits, their prices and revenue.

    Sales count with or without a known postcode.  A pair of type and tenure without a
    sale above a threshold has a row with 0 sales there and NULL prices.
    """
    pair = ["property_type", "duration"]
    year = materialized(sales_of_year(sales, columns=[*SALE_COLUMNS, *pair]).select(*pair, "uprated_price"))
    limits = F.explode(F.array(*[F.lit(int(t)).cast("bigint") for t in thresholds])).alias("threshold")
    pairs = year.groupBy(*pair).agg(F.count(F.lit(1)).alias("all_sales")).select(limits, *pair, "all_sales")
    stats = area_stats(explode_thresholds(year, "uprated_price", thresholds), ["threshold", *pair], "uprated_price")
    same = reduce(and_, [pairs[c].eqNullSafe(stats[c]) for c in ("threshold", *pair)])
    num = F.coalesce(stats["num_sales"], F.lit(0))
    return pairs.join(stats, same, "left").select(
        pairs["threshold"],
        *[pairs[c] for c in pair],
        "all_sales",
        num.cast("bigint").alias("num_sales"),
        (F.lit(100.0) * num / F.col("all_sales")).alias("share_pct"),
        "mean_price",
        "median_price",
        flat_levy(num, amount).alias("estimated_annual_revenue"),
    )


def impact_by_region_and_type(
    sales: DataFrame,
    postcodes: DataFrame,
    hexes: DataFrame,
    thresholds: Sequence[int] = LEVY_THRESHOLDS,
    amount: int = LEVY_AMOUNT,
) -> DataFrame:
    """Per (threshold, map region, property type): areas hit, sales, mean uprated price and revenue.

    Shows which kinds of homes carry the levy in each part of the country.
    Sales are matched to a constituency code through the postcode lookup and
    to a region through the hex layout (NULL region when the code has no cell).
    One aggregation with map-side combining; the distinct-area count is a
    second level over (group, code) pairs, never a list of codes per group.
    """
    s = sales_of_year(sales, columns=[*SALE_COLUMNS, "property_type"])
    s = s.where(F.col("uprated_price") >= F.lit(float(min(thresholds))))
    matched = geocode(s, postcode_lookup(postcodes)).where(F.col("pcon").isNotNull())
    hit = explode_thresholds(matched, "uprated_price", thresholds)
    region_of = hexes.dropDuplicates(["gss"]).select(F.col("gss").alias("pcon"), "region")
    rows = hit.join(region_of, "pcon", "left")
    out = rows.groupBy("threshold", "region", "property_type").agg(
        F.count_distinct("pcon").alias("areas"),
        F.count(F.lit(1)).alias("num_sales"),
        F.avg("uprated_price").alias("_mean"),
    )
    return out.select(
        F.col("threshold").cast("bigint").alias("threshold"),
        "region",
        "property_type",
        F.col("areas").cast("bigint").alias("areas"),
        "num_sales",
        round_half_even(F.col("_mean")).alias("mean_price"),
        flat_levy(F.col("num_sales"), amount).alias("revenue"),
    )


def late_publication(date: Column, published_at: Column, days: int = LATE_AFTER_DAYS) -> Column:
    """True when a record was published more than ``days`` days after the sale date."""
    sale_start = F.try_to_timestamp(F.substring(date, 1, 10), F.lit("yyyy-MM-dd"))
    return published_at > sale_start + F.make_dt_interval(F.lit(days))


def monthly_high_value(
    sales: DataFrame, threshold: int = LEVY_THRESHOLDS[0], factor: float = UPRATE_FACTOR
) -> DataFrame:
    """High-value current sales per sale month, and how many were published late.

    Every sale year counts; a sale is high-value when its uprated price is at
    or above ``threshold``.  Shows how far publication lags behind sales, so a
    month's count can still grow long after the month ends.  One shuffle to
    resolve the current sales, one aggregation combined map-side.
    """
    cur = current_sales(sales, ["transaction_id", "price", "date", "record_status", "published_at"])
    hit = cur.where(F.col("price").cast("double") * F.lit(float(factor)) >= F.lit(float(threshold)))
    late = late_publication(F.col("date"), F.col("published_at"))
    return hit.groupBy(F.substring("date", 1, 7).alias("sale_month")).agg(
        F.count(F.lit(1)).alias("num_sales"),
        F.count_if(late).alias("late_sales"),
    )


def search_names(names: DataFrame, queries: Sequence[str], limit: int = 5, min_length: int = 2) -> DataFrame:
    """Case-insensitive substring search; the first ``limit`` names per query in binary order.

    The query list is a parameter, so each query is a filter over the name table
    and the per-query results are stacked; no join pairs queries with names.
    """
    parts = []
    for q in dict.fromkeys(queries):
        if q is None or len(q) < min_length:
            continue
        hits = names.where(F.lower(F.col("PCON24NM")).contains(q.lower()))
        parts.append(hits.select(F.lit(q).alias("query"), "PCON24CD", "PCON24NM"))
    if not parts:
        return names.sparkSession.createDataFrame([], "query string, position int, PCON24CD string, PCON24NM string")
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    ranked = rank_within(stacked, ["query"], [F.col("PCON24NM").asc(), F.col("PCON24CD").asc()], out="position")
    return ranked.where(F.col("position") <= limit).select("query", "position", "PCON24CD", "PCON24NM")


def lookup(impact: DataFrame, constituencies: DataFrame, keys: DataFrame) -> DataFrame:
    """Impact rows selected by a table of keys (``key``): a constituency code or an exact name."""
    by_code = keys.join(
        constituency_names(constituencies).select(F.col("PCON24CD").alias("key"), F.col("PCON24NM").alias("name")),
        "key",
    ).select("name")
    wanted = keys.select(F.col("key").alias("name")).unionByName(by_code).distinct()
    selected = impact.join(wanted.withColumnRenamed("name", "constituency_name"), "constituency_name", "left_semi")
    return selected.select(*impact.columns)


def approx_area_medians(sales: DataFrame, postcodes: DataFrame, constituencies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median uprated price of the year's sales per constituency (sketch-based)."""
    named = geocoded_sales(sales, postcodes, constituencies).where(F.col("constituency_name").isNotNull())
    return named.groupBy("constituency_name").agg(
        F.count(F.lit(1)).alias("num_sales"),
        F.percentile_approx("uprated_price", 0.5, accuracy).alias("median_price"),
    )


def approx_area_postcodes(sales: DataFrame, postcodes: DataFrame, constituencies: DataFrame) -> DataFrame:
    """Approximate distinct postcodes with sales per constituency (HyperLogLog++), exact sale counts."""
    named = geocoded_sales(sales, postcodes, constituencies).where(F.col("constituency_name").isNotNull())
    return named.groupBy("constituency_name").agg(
        F.approx_count_distinct("postcode_key", 0.01).alias("postcodes"),
        F.count(F.lit(1)).alias("sales"),
    )


def names_last_wins(constituencies: DataFrame, order_col: str = "_input_order") -> DataFrame:
    """One row per code; when a code repeats, the row that comes last in the input wins."""
    return last_by_key(constituencies, "PCON24CD", F.col(order_col)).select("PCON24CD", "PCON24NM")


def hex_layout(hexes: DataFrame, order_col: str = "_input_order") -> DataFrame:
    """One row per hex cell code, last row in the input winning."""
    cells = last_by_key(hexes, "gss", F.col(order_col))
    return cells.select("gss", F.col("n").alias("name"), "q", "r", "region", "colour")


# ---------------------------------------------------------------- table jobs


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def _impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact_by_area(*_t(spark, data_dir, "property_sales", "postcodes", "constituencies", "household_census"))


def threshold_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area statistics of high-value sales at each levy threshold."""
    return _impact(spark, data_dir)


def household_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of households hit per area with the flat loss."""
    return household_losses(_impact(spark, data_dir))


def keyed_impact_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-threshold JSON documents keyed by constituency name."""
    return keyed_documents(_impact(spark, data_dir))


def rank_constituencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas ranked by high-value sales per threshold."""
    return ranked_areas(_impact(spark, data_dir))


def sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentration of high-value sales across areas."""
    return concentration(_impact(spark, data_dir))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and revenue over the threshold grid."""
    return sensitivity(read_table(spark, data_dir, "property_sales"))


def threshold_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, share, areas and revenue per threshold."""
    return overview(*_t(spark, data_dir, "property_sales", "postcodes", "constituencies"))


def high_value_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level high-value sales with their constituency."""
    sales, postcodes, names = _t(spark, data_dir, "property_sales", "postcodes", "constituencies")
    rows = geocoded_sales(sales, postcodes, names, min_price=min(LEVY_THRESHOLDS))
    return rows.select("transaction_id", "price", "uprated_price", "postcode_key", "pcon", "constituency_name")


def geocode_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current sale of the year with its constituency."""
    rows = geocoded_sales(*_t(spark, data_dir, "property_sales", "postcodes", "constituencies"))
    return rows.select("transaction_id", "postcode_key", "pcon", "constituency_name")


def postcode_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of postcode geocoding."""
    return match_report(*_t(spark, data_dir, "property_sales", "postcodes", "constituencies"))


def current_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current sales table from all published records."""
    sales = read_table(spark, data_dir, "property_sales")
    return current_sales(sales, sales.columns)


def census_household_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total households per constituency code and name."""
    census = read_table(spark, data_dir, "household_census")
    out = census_households(census, ["constituency_code", "constituency_name"])
    return out.withColumn("total_households", F.col("total_households").cast("bigint"))


def load_postcode_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postcode-to-constituency pairs."""
    return postcode_lookup(read_table(spark, data_dir, "postcodes"))


def load_constituency_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constituency code-to-name lookup, last row winning."""
    return names_last_wins(read_table_in_order(spark, data_dir, "constituencies"))


def load_hex_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hex cells of the constituency map."""
    return hex_layout(read_table_in_order(spark, data_dir, "uk_hexes"))


def regional_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levy impact per map region."""
    return regions(*_t(spark, data_dir, "property_sales", "postcodes", "household_census", "uk_hexes"))


def threshold_impact_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the levy reaches freehold and leasehold homes of each property type."""
    return impact_by_tenure(read_table(spark, data_dir, "property_sales"))


def threshold_impact_by_region_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levy impact per map region and property type."""
    return impact_by_region_and_type(*_t(spark, data_dir, "property_sales", "postcodes", "uk_hexes"))


def monthly_high_value_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value current sales and late publications per sale month."""
    return monthly_high_value(read_table(spark, data_dir, "property_sales"))


# Search strings of the name search report.
DEFAULT_SEARCHES = ("an", "North", "x")


def search_constituencies(spark: SparkSession, data_dir: str, queries: Sequence[str] = DEFAULT_SEARCHES) -> DataFrame:
    """First five names containing each search string."""
    return search_names(read_table(spark, data_dir, "constituencies"), queries)


def lookup_areas(spark: SparkSession, data_dir: str, keys: Sequence[str] | None = None) -> DataFrame:
    """Impact records for a list of codes or names.

    Without a list, the keys are the code and the name of every cell of the hex
    map, the detail views the map page opens.
    """
    impact = _impact(spark, data_dir)
    names = read_table(spark, data_dir, "constituencies")
    if keys is None:
        hexes = read_table(spark, data_dir, "uk_hexes")
        key_df = hexes.select(F.col("gss").alias("key")).unionByName(hexes.select(F.col("n").alias("key")))
    else:
        key_df = spark.createDataFrame([(k,) for k in keys], "key string")
    return lookup(impact, names, key_df)


def approx_median_price_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median uprated price per constituency."""
    return approx_area_medians(*_t(spark, data_dir, "property_sales", "postcodes", "constituencies"))


def approx_distinct_postcodes_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct postcodes with sales per constituency."""
    return approx_area_postcodes(*_t(spark, data_dir, "property_sales", "postcodes", "constituencies"))
