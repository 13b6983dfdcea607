"""How far the levy reaches: revisions by release, and homes instead of sales."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.operators.changes import record_order
from areastats.operators.columns import flat_levy
from areastats.plans import levy
from areastats.sources.tables import read_table

TABLES = ("property_sales", "postcodes", "constituencies", "household_census")


def release_month(published_at: str | Column) -> Column:
    """Month of publication as stored, whatever the session's time zone."""
    return F.date_format(F.to_utc_timestamp(published_at, F.current_timezone()), "yyyy-MM")


def revisions_by_release(sales: DataFrame, thresholds: Sequence[int] = levy.LEVY_THRESHOLDS, amount: int = levy.LEVY_AMOUNT) -> DataFrame:
    """High-value sales that each monthly release adds to or takes from the levy, and the total after it.

    Each transaction gets a timeline: its newest record as of every release that names it.
    Where the timeline starts or stops counting for a threshold, the release gains or loses a
    sale.  One pass over the records and one shuffle by transaction, however many releases there are.
    """
    columns = ["transaction_id", "price", "date", "record_status", "published_at"]
    timeline = (
        sales.select(*columns, release_month("published_at").alias("release"))
        .repartition("transaction_id")
        .groupBy("transaction_id", "release")
        .agg(F.max_by(F.struct("price", "date", "record_status"), record_order()).alias("record"))
    )
    uprated = F.col("record.price").cast("double") * levy.UPRATE_FACTOR
    current = (F.col("record.record_status") != "D") & F.col("record.date").startswith(levy.SALE_YEAR)
    before = Window.partitionBy("transaction_id").orderBy("release")
    counted = timeline.select("transaction_id", "release", *[F.coalesce(current & (uprated >= t), F.lit(False)).alias(f"in_{t}") for t in thresholds])
    counted = counted.withColumns({f"was_{t}": F.lag(f"in_{t}", 1, False).over(before) for t in thresholds})
    changes = [
        F.struct(
            F.lit(int(t)).cast("bigint").alias("threshold"),
            F.count_if(F.col(f"in_{t}") & ~F.col(f"was_{t}")).alias("added"),
            F.count_if(~F.col(f"in_{t}") & F.col(f"was_{t}")).alias("removed"),
        )
        for t in thresholds
    ]
    releases = counted.groupBy("release").agg(F.array(*changes).alias("changes")).select("release", F.inline("changes"))
    so_far = Window.partitionBy("threshold").orderBy("release")  # a row per release
    total = F.sum(F.col("added") - F.col("removed")).over(so_far)
    return releases.withColumn("sales_above", total).withColumn("revenue", flat_levy(F.col("sales_above"), amount))


def housing_stock_estimate(
    sales: DataFrame,
    postcodes: DataFrame,
    constituencies: DataFrame,
    census: DataFrame,
    thresholds: Sequence[int] = levy.LEVY_THRESHOLDS,
    amount: int = levy.LEVY_AMOUNT,
) -> DataFrame:
    """Homes that the levy would reach, if all homes of an area are priced like those sold.

    A row per threshold and constituency with a sale.  The share of its sales at or above the threshold,
    applied to all its households, gives ``homes_affected`` and ``annual_revenue``, both NULL where the census lacks it.
    """
    named = levy.geocoded_sales(sales, postcodes, constituencies).where(F.col("constituency_name").isNotNull())
    above = [F.count_if(F.col("uprated_price") >= t).alias(str(t)) for t in thresholds]
    areas = named.groupBy("constituency_name").agg(F.count(F.lit(1)).alias("sales"), *above)
    each = F.inline(F.array(*[F.struct(F.lit(int(t)).cast("bigint").alias("threshold"), F.col(f"`{t}`").alias("sales_above")) for t in thresholds]))
    households = levy.census_households(census, ["constituency_name"])
    homes = F.col("total_households") * F.col("sales_above") / F.col("sales")
    return (
        areas.select("constituency_name", "sales", each)
        .join(households, "constituency_name", "left")
        .select(
            "threshold",
            "constituency_name",
            "sales",
            "sales_above",
            F.col("total_households").cast("bigint").alias("total_households"),
            homes.alias("homes_affected"),
            (homes * amount).alias("annual_revenue"),
        )
    )


def stock_totals(estimate: DataFrame) -> DataFrame:
    """Homes affected and revenue per threshold over all areas."""
    return estimate.groupBy("threshold").agg(F.sum("homes_affected").alias("homes_affected"), F.sum("annual_revenue").alias("annual_revenue"))


def area_reference(constituencies: DataFrame, postcodes: DataFrame, hexes: DataFrame, census: DataFrame) -> DataFrame:
    """One row per constituency code that any of four sources knows, and whether they agree on its name.

    Each source is reduced to a row per code, then all are joined so that none of their codes is lost.
    ``names_agree`` compares the names of hexes and census with ``name`` letter by letter: true if neither
    has the code, NULL if ``name`` is.  Numbers of postcodes are 0 without one, other columns NULL where their source lacks the code.
    """
    names = levy.constituency_names(constituencies).select(F.col("PCON24CD").alias("code"), F.col("PCON24NM").alias("name"))
    live = F.when(F.col("doterm").isNull(), F.col("pcds"))
    coded = postcodes.groupBy(F.col("pcon").alias("code")).agg(
        F.count_distinct("pcds").alias("postcodes"), F.count_distinct(live).alias("live_postcodes")
    )
    cells = hexes.dropDuplicates(["gss"]).select(F.col("gss").alias("code"), "region", "q", "r", F.col("n").alias("_cell_name"))
    counted = ~F.coalesce(F.col("category").isin(list(levy.CENSUS_EXCLUDED)), F.lit(False))
    homes = census.groupBy(F.col("constituency_code").alias("code")).agg(
        F.sum(F.when(counted, F.col("observation"))).cast("bigint").alias("total_households"),
        F.min("constituency_name").alias("_low"),
        F.max("constituency_name").alias("_high"),
    )
    sources = [s.where(F.col("code").isNotNull()) for s in (names, coded, cells, homes)]
    every = reduce(lambda a, b: a.join(b, "code", "full"), sources)
    agree = [F.coalesce(F.col("name") == F.col(c), F.lit(True)) for c in ("_cell_name", "_low", "_high")]
    return every.select(
        "code",
        "name",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("postcodes", "live_postcodes")],
        "total_households",
        "region",
        "q",
        "r",
        F.when(F.col("name").isNotNull(), agree[0] & agree[1] & agree[2]).alias("names_agree"),
    )


# ---------------------------------------------------------------- table jobs


def levy_revisions_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value sales added and removed by every monthly release."""
    return revisions_by_release(read_table(spark, data_dir, "property_sales"))


def levy_housing_stock_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes, not just sales, that the levy would reach per constituency."""
    return housing_stock_estimate(*[read_table(spark, data_dir, t) for t in TABLES])


def constituency_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """All constituencies that any source knows, with what each says about them."""
    return area_reference(*[read_table(spark, data_dir, t) for t in ("constituencies", "postcodes", "uk_hexes", "household_census")])
