"""Data checks on survey extracts before use.

Every check is a count; all checks on one table come from one aggregation
(after one grouping pass for the repeated-row checks), and failing rows can be
written to a quarantine location for inspection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.sources.schemas import TABLES
from areastats.sources.tables import table_path

HOUSEHOLD_CHECKS = [
    "households_repeated_identical",
    "households_conflicting_id",
    "households_null_geoid",
    "households_nonpositive_weight",
    "households_bad_income",
    "households_bad_snap",
    "households_without_persons",
]
PERSON_CHECKS = ["persons_repeated_identical", "persons_orphan", "persons_null_age"]


def _stacked(row: DataFrame, names: list[str]) -> DataFrame:
    pairs = [F.struct(F.lit(n).alias("check_name"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("rows")) for n in names]
    return row.select(F.inline(F.array(*pairs)))


def household_checks(households: DataFrame, persons: DataFrame) -> DataFrame:
    """Counts of the household checks; raw values, so NaN is seen as NaN."""
    distinct_rows = households.groupBy(*households.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = distinct_rows.groupBy("household_id").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    repeats = per_id.agg(
        (F.sum("_rows") - F.sum("_versions")).alias("households_repeated_identical"),
        F.count_if(F.col("_versions") > 1).alias("households_conflicting_id"),
    )
    w, inc, snap = F.col("household_weight"), F.col("household_market_income"), F.col("snap")
    values = households.agg(
        F.count_if(F.col("congressional_district_geoid").isNull()).alias("households_null_geoid"),
        F.count_if(w.isNull() | F.isnan(w) | (w <= 0)).alias("households_nonpositive_weight"),
        F.count_if(inc.isNull() | F.isnan(inc)).alias("households_bad_income"),
        F.count_if(snap.isNull() | F.isnan(snap)).alias("households_bad_snap"),
    )
    ids = households.select("household_id").distinct()
    members = persons.select(F.col("person_household_id").alias("household_id")).distinct()
    empty = ids.join(members, "household_id", "left_anti").agg(F.count(F.lit(1)).alias("households_without_persons"))
    return (
        _stacked(repeats, ["households_repeated_identical", "households_conflicting_id"])
        .unionByName(_stacked(values, HOUSEHOLD_CHECKS[2:6]))
        .unionByName(_stacked(empty, ["households_without_persons"]))
    )


def person_checks(households: DataFrame, persons: DataFrame) -> DataFrame:
    """Counts of the person checks."""
    copies = persons.groupBy(*persons.columns).agg(F.count(F.lit(1)).alias("_copies"))
    repeats = copies.agg((F.sum("_copies") - F.count(F.lit(1))).alias("persons_repeated_identical"))
    ids = households.select(F.col("household_id").alias("person_household_id")).distinct()
    orphans = persons.join(ids, "person_household_id", "left_anti").agg(F.count(F.lit(1)).alias("persons_orphan"))
    ages = persons.agg(F.count_if(F.col("age").isNull() | F.isnan(F.col("age"))).alias("persons_null_age"))
    return (
        _stacked(repeats, ["persons_repeated_identical"])
        .unionByName(_stacked(orphans, ["persons_orphan"]))
        .unionByName(_stacked(ages, ["persons_null_age"]))
    )


def microdata_checks(households: DataFrame, persons: DataFrame) -> DataFrame:
    """All ten checks, one row each, 0 when nothing fails."""
    return household_checks(households, persons).unionByName(person_checks(households, persons))


def failing_households(households: DataFrame, persons: DataFrame) -> DataFrame:
    """Household rows that fail a check, with the first that they fail as ``reason``.

    Of identical rows, one is no repetition and fails only for other reasons; rows that share an id
    but differ all fail.
    """
    w, inc, snap = F.col("household_weight"), F.col("household_market_income"), F.col("snap")
    same_id = Window.partitionBy("household_id")
    row = F.xxhash64(*households.columns)
    marked = households.withColumns(
        {
            "_differs": F.min(row).over(same_id) != F.max(row).over(same_id),
            "_again": F.row_number().over(same_id.orderBy(row)) > 1,
        }
    )
    peopled = persons.select(F.col("person_household_id").alias("household_id"), F.lit(True).alias("_peopled")).distinct()
    reason = (
        F.when(F.col("_differs"), "conflicting_id")
        .when(F.col("_again"), "repeated_identical")
        .when(F.col("congressional_district_geoid").isNull(), "null_geoid")
        .when(w.isNull() | F.isnan(w) | (w <= 0), "nonpositive_weight")
        .when(inc.isNull() | F.isnan(inc), "bad_income")
        .when(snap.isNull() | F.isnan(snap), "bad_snap")
        .when(F.col("_peopled").isNull(), "without_persons")
    )
    found = marked.join(peopled, "household_id", "left").withColumn("reason", reason)
    return found.where(F.col("reason").isNotNull()).select(*households.columns, "reason")


def orphan_persons(households: DataFrame, persons: DataFrame) -> DataFrame:
    """Person rows whose household is absent."""
    ids = households.select(F.col("household_id").alias("person_household_id")).distinct()
    return persons.join(ids, "person_household_id", "left_anti").select(*persons.columns)


def write_quarantine(households: DataFrame, persons: DataFrame, path: str) -> None:
    """Write failing household rows and orphan person rows under ``path`` as Parquet."""
    base = path.rstrip("/")
    failing_households(households, persons).write.mode("overwrite").parquet(f"{base}/households")
    orphan_persons(households, persons).write.mode("overwrite").parquet(f"{base}/persons")


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table with its schema and its values as stored (NaN kept, so checks can see it)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def validate_microdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten microdata checks over the household and person tables as stored."""
    return microdata_checks(read_as_stored(spark, data_dir, "households"), read_as_stored(spark, data_dir, "persons"))

