"""Streaming upkeep of current sales and of levy counters.

Monthly publications of add, change and delete records land as files.  One query keeps
the records of every transaction in Spark's state, by a streaming aggregation, and writes
what each arrival changes: the record that no longer counts (``change`` -1) and the one
that does now (+1).  The current sales are the records that count after all changes.

Counters are queries of their own over the written changes.  They add up ``change`` per
group, also in Spark's state, and write the groups that an arrival touched.

Work per batch depends on what arrives, not on what is stored.  The newest record wins
whatever the order of arrival, and no watermark drops late ones: a record published months
late still updates the month of its sale.  Checkpoints hold state and progress, so a stopped
query goes on where it was.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areastats.operators.changes import status_rank
from areastats.operators.impact import explode_thresholds, postcode_lookup, uprate, with_postcode_key
from areastats.operators.reuse import materialized
from areastats.plans import levy
from areastats.sources.schemas import PROPERTY_SALES

KEY = "transaction_id"
TIME = "published_at"
#: Columns that the counters need of a record.
COUNTED = (KEY, "price", "date", "postcode", "record_status", TIME)
#: Groups of the two counters.
LEVY_GROUPS = ("threshold", "constituency_name")
MONTH_GROUPS = ("sale_month",)

CHANGES = T.StructType([*PROPERTY_SALES.fields, T.StructField("change", T.IntegerType())])
STORE = "spark.sql.streaming.stateStore"
#: State on disk, of which a batch saves only what it changed, without looking up whether a written key is new.
STORE_SETTINGS = {
    f"{STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _keyed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside use the state store for many keys; the session's own settings return after."""
    own = {name: spark.conf.get(name, None) for name in STORE_SETTINGS}
    for name, value in STORE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in own.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def change_records(spark: SparkSession, landing: str, files_per_batch: int = 8, columns: Sequence[str] = PROPERTY_SALES.names) -> DataFrame:
    """Landed change records (Parquet) as a stream, a few files per batch."""
    schema = T.StructType([PROPERTY_SALES[c] for c in columns])
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def update_current_sales(records: DataFrame, root: str, wanted: Column | None = None) -> None:
    """Apply all records that have arrived to the current sales under ``root``, then stop.

    Every batch writes its changes to a folder of its own; a batch that runs again after a failure replaces it.
    So counters should read the changes only after this has ended without an error.

    Only columns that ``records`` have are kept; others are NULL in the current sales.  A newest record
    for which ``wanted`` is not true takes its sale out, like a delete, and the state holds no more of it than
    its time and rank.  So a state that serves one counter alone can be small.
    """
    batch_time = F.current_timestamp()  # one value per batch, also when the batch runs again
    details = [c for c in PROPERTY_SALES.names if c in records.columns and c not in (KEY, TIME)]
    stays = ~F.col("record_status").eqNullSafe("D") & (F.lit(True) if wanted is None else wanted)
    record = F.struct(
        F.coalesce(TIME, F.timestamp_micros(F.lit(0))).alias(TIME),
        status_rank(F.col("record_status")).alias("rank"),
        F.when(stays, F.struct(*details)).alias("sale"),
    )
    arrivals = records.select(KEY, F.struct(batch_time.alias("arrived"), record.alias("record")).alias("arrival"))
    histories = arrivals.groupBy(KEY).agg(F.collect_set("arrival").alias("history")).withColumn("batch_time", batch_time)
    earlier = F.filter("history", lambda r: r["arrived"] != F.col("batch_time"))
    newest = histories.select(KEY, F.array_max("history.record").alias("now"), F.array_max(earlier["record"]).alias("before"))
    moved = newest.where(~F.col("now").eqNullSafe(F.col("before")))
    both = F.array(*[F.struct(F.col(r).alias("record"), F.lit(n).alias("change")) for r, n in (("before", -1), ("now", 1))])
    changes = moved.select(KEY, F.inline(both)).where("record.sale is not null").select(KEY, f"record.{TIME}", "record.sale.*", "change")

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/changes/batch={batch}")

    with _keyed_state(records.sparkSession):
        query = (
            changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{root}/_checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(write)
            .start()
        )
    query.awaitTermination()


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The current sales: one row per transaction whose newest record is not a delete."""
    changes = spark.read.schema(T.StructType([*CHANGES.fields, T.StructField("batch", T.LongType())])).parquet(f"{root}/changes")
    # A record counts until a later batch replaces it or deletes its transaction.
    gone = changes.where("change < 0").groupBy(F.col(KEY).alias("_key")).agg(F.max("batch").alias("_until"))
    current = changes.where("change > 0 and record_status != 'D'")
    return current.join(gone, F.col(KEY).eqNullSafe(F.col("_key")) & (F.col("_until") > F.col("batch")), "left_anti").select(*PROPERTY_SALES.names)


def sale_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes to the current sales under ``root`` as a stream."""
    return spark.readStream.schema(CHANGES).parquet(f"{root}/changes")


def high_value(threshold: int = levy.LEVY_THRESHOLDS[0]) -> Column:
    """Whether a record's uprated price reaches ``threshold``."""
    return F.col("price").cast("double") * F.lit(levy.UPRATE_FACTOR) >= threshold


def levy_changes(changes: DataFrame, postcodes: DataFrame, constituencies: DataFrame) -> DataFrame:
    """Changes of ``num_sales`` per levy ``threshold`` and ``constituency_name``, sales of the levy's year."""
    names = levy.constituency_names(constituencies).select(F.col("PCON24CD").alias("pcon"), F.col("PCON24NM").alias("constituency_name"))
    # Joined once, so a batch meets a single small lookup.
    areas = materialized(postcode_lookup(postcodes).join(names, "pcon").select(F.col("pcds").alias("postcode_key"), "constituency_name"))
    sales = uprate(changes.where(F.col("date").startswith(levy.SALE_YEAR)), "price", levy.UPRATE_FACTOR, "uprated_price")
    hit = explode_thresholds(with_postcode_key(sales), "uprated_price", levy.LEVY_THRESHOLDS).join(areas, "postcode_key")
    return hit.select("threshold", "constituency_name", F.col("change").alias("num_sales"))


def monthly_changes(changes: DataFrame, threshold: int = levy.LEVY_THRESHOLDS[0]) -> DataFrame:
    """Changes of ``num_sales`` and ``late_sales`` per ``sale_month``, high-value sales of all years."""
    sales = changes.where(high_value(threshold))
    late = F.when(levy.late_publication(F.col("date"), F.col("published_at")), F.col("change")).otherwise(0)
    return sales.select(F.substring("date", 1, 7).alias("sale_month"), F.col("change").alias("num_sales"), late.alias("late_sales"))


def update_counter(changes: DataFrame, groups: Sequence[str], folder: str) -> None:
    """Add all changes that have arrived to a counter, then stop.

    All columns but ``groups`` are added up.  Every batch writes the groups it touched, with their new
    values, to a folder of its own; a batch that runs again after a failure replaces it.
    """

    def write(updated: DataFrame, batch: int) -> None:
        updated.write.mode("overwrite").parquet(f"{folder}/updates/batch={batch}")

    totals = changes.groupBy(*groups).agg(*[F.sum(c).cast("bigint").alias(c) for c in changes.columns if c not in groups])
    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(write)
        .start()
    )
    query.awaitTermination()


def counter_table(spark: SparkSession, groups: Sequence[str], folder: str) -> DataFrame:
    """The newest values of a counter, for groups that still have a sale."""
    updates = spark.read.parquet(f"{folder}/updates")
    counts = [c for c in updates.columns if c not in (*groups, "batch")]
    newest = updates.groupBy(*groups).agg(F.max_by(F.struct(*counts), "batch").alias("_newest"))
    return newest.select(*groups, "_newest.*").where("num_sales > 0")
