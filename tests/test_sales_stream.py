"""Upkeep of current sales from change records that arrive in several batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from areastats.sources.schemas import PROPERTY_SALES
from areastats.streaming import sales as stream


def _land(spark, folder, *records):
    """Write made-up records: transaction, price, status and day of publication."""
    rows = []
    for key, price, status, day in records:
        known = {"transaction_id": key, "price": price, "record_status": status, "published_at": datetime(2024, 1, day), "date": "2024-01-01 00:00", "postcode": "AB1 2CD"}
        rows.append(tuple(known.get(name) for name in PROPERTY_SALES.names))
    spark.createDataFrame(rows, PROPERTY_SALES).coalesce(1).write.mode("append").parquet(folder)


def _prices(spark, root):
    return sorted((r["transaction_id"], r["price"]) for r in stream.current_table(spark, root).collect())


def test_each_change_takes_back_the_record_it_replaces(spark, scratch_dir):
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    arrivals = [
        [("a", 1, "A", 1), ("b", 1, "A", 1), ("c", 3, "C", 3)],
        [("a", 2, "C", 2), ("b", 1, "D", 2), ("c", 1, "A", 1)],  # c: older than what is stored
        [("a", 2, "C", 2), ("b", 5, "A", 5)],  # a: delivered twice; b: added again after its delete
        [("a", 4, "C", 4), ("a", 4, "D", 4), ("c", 3, "A", 3)],  # at one time a delete beats a change, a change an add
    ]
    wanted = [[("a", 1), ("b", 1), ("c", 3)], [("a", 2), ("c", 3)], [("a", 2), ("b", 5), ("c", 3)], [("b", 5), ("c", 3)]]
    for records, prices in zip(arrivals, wanted, strict=True):
        _land(spark, landing, *records)
        stream.update_current_sales(stream.change_records(spark, landing), root)
        assert _prices(spark, root) == prices
    changes = spark.read.parquet(f"{root}/changes").groupBy("transaction_id", "price").agg(F.sum("change").alias("n"))
    assert sorted(map(tuple, changes.collect())) == [("a", 1, 0), ("a", 2, 0), ("b", 1, 0), ("b", 5, 1), ("c", 3, 1)]


def test_state_needs_no_python_worker(spark, scratch_dir, monkeypatch):
    """Spark itself keeps the records: a call to Python for each transaction takes too long for millions of them."""
    _land(spark, f"{scratch_dir}/landing", ("a", 1, "A", 1), ("a", 2, "C", 2), ("b", 1, "A", 1))
    monkeypatch.setattr(spark.sparkContext, "pythonExec", f"{scratch_dir}/no-python")
    stream.update_current_sales(stream.change_records(spark, f"{scratch_dir}/landing"), f"{scratch_dir}/state")
    assert _prices(spark, f"{scratch_dir}/state") == [("a", 2), ("b", 1)]


def _counted(spark, scratch_dir, monkeypatch, changes_of, groups):
    """The counter after each of two arrivals; the second lowers one price and adds a sale."""
    landing, root, found = f"{scratch_dir}/landing", f"{scratch_dir}/state", []
    for records in ([("a", 3_000_000, "A", 1), ("b", 3_000_000, "A", 1)], [("a", 100, "C", 2), ("b", 1_600_000, "C", 2), ("c", 1_600_000, "A", 2)]):
        _land(spark, landing, *records)
        with monkeypatch.context() as m:
            m.setattr(spark.sparkContext, "pythonExec", f"{scratch_dir}/no-python")
            stream.update_current_sales(stream.change_records(spark, landing), root)
            stream.update_counter(changes_of(stream.sale_changes(spark, root)), groups, f"{root}/counter")
            found.append(sorted(map(tuple, stream.counter_table(spark, groups, f"{root}/counter").collect())))
    return found


def test_month_counter_needs_no_python_worker(spark, scratch_dir, monkeypatch):
    found = _counted(spark, scratch_dir, monkeypatch, stream.monthly_changes, stream.MONTH_GROUPS)
    assert found == [[("2024-01", 2, 0)], [("2024-01", 2, 0)]]


def test_levy_counter_needs_no_python_worker(spark, scratch_dir, monkeypatch):
    postcodes = spark.sql("select 'AB1 2CD' pcds, 'E1' pcon")
    names = spark.sql("select 'E1' PCON24CD, 'Northtown' PCON24NM")
    found = _counted(spark, scratch_dir, monkeypatch, lambda c: stream.levy_changes(c, postcodes, names), stream.LEVY_GROUPS)
    assert found == [[(1_500_000, "Northtown", 2), (2_000_000, "Northtown", 2)], [(1_500_000, "Northtown", 2)]]


def _counted_from_high_values(spark, scratch_dir, changes_of, groups):
    """A counter after each of three arrivals, from a state of high-value sales alone, and all prices that it read."""
    landing, root, found = f"{scratch_dir}/landing", f"{scratch_dir}/state", []
    arrivals = [
        [("a", 3_000_000, "A", 1), ("b", 100, "A", 3), ("c", 1_600_000, "A", 1)],
        [("a", 100, "C", 2), ("b", 2_500_000, "C", 2)],  # a: now cheap; b: dear, but older than its cheap record
        [("a", 4_000_000, "C", 1), ("b", 1_700_000, "C", 4), ("c", 1_600_000, "D", 2)],  # a: older than its cheap record
    ]
    for records in arrivals:
        _land(spark, landing, *records)
        stream.update_current_sales(stream.change_records(spark, landing, columns=stream.COUNTED), root, stream.high_value())
        stream.update_counter(changes_of(stream.sale_changes(spark, root)), groups, f"{root}/counter")
        found.append(sorted(map(tuple, stream.counter_table(spark, groups, f"{root}/counter").collect())))
    return found, {r["price"] for r in spark.read.parquet(f"{root}/changes").collect()}


def test_month_counter_reads_high_value_sales_only(spark, scratch_dir):
    found, prices = _counted_from_high_values(spark, scratch_dir, stream.monthly_changes, stream.MONTH_GROUPS)
    assert found == [[("2024-01", 2, 0)], [("2024-01", 1, 0)], [("2024-01", 1, 0)]]
    assert prices == {3_000_000, 1_600_000, 1_700_000}


def test_levy_counter_reads_high_value_sales_only(spark, scratch_dir):
    lookups = spark.sql("select 'AB1 2CD' pcds, 'E1' pcon"), spark.sql("select 'E1' PCON24CD, 'Northtown' PCON24NM")
    found, prices = _counted_from_high_values(spark, scratch_dir, lambda c: stream.levy_changes(c, *lookups), stream.LEVY_GROUPS)
    low, high = (1_500_000, "Northtown"), (2_000_000, "Northtown")
    assert found == [[(*low, 2), (*high, 1)], [(*low, 1)], [(*low, 1)]]
    assert prices == {3_000_000, 1_600_000, 1_700_000}
