"""Writing an intermediate result once, so that several passes can read it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Whether Spark removes a query's shuffle files as soon as the query has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_folder(spark: SparkSession) -> str:
    """Folder for intermediate tables that every executor and the driver share.

    It is the session's checkpoint folder.  A session without one uses a folder
    beside its warehouse tables, which a cluster shares as well.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return shared or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate"


def materialized(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as a table in a new subfolder of ``folder`` and read it back.

    Later passes read the written rows instead of recomputing the plan behind
    them, and see exactly the same rows.  The lineage is cut, so a lost executor
    costs a re-read.  Nothing reads the shuffle files of the write again, so they go
    when it ends.  ``folder`` defaults to the session's :func:`work_folder`.
    The tables stay until the owner of that folder clears it, since frames that
    were returned to a caller may still read them.
    """
    spark = df.sparkSession
    path = f"{(folder or work_folder(spark)).rstrip('/')}/table-{uuid.uuid4().hex}"
    cleanup = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, cleanup)
    return spark.read.schema(df.schema).parquet(path)
