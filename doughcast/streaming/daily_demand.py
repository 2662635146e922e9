"""Daily demand maintained incrementally from landed POS lines.

Two ways to keep the daily demand table current:

* :func:`start_daily_demand_stream` is a Structured Streaming query over a
  landing folder of POS line files. Lines are cleaned as in batch and stored
  by micro-batch and sale month. The months that a micro-batch touches are then
  summed again from all their stored lines, without repeated ``line_id``
  copies, and merged into a Parquet table partitioned by month. So memory
  doesn't grow with the lines ever seen. A late line simply updates its day
  again; nothing is dropped for lateness. Progress lives in the checkpoint
  folder, and a repeated micro-batch replaces its own lines, so a stopped
  query restarts where it left off without double counting.

* :func:`upsert_daily_demand` merges a batch of new lines into an existing
  table: the touched keys are recomputed from all their clean lines and
  replace the old rows, so merging the same batch twice changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doughcast.operators.sales import KEY, clean_lines, daily_demand

POS_LINES_SCHEMA = (
    "line_id bigint, store string, source_file string, sale_date string, product_name string, "
    "product_code string, qty string, exported_at timestamp_ntz"
)

STORED_LINES_SCHEMA = "line_id long, store string, date date, product string, qty double, batch long, month string"

# Tasks, and files, that a rewritten month is spread over.
FILES_PER_MONTH = 8


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.date_format("date", "yyyy-MM"))


def take_lines(spark: SparkSession, lines: DataFrame, table_dir: str, batch_id: int) -> None:
    """Store a micro-batch of clean lines and bring the daily totals of its months up to date.

    Copies of a line are equal, so they share a month: the lines of other months need not be read.
    """
    stored = os.path.join(table_dir, "_lines")
    own = _with_month(lines.select("line_id", *KEY, "qty"))
    own.write.mode("overwrite").partitionBy("month").parquet(os.path.join(stored, f"batch={batch_id}"))
    known = spark.read.schema(STORED_LINES_SCHEMA).parquet(stored)
    months = [r["month"] for r in known.where(F.col("batch") == batch_id).select("month").distinct().collect()]
    if months:
        merge_batch(spark, daily_demand(known.where(F.col("month").isin(months))), table_dir, batch_id)


def merge_batch(spark: SparkSession, updates: DataFrame, table_dir: str, batch_id: int) -> None:
    """Replace the rows of the updated keys in the month-partitioned table.

    Only the months that the batch touches are read and rewritten (dynamic
    partition overwrite). The merged months are first written to a staging
    folder named after the batch, so the table is never read and overwritten
    by the same job. A batch that was stopped while it moved months into the table is
    finished from its complete staging folder: the table may lack months then.
    """
    staged_path = os.path.join(table_dir, "_staging", f"batch={batch_id}")
    if not _exists(spark, staged_path, "_SUCCESS") and not _stage(spark, updates, table_dir, staged_path):
        return
    part = F.pmod(F.xxhash64(*KEY), F.lit(FILES_PER_MONTH))
    (
        spark.read.parquet(staged_path)
        .repartition("month", part)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(table_dir)
    )
    fs, staged = _fs(spark, staged_path)
    fs.delete(staged, True)


def _stage(spark: SparkSession, updates: DataFrame, table_dir: str, staged_path: str) -> bool:
    """Write the merged months of a batch to its staging folder; False when it changes nothing."""
    changed = _with_month(updates.select(*KEY, "qty", "lines"))
    # Written first, as the updates are read twice and a cached table would keep all its small partitions.
    fs, own = _fs(spark, f"{staged_path}-updates")
    changed.write.mode("overwrite").parquet(own.toString())
    try:
        return _merge_months(spark, spark.read.schema(changed.schema).parquet(own.toString()), table_dir, staged_path)
    finally:
        fs.delete(own, True)


def _merge_months(spark: SparkSession, upd: DataFrame, table_dir: str, staged_path: str) -> bool:
    months = [r["month"] for r in upd.select("month").distinct().collect()]
    if not months:
        return False
    if _exists(spark, table_dir, "month="):
        current = spark.read.parquet(table_dir).withColumn("month", F.col("month").cast("string")).where(
            F.col("month").isin(months)
        )
        kept = current.join(upd.select(*KEY), KEY, "left_anti")
        merged = kept.unionByName(upd)
    else:
        merged = upd
    merged.write.mode("overwrite").parquet(staged_path)
    return True


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, folder: str, prefix: str) -> bool:
    """True when the folder holds something whose name starts with ``prefix``."""
    fs, p = _fs(spark, folder)
    return fs.exists(p) and any(s.getPath().getName().startswith(prefix) for s in fs.listStatus(p))


def start_daily_demand_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming job from a landing folder of POS line Parquet files.

    Files are taken in landing (modification-time) order, at most
    ``max_files_per_trigger`` per micro-batch. With ``available_now`` the
    query processes everything landed so far and stops.

    All lines stay stored beside the table, so a copy is dropped however late
    it lands, and no line is dropped for being late.
    """
    lines = (
        spark.readStream.schema(POS_LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )
    writer = (
        clean_lines(lines)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: take_lines(spark, df, table_dir, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_demand_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained table as (store, date, product, qty, lines)."""
    return spark.read.parquet(table_dir).select(*KEY, "qty", "lines")


def upsert_daily_demand(existing: DataFrame, history_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Merge new POS lines into a daily demand table by key.

    ``history_lines`` are all raw lines known after the batch landed (old and
    new), ``new_lines`` the batch itself. Every key with a new clean line is
    recomputed from all its clean lines, so copies that landed earlier are not
    counted twice; other rows are kept. ``changed`` marks the recomputed keys.
    """
    touched = clean_lines(new_lines).select(*KEY).distinct()
    recomputed = daily_demand(clean_lines(history_lines).join(touched, KEY, "left_semi"))
    kept = existing.select(*KEY, "qty", "lines").join(touched, KEY, "left_anti")
    return kept.withColumn("changed", F.lit(False)).unionByName(recomputed.withColumn("changed", F.lit(True)))
