"""Incremental daily demand jobs: the streaming maintainer and the batch upsert."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doughcast.operators.sales import clean_lines, daily_demand
from doughcast.session import data_key, job_dir, store_table
from doughcast.sources.tables import Tables
from doughcast.streaming.daily_demand import (
    read_daily_demand_table,
    start_daily_demand_stream,
    upsert_daily_demand as merge_lines,
)

# Default landing watermark of the upsert: lines exported up to here form the existing table.
UPSERT_WATERMARK = "2025-11-30 23:59:59"


def run_daily_demand_stream(
    spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Run the streaming maintainer over everything landed so far and return the table.

    ``state_dir`` holds the streaming checkpoint and the table; running again
    with the same folder resumes from the saved progress.
    """
    table = os.path.join(state_dir, "table")
    q = start_daily_demand_stream(
        spark, landing_dir, table, os.path.join(state_dir, "checkpoint"), max_files_per_trigger
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"daily demand stream failed: {q.exception()}")
    return read_daily_demand_table(spark, table)


def upsert_daily_demand(spark: SparkSession, data_dir: str, watermark: str = UPSERT_WATERMARK) -> DataFrame:
    """Existing table from lines landed up to the watermark, merged with the later lines."""
    lines = Tables(spark, data_dir).pos_lines
    wm = F.lit(watermark).cast("timestamp_ntz")
    existing = daily_demand(clean_lines(lines.where(F.col("exported_at") <= wm)))
    return merge_lines(existing, lines, lines.where(F.col("exported_at") > wm))


def write_upserted_demand(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the merged daily demand table in place of an earlier one and return what was stored."""
    out = out_path or job_dir(spark, "upserted_demand", data_key(data_dir))
    return store_table(spark, upsert_daily_demand(spark, data_dir), out)


def merge_into_table(spark: SparkSession, table_dir: str, history_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Merge new lines into a stored daily demand table (a new version is written beside it).

    The merged table is written to ``<table_dir>/v=<n+1>`` and read back, so
    the current version is never overwritten while it is being read; merging
    the same lines again yields an identical next version.
    """
    fs_versions = _versions(spark, table_dir)
    current = spark.read.parquet(os.path.join(table_dir, f"v={fs_versions[-1]}")) if fs_versions else None
    if current is None:
        existing = spark.createDataFrame([], "store string, date date, product string, qty double, lines bigint")
    else:
        existing = current.select("store", "date", "product", "qty", "lines")
    merged = merge_lines(existing, history_lines, new_lines)
    nxt = os.path.join(table_dir, f"v={(fs_versions[-1] + 1) if fs_versions else 0}")
    merged.write.mode("overwrite").parquet(nxt)
    return spark.read.parquet(nxt)


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit())


def default_state_dir(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, "daily_demand_stream", data_key(data_dir))
