"""Where jobs keep their own intermediate and output files.

Jobs that persist something (models, written forecasts, streaming state,
lineage cuts) place it under the shared folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session. Where it is
absent, the session's warehouse folder, which every executor reaches as well,
takes its place; a job never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for state: ``spark.checkpoint.dir``, else the warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_state")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's files under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "doughcast", *parts)


def data_key(data_dir: str) -> str:
    """A folder name that tells data folders apart, also those with the same last name."""
    return f"{os.path.basename(os.path.normpath(data_dir))}-{hashlib.sha256(os.path.normpath(data_dir).encode()).hexdigest()[:12]}"


def store_table(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a table that outlives the application, in place of an earlier one, and read it back."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for files that only this application needs.

    The cluster's file system deletes the folder when the application ends.
    """
    path = job_dir(spark, "scratch", f"{name}-{uuid.uuid4().hex}")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table in a scratch folder and read it back.

    This cuts the lineage like a checkpoint but computes the plan a single
    time, stores it columnar and, when partitioned (for example by store),
    lets later readers prune to the partitions they need. The table is
    deleted when the application ends.
    """
    path = os.path.join(scratch_dir(spark, name), "table")
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The known schema keeps an empty result readable (no files to infer it from).
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
