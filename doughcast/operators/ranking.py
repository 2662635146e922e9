"""Ranks of rows within groups of any size, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doughcast.session import materialize

# monotonically_increasing_id holds the partition above this many bits of row number.
ROW_BITS = 33


def ranked(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """``df`` with ``name``: each row's 0-based place within its ``group`` by ``order``, nulls first.

    All rows are sorted across tasks and written once. A place is then the row's
    place in its task plus the rows of the group in earlier tasks, so only one
    count for each group and task is ever added up, however large a group is.
    Null counts as a group of its own; rows equal in ``order`` get places in any order.
    """
    keys = [*group, *order]
    rows = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    rows = materialize(df.sparkSession, rows, "ranked").withColumn("_task", F.shiftright("_row", ROW_BITS))
    runs = rows.groupBy(*group, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    earlier = F.sum("_rows").over(Window.partitionBy(*group or [F.lit(0)]).orderBy("_task")) - F.col("_rows")
    starts = runs.select(*[F.col(c).alias(f"_{c}") for c in group], F.col("_task").alias("_of"), "_first", earlier.alias("_earlier"))
    same = F.col("_task") == F.col("_of")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    place = F.col("_earlier") + F.col("_row") - F.col("_first")
    return rows.join(starts, same).select(*df.columns, place.alias(name))
