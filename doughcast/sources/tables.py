"""Readers for the input tables, one Parquet dataset per table under a data folder.

Only the columns a table's users need are listed; Catalyst prunes the rest
at the scan, so the readers can stay simple.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "pos_lines",
    "forecasts",
    "stores",
    "products",
    "holidays",
    "promotions",
    "weather_payloads",
    "pos_files",
    "interaction_rules",
    "trial_demand",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder (``<data_dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from a data folder."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the input tables of one data folder: ``Tables(spark, d).pos_lines``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}
        # Tables derived once per job and shared by its branches (see plans).
        self.derived: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def of_stores(self, stores: list[str]) -> "Tables":
        """The same tables with the rows of some stores alone; tables without store codes stay whole."""
        own = Tables(self.spark, self.data_dir)
        some = lambda df: df.where(df["store"].isin(stores))
        own._cache = {name: some(getattr(self, name)) for name in ("pos_lines", "stores", "promotions", "weather_payloads")}
        own.derived = {name: some(df) for name, df in self.derived.items()}
        return own
