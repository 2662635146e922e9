"""What sales history tells about each product: canonical names, past sales and the factors that move demand."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

KEY = ["store", "date", "product"]

# White space of any script, as one character class.
_SPACES = r"[\t-\r\x{85}\p{Z}]+"


@F.pandas_udf(StringType())
def _composed(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFC")


def normal_form(name: Column) -> Column:
    """A product name composed (NFC), in lower case, with single spaces and none at its ends."""
    return F.trim(F.regexp_replace(F.lower(_composed(name)), _SPACES, " "))


def canonical_demand(daily: DataFrame, products: DataFrame) -> DataFrame:
    """Daily demand per catalogue product, spelling variants of a name merged.

    A form without a catalogue name stays as its own product, ``matched`` false.
    Of several registrations, the latest launch gives the code.
    """
    catalogue = products.groupBy(normal_form(F.col("product_name")).alias("form")).agg(
        F.min("product_name").alias("spelling"),
        F.max_by("product_code", F.struct("launched_on", "product_code")).alias("product_code"),
    )
    merged = daily.groupBy("store", "date", normal_form(F.col("product")).alias("form")).agg(
        F.sum("qty").alias("qty"),
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("spellings"),  # a stored name has one row a day
    )
    return merged.join(catalogue, "form", "left").select(
        "store", "date", F.coalesce("spelling", "form").alias("product"), "product_code",
        F.col("spelling").isNotNull().alias("matched"), "qty", "lines", "spellings",
    )


def past_sales(daily: DataFrame, grid: DataFrame) -> DataFrame:
    """Sales a week, four like weekdays and a month back, for the keys of ``daily`` and ``grid``.

    Only days at least seven days back are used, so the values are known for a
    whole week's forecast. Days without a row count as 0, days before the
    store's first sale not at all; a value without any day is null.
    """
    first = daily.groupBy("store").agg(F.min("date").alias("first_date"))
    keys = daily.select(*KEY, "qty").unionByName(grid.select(*KEY, F.lit(0.0).alias("qty")))
    rows = keys.groupBy(*KEY).agg(F.sum("qty").alias("qty")).withColumn("day", F.unix_date("date")).join(first, "store")
    own = Window.partitionBy("store", "product").orderBy("day")  # at most one row a day
    age = F.datediff("date", "first_date")

    def sold(oldest: int, newest: int) -> Column:
        return F.coalesce(F.sum("qty").over(own.rangeBetween(-oldest, -newest)), F.lit(0.0))

    weeks = (7, 14, 21, 28)
    like_days = F.least(F.floor(age / 7), F.lit(len(weeks)))
    month_days = F.least(age - 6, F.lit(28))
    return rows.select(
        *KEY,
        F.when(age >= 7, sold(7, 7)).alias("last_week"),
        F.when(like_days > 0, sum(sold(n, n) for n in weeks) / like_days).alias("weekday_mean"),
        F.when(month_days > 0, sold(34, 7) / month_days).alias("month_mean"),
    )


def demand_factors(rows: DataFrame, factors: dict[str, str]) -> DataFrame:
    """Effect of each factor on a product's daily ``qty``, by least squares with a ridge penalty of 1.

    ``factors`` maps numeric columns of ``rows`` to the names of their effects.
    Rows are reduced to means and covariances per store and product, with
    partial sums before the shuffle; Arrow batches then solve one small system
    for each product.
    """
    names = list(factors)
    pairs = [(a, b) for i, a in enumerate(names) for b in [*names[i:], "qty"]]
    sums = rows.groupBy("store", "product").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("qty").alias("mean_qty"),
        F.array(*(F.avg(n) for n in names)).alias("means"),
        F.array(*(F.covar_pop(a, b) * F.count(F.lit(1)) for a, b in pairs)).alias("products"),
    )

    def solved(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(names)
        for frame in frames:
            squares, right = np.zeros((len(frame), size, size)), np.zeros((len(frame), size, 1))
            for (a, b), values in zip(pairs, np.array(frame["products"].tolist()).reshape(len(frame), -1).T):
                i = names.index(a)
                if b == "qty":
                    right[:, i, 0] = values
                else:
                    squares[:, i, names.index(b)] = squares[:, names.index(b), i] = values
            effects = np.linalg.solve(squares + np.eye(size), right)[:, :, 0]
            means = np.array(frame["means"].tolist()).reshape(len(frame), size)
            out = frame[["store", "product", "days", "mean_qty"]].copy()
            out["intercept"] = out["mean_qty"] - (effects * means).sum(axis=1)
            for i, name in enumerate(names):
                out[factors[name]] = effects[:, i]
            yield out

    effects = ", ".join(f"{e} double" for e in factors.values())
    return sums.mapInPandas(solved, f"store string, product string, days long, mean_qty double, intercept double, {effects}")
