"""Mix sources to target weights by repeating and sampling whole documents.

A source has to give more or fewer words than it holds. Each document goes in as
many whole times as the source's target allows for all of them; these copies are certain.
The rest of the target is drawn by Pareto order sampling: documents are ranked by the
odds of a random number over the odds of being chosen, and a fixed number of the
first are taken. Sampling runs within documents of like length, longest first, and each
length makes up for what rounding left over before it, so that the words taken come near the
target although documents are never cut.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doughcast.operators.ranking import ranked
from doughcast.session import materialize

WEIGHTS = (3, 1, 2)
SHARE, MOST_COPIES = 1.5, 2
# Length bands in each doubling of length. Documents of a band differ by less than a fifth.
BANDS = 4
SEED = 42


def uniform(*columns: str | Column) -> Column:
    """A random number between 0 and 1, both excluded, that depends on the values alone."""
    return (F.shiftrightunsigned(F.xxhash64(*columns, F.lit(SEED)), 12) + 0.5) / float(1 << 52)


def odds(chance: Column) -> Column:
    return chance / (1 - chance)


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most_copies: float) -> DataFrame:
    """``target`` for each source (source, source_size): its weighted share of all words, within its limit.

    Weights go to the sources in the order of their names, null last, and repeat. What a limit
    cuts off is shared out among the other sources by weight, until all are within theirs.
    """
    named = sources.withColumn("no_source", F.col("source").isNull())
    ordered = ranked(named, [], ["no_source", "source"], "place").drop("no_source")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most_copies)
    found = ordered.select("source", "source_size", weight.alias("weight"), limit.alias("limit"))
    wanted = share * (found.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, None  # words for each unit of weight
    while True:
        full = F.col("limit") <= F.col("weight") * level
        now = found.agg(
            F.count_if(full).alias("full"), F.sum(F.when(full, F.col("limit"))).alias("words"), F.sum(F.when(~full, F.col("weight"))).alias("weight")
        ).first()
        if now["full"] == before:
            return found.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))
        before = now["full"]
        level = (wanted - (now["words"] or 0)) / now["weight"] if now["weight"] else float("inf")


def _plan(bands: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each length band of a source to draw, longest first."""
    bands = bands.sort_values("band", ascending=False)
    shorter = bands["words"].sum()
    over, plan = 0.0, []
    for row in bands.itertuples():
        shorter -= row.words
        over += row.rest * row.words  # words still to take from this band and longer ones
        # Within a band a document's chance grows with its length, so a drawn one has this length on average.
        length = row.squares / row.words
        expected = min(max(over / length, 0.0), row.documents)
        count = min(int(expected + row.luck), row.documents)
        if not 0 <= over - count * length + row.rest * shorter <= shorter:  # shorter documents can't make up for it
            count = round(expected)
        over -= count * length
        plan.append((row.source, row.band, row.words, expected, count))
    return pd.DataFrame(plan, columns=["in", "in_band", "words", "expected", "drawn"])


def mix_sources(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_copies: int = MOST_COPIES
) -> DataFrame:
    """How often the mix takes each document of (doc_id, source, size).

    ``share`` is the size of the mix relative to all documents, ``most_copies`` the most that any may
    be repeated. Returns doc_id, size, source_size, target (of the source) and copies. Choices depend on
    doc_id, source and the seed alone, so reruns agree; repeated rows are drawn each for itself.
    Empty documents count for nothing and are taken as often as is certain.
    """
    band = F.when(F.col("size") > 0, F.floor(F.log2("size") * BANDS)).otherwise(-1).cast("int")
    docs = materialize(sized.sparkSession, sized.select("doc_id", "source", "size").withColumn("band", band), "sized")
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_copies)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("certain", F.floor(ratio)).withColumn("rest", ratio - F.col("certain"))
    targets = materialize(sized.sparkSession, targets.withColumnRenamed("source", "of"), "targets")

    of = F.col("source").eqNullSafe(F.col("of"))
    size = F.col("size").cast("double")
    bands = docs.where("size > 0").groupBy("source", "band").agg(
        F.count("*").alias("documents"), F.sum(size).alias("words"), F.sum(size * size).alias("squares")
    )
    bands = bands.join(targets, of).withColumn("luck", uniform("source", "band"))
    plan = bands.groupBy("source").applyInPandas(_plan, "in string, in_band int, words double, expected double, drawn long")
    plan = materialize(sized.sparkSession, plan, "plan")

    in_band = F.col("source").eqNullSafe(F.col("in")) & (F.col("band") == F.col("in_band"))
    chance = F.col("expected") * F.col("size") / F.col("words")
    chance = F.least(F.greatest(chance, F.lit(1e-9)), F.lit(1 - 1e-9))
    order = odds(uniform("doc_id", "source")) / odds(chance)
    drawn = docs.join(plan, in_band, "left").withColumn("order", order).drop("in", "in_band", "words", "expected")
    placed = ranked(drawn, ["source", "band"], ["order", "doc_id", "size"], "place")
    extra = F.when(F.col("place") < F.col("drawn"), 1).otherwise(0)
    return placed.join(targets, of).select(
        "doc_id", "size", "source_size", "target", (F.col("certain") + extra).cast("int").alias("copies")
    )
