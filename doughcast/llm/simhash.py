"""SimHash fingerprints of texts, and groups of near copies among them.

A fingerprint is the bitwise majority of the 64-bit hashes of a text's word
shingles. Near copies have fingerprints that differ in a few bits. They are
found by covering: anchors are the codewords of a perfect Hamming code, so each
31-bit half of a fingerprint lies within one bit of exactly one anchor. Of two
fingerprints that differ in at most three bits, one half differs in at most one.
Every half is therefore copied to all anchors within two bits (the covering
radius plus that one), 16 at most, and fingerprints are compared per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from doughcast.llm.columns import unused, whole_runs
from doughcast.llm.components import connected_components
from doughcast.session import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
HALF_BITS = 31
MAX_BITS = 3
# Fingerprints of one anchor that are compared in one block; larger sets are cut into slices.
SLICE_ROWS = 20_000
# Shingle hashes whose bits are counted at once.
COUNT_ROWS = 65_536


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one text, as an unsigned number; 0 without words.

    A-Z count as a-z, words end at ASCII white space, and shingles are hashed
    with XXH64. A bit is set where more than half of the hashes set it.
    """
    words = (text or "").encode().lower().split()  # bytes: both steps touch ASCII only
    if not words:
        return 0
    if len(words) <= width:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), COUNT_ROWS):
        octets = hashes[at : at + COUNT_ROWS].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column | str, width: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as a signed long with the same bits."""

    @pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], dtype=np.uint64).view(np.int64))

    return hashed(text)


def _anchors(half: Column) -> Column:
    """All codewords within two bits of a 31-bit word.

    The positions of a word's set bits, combined by exclusive or, give the one
    position to flip to reach a codeword (0: it is one). Flipping any position
    i together with (i xor that position) reaches the others.
    """
    flip = F.lit(0)
    for k in range(5):
        mask = sum(1 << (i - 1) for i in range(1, HALF_BITS + 1) if i >> k & 1)
        flip = flip + (F.bit_count(half.bitwiseAND(F.lit(mask))) % 2) * (1 << k)

    def bit(i: Column) -> Column:  # position 0 stands for no flip
        return F.when(i == 0, F.lit(0)).otherwise(F.call_function("shiftleft", F.lit(1), i - 1)).cast("long")

    flips = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(HALF_BITS)), lambda i: (flip == 0) & (i == 0) | (i < i.bitwiseXOR(flip))),
        lambda i: bit(i).bitwiseXOR(bit(i.bitwiseXOR(flip))),
    )
    return F.transform(flips, lambda f: half.bitwiseXOR(f))


def _linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that connect all near fingerprints of each block (equal ``block``, sorted)."""
    for frame in whole_runs(frames, "block"):
        # Unsigned: numpy counts the bits of a signed number's absolute value.
        blocks, prints = frame["block"].to_numpy(), frame["print"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]])
        sizes = np.diff(np.r_[starts, len(blocks)])
        small = np.repeat(sizes <= 16, sizes)
        pairs = []
        for step in range(1, int(min(sizes.max(), 16))):
            same = np.flatnonzero((blocks[step:] == blocks[:-step]) & small[step:])
            near = same[np.bitwise_count(prints[same] ^ prints[same + step]) <= MAX_BITS]
            pairs.append((prints[near], prints[near + step]))
        for start, size in zip(starts[sizes > 16], sizes[sizes > 16]):
            pairs.append(_spanning(np.unique(prints[start : start + size])))
        if pairs:
            node, other = (np.concatenate(side) for side in zip(*pairs))
            yield pd.DataFrame({"node": node.view(np.int64), "other": other.view(np.int64)}).drop_duplicates()


def _spanning(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links among ``prints``: each is reached once, then compared no more."""
    nodes, others, rest, queue = [], [], prints, []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        at = queue.pop()
        near = np.bitwise_count(rest ^ at) <= MAX_BITS
        found, rest = rest[near], rest[~near]
        nodes.append(np.full(len(found), at))
        others.append(found)
        queue.extend(found)
    return (np.concatenate(nodes), np.concatenate(others)) if nodes else (prints[:0], prints[:0])


def near_links(prints: DataFrame) -> DataFrame:
    """Links (node, other) that connect all fingerprints at most three bits apart.

    ``prints`` has one column, print, of distinct longs. Not every near pair is
    returned, but every one is connected through returned links.
    """
    spark = prints.sparkSession
    # Each fingerprint becomes some thirty rows, so few small tasks would make most of the work. A set number is not merged.
    prints = prints.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "print")
    halves = F.array(*(F.shiftrightunsigned("print", shift).bitwiseAND(F.lit((1 << HALF_BITS) - 1)) for shift in (0, HALF_BITS)))
    copies = prints.select("print", F.posexplode(halves).alias("half", "word")).select(
        "print", "half", F.explode(_anchors(F.col("word"))).alias("anchor")
    )
    copies = materialize(spark, copies, "anchors")
    sizes = copies.groupBy("half", "anchor").agg(F.count("*").alias("n")).where("n > 1")
    # Each slice of a large anchor meets every other slice in a block of its own.
    slices = F.ceil(F.col("n") / SLICE_ROWS).cast("long")
    own = F.pmod(F.xxhash64("print"), slices)
    placed = copies.join(sizes, ["half", "anchor"]).select(
        "print", "half", "anchor", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("met")
    )
    block = F.xxhash64("half", "anchor", F.least("own", "met"), F.greatest("own", "met"))
    blocks = placed.select(block.alias("block"), "print").repartition("block").sortWithinPartitions("block")
    return blocks.mapInPandas(_linked, "node long, other long").distinct()


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """Return (doc_id, print, component_id), one row for each row of ``docs``.

    ``component_id`` is the smallest doc_id among all rows whose fingerprints
    are connected by steps of at most three bits. A null or blank text has
    fingerprint 0 and is linked like any other. Rows without a doc_id take part
    but never name a component. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = materialize(spark, docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), width).alias("print")), "prints")
    firsts = rows.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(firsts.select("print"))).withColumnRenamed("node", "print")
    placed = firsts.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = placed.join(named, "root").select("print", "component_id")
    return rows.join(classes, "print").select("doc_id", "print", "component_id")


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """Keep the row with the smallest doc_id of each group of near copies, columns unchanged.

    Rows that repeat a doc_id share its fate; rows without one stay.
    """
    found = near_copies(docs, doc_id, text, width)
    key = unused(docs, "copy_of_another")
    copies = found.where("doc_id != component_id").select(F.col("doc_id").alias(key)).distinct()
    return docs.join(copies, docs[doc_id] == copies[key], "left_anti")
