"""A Merkle tree over a table: digests that prove which rows a dataset holds.

Every row is a leaf. Sixteen consecutive nodes make one of the next level, first
within each source, then over the sources, up to one root. The work is split into
superblocks of three levels, 4096 nodes at most, so a source of any size is spread
over many tasks. Each superblock sends up a single node. What lies outside it on the
way to the root (the outer nodes) is worked out once per superblock and
cogrouped with its leaves, where the rest of each proof is made and folded.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doughcast.operators.ranking import ranked
from doughcast.session import materialize

FAN_OUT, LEVELS = 16, 3
SUPERBLOCK = FAN_OUT**LEVELS


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row: each value's length in bytes and the value, or ``-`` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written).cast("binary"), 256)


def fold(leaf: str, lefts: Sequence[str], rights: Sequence[str]) -> str:
    """The root that a leaf leads to, given its siblings to the left and right on each level."""
    for left, right in zip(lefts, rights):
        leaf = digest(left + leaf + right)
    return leaf


def _levels(nodes: Sequence[str], tree_size: int) -> list[list[str]]:
    """The levels of one superblock, lowest first; a tree of one superblock ends with its root."""
    levels = [list(nodes)]
    while len(levels[-1]) > 1 if tree_size <= SUPERBLOCK else len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + FAN_OUT])) for i in range(0, len(below), FAN_OUT)])
    return levels


def _siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """The joined digests left and right of a node, on each level below the top of its superblock."""
    lefts, rights = [], []
    for level in levels[:-1]:
        start = place - place % FAN_OUT
        lefts.append("".join(level[start:place]))
        rights.append("".join(level[place + 1 : start + FAN_OUT]))
        place //= FAN_OUT
    return lefts, rights


def _tops(nodes: DataFrame) -> DataFrame:
    """One node for each superblock of (tree, place, tree_size, node)."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        first = block.iloc[0]
        node = _levels(block["node"], first["tree_size"])[-1][0]
        size = -(-first["tree_size"] // SUPERBLOCK)
        return pd.DataFrame([(first["tree"], first["place"] // SUPERBLOCK, size, node)], columns=["tree", "place", "tree_size", "node"])

    return nodes.groupBy("tree", F.floor(F.col("place") / SUPERBLOCK)).applyInPandas(
        top, "tree long, place long, tree_size long, node string"
    )


def _paths(nodes: DataFrame) -> DataFrame:
    """Every node's siblings on the way to the root of its tree, and that root."""
    nodes = materialize(nodes.sparkSession, nodes, "nodes")
    if (nodes.agg(F.max("tree_size")).first()[0] or 0) <= 1:
        none = F.array().cast("array<string>")
        return nodes.select("tree", "place", none.alias("lefts"), none.alias("rights"), F.col("node").alias("top"))

    def join(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), outer.iloc[0]
        levels = _levels(block["node"], block["tree_size"].iloc[0])
        found = [_siblings(levels, place % SUPERBLOCK) for place in block["place"]]
        return pd.DataFrame({
            "tree": block["tree"],
            "place": block["place"],
            "lefts": [[*lefts, *above["lefts"]] for lefts, _ in found],
            "rights": [[*rights, *above["rights"]] for _, rights in found],
            "top": above["top"],
        })

    blocks = nodes.groupBy("tree", F.floor(F.col("place") / SUPERBLOCK).alias("block"))
    return blocks.cogroup(_paths(_tops(nodes)).groupBy("tree", F.col("place").alias("block"))).applyInPandas(
        join, "tree long, place long, lefts array<string>, rights array<string>, top string"
    )


def manifest(rows: DataFrame, row_id: str, source: str, leaf: Column, claimed: Column | None = None, proofs: bool = False) -> DataFrame:
    """The Merkle tree of a table, with a proof for each row and a check of what is claimed of it.

    ``leaf`` is a row's digest. ``claimed`` is the digest of the row as someone else
    has it (by default the same); ``verified`` tells whether it leads to the root.
    Within a source, leaves are in the order of ``row_id``, then of their digests, so
    repeated rows each have a leaf. Null is a source of its own, the first. Returns
    ``row_id``, leaf, subroot (of the source), root, proof_sha256 (over all siblings),
    folded_root and verified; with ``proofs``, also the siblings themselves in lefts and
    rights, one entry a level, as :func:`fold` takes them. An empty table gives an empty result.
    """
    chosen = rows.select(
        F.col(row_id).cast("long").alias("id"), F.col(source).cast("string").alias("source"),
        leaf.alias("node"), (leaf if claimed is None else claimed).alias("claimed"),
    )
    leaves = ranked(chosen, ["source"], ["id", "node"], "place")
    sources = ranked(leaves.groupBy("source").agg(F.count("*").alias("tree_size")), [], ["source"], "tree")
    sources = sources.withColumnRenamed("source", "of")
    leaves = leaves.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("source", "of")

    # The subroots are the lowest nodes of one more tree.
    within = _paths(_tops(leaves))
    subroots = within.where("place = 0").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
        F.lit(sources.count()).cast("long").alias("tree_size"), F.col("top").alias("node"),
    )
    over = _paths(subroots).toDF("over", "tree", "over_lefts", "over_rights", "root")
    outer = within.join(over, "tree").select(
        "tree", "place", F.concat("lefts", "over_lefts").alias("lefts"), F.concat("rights", "over_rights").alias("rights"),
        F.col("top").alias("subroot"), "root",
    )

    def prove(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), above.iloc[0]
        levels = _levels(block["node"], block["tree_size"].iloc[0])
        out = []
        for row in block.itertuples():
            lefts, rights = (
                [*inner, *above[side]] for inner, side in zip(_siblings(levels, row.place % SUPERBLOCK), ("lefts", "rights"))
            )
            proof = digest("".join(left + right for left, right in zip(lefts, rights)))
            folded = fold(row.claimed, lefts, rights)
            known = (row.id, row.node, above["subroot"], above["root"], proof, folded, folded == above["root"])
            out.append((*known, lefts, rights) if proofs else known)
        return pd.DataFrame(out, columns=columns).astype({row_id: "Int64"})

    schema = f"`{row_id}` long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    columns = [row_id, *"leaf subroot root proof_sha256 folded_root verified".split(), *(["lefts", "rights"] if proofs else [])]
    blocks = leaves.groupBy("tree", F.floor(F.col("place") / SUPERBLOCK).alias("block"))
    return blocks.cogroup(outer.groupBy("tree", F.col("place").alias("block"))).applyInPandas(
        prove, schema + (", lefts array<string>, rights array<string>" if proofs else "")
    )
