"""Pack tokenized documents into sequences of fixed length by best fit.

The plan is made over the histogram of lengths, not over documents: it has at
most one count for each length up to the sequence length, whatever the size of
the corpus. Lengths are taken from long to short, and the pieces of a length go
to the open sequences with the least room that still holds them, a run of like
sequences at a time. Documents then look up their slot by their rank among the
pieces of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doughcast.llm.wordwise import encode
from doughcast.session import materialize

SEQUENCE_IDS = 2048
END_ID = 0
# Pieces of one length are ranked in so many groups side by side.
RANK_GROUPS = 512


def plan_slots(counts: Mapping[int, int], size: int = SEQUENCE_IDS) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit slots for ``counts[length]`` pieces of each length.

    Returns rows (length, first rank, pieces, first sequence, pieces a sequence,
    offset): the pieces of a length from the first rank on fill consecutive
    sequences, so many each, from the offset on.
    """
    slots, sequences = [], 0
    rooms: list[int] = []  # distinct amounts of room left, ascending
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: runs (first sequence, how many)

    def put(room: int, first: int, many: int) -> None:
        if room and many:
            if not open_runs[room]:
                insort(rooms, room)
            open_runs[room].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = open_runs[room].pop()
                if not open_runs[room]:
                    rooms.pop(at)
            else:
                each = size // length
                room, first, many = size, sequences, -(-left // each)
                sequences += many
            each = min(room // length, left)
            full = min(many, left // each)
            slots.append((length, rank, full * each, first, each, size - room))
            put(room - each * length, first, full)
            put(room, first + full, many - full)
            rank, left = rank + full * each, left - full * each
    return slots


def pieces(docs: DataFrame, tokenizer_file: str, doc_id: str, text: str, size: int, end_id: int) -> DataFrame:
    """Each document's ids, with the end id, cut into pieces of at most ``size``; the first may be shorter."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = end_id.to_bytes(4, "little")
        for frame in frames:
            rows = []
            for name, ids in zip(frame["doc_id"], encode(frame["text"], tokenizer_file)):
                ids += end
                total = len(ids) // 4
                edges = [0, *range(total % size or size, total + 1, size)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((name, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    doc_id: str = "doc_id",
    text: str = "text",
    size: int = SEQUENCE_IDS,
    end_id: int = END_ID,
) -> DataFrame:
    """Place every document in sequences of at most ``size`` ids; cut only those longer than one.

    Returns one row for each piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. A null or empty text is a piece of the end id alone;
    repeated rows each get a place. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    cut = pieces(docs, tokenizer_file, doc_id, text, size, end_id)
    # Rows that are equal in all columns can trade places, so any rank among them will do.
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int")
    cut = materialize(spark, cut.withColumn("group", group), "pieces")
    sizes = cut.groupBy("length", "group").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("group")) - F.col("n")
    firsts = sizes.select("length", "group", before.alias("first"))
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece")) - 1
    ranked = cut.withColumn("within", within).join(F.broadcast(firsts), ["length", "group"])  # at most size * RANK_GROUPS rows
    ranked = ranked.withColumn("rank", F.col("first") + F.col("within"))

    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots: dict[int, list] = defaultdict(list)
    for length, *slot in plan_slots(counts, size):
        slots[length].append(tuple(slot))
    plan = spark.createDataFrame(
        [(length, rows) for length, rows in slots.items()],
        "length long, slots array<struct<rank:long,pieces:long,sequence:long,each:long,offset:long>>",
    )
    # One row for each length: the slot of a piece is the last that starts at or before its rank.
    placed = ranked.join(F.broadcast(plan), "length").withColumn(
        "slot", F.element_at(F.filter("slots", lambda s: s["rank"] <= F.col("rank")), -1)
    )
    nth = F.col("rank") - F.col("slot.rank")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("slot.sequence") + F.floor(nth / F.col("slot.each"))).alias("sequence_id"),
        (F.col("slot.offset") + nth % F.col("slot.each") * F.col("length")).alias("offset"),
    )
