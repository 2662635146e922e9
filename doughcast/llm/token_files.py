"""Token ids in compact binary files, and reading them back.

A file holds blocks of whole documents. Within a block, ids are replaced by
their rank by frequency, so that common ones fit in one byte. Ranks are stored
in as few whole bytes as they need. Control bytes, kept apart from the data,
give the lengths of four ranks each; a numpy table turns them back into lengths.
The block's own rank list maps ranks back to ids, so every block can be read
alone. Files are Parquet, which Spark and plain loaders read from any store, and
both documents and files follow the order of doc_id.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doughcast.llm.wordwise import encode

# A block is closed once it holds this many ids.
BLOCK_IDS = 4_000_000
BLOCKS = (
    "part int, block int, start long, doc_ids array<long>, lengths array<long>, "
    "ranked binary, control binary, data binary"
)
# Byte lengths of the four ranks that a control byte describes, two bits each.
LENGTHS = 1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8)
USED_BYTES = np.arange(4) < np.arange(5)[:, None]


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Return ids as (ids by falling frequency, control bytes, data bytes)."""
    values, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank_of = np.empty(len(values), dtype="<u4")
    rank_of[order] = np.arange(len(values))
    ranks = rank_of[places]
    lengths = (1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)).astype(np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[USED_BYTES[lengths]]
    codes = np.concatenate([lengths - 1, np.zeros(-len(ids) % 4, dtype=np.uint8)]).reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return values[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(ranked: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ids that :func:`pack` was given."""
    lengths = LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:count]
    ranks = np.zeros((count, 4), dtype=np.uint8)
    ranks[USED_BYTES[lengths]] = np.frombuffer(data, dtype=np.uint8)
    return np.frombuffer(ranked, dtype="<u4")[ranks.view("<u4").reshape(-1)]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text, end each document with ``end_id`` and write the ids to ``path``.

    A null or empty text has the end id alone. Documents that repeat a doc_id
    follow one another; those without one come first, and stay without one.
    """

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, block, start = TaskContext.get().partitionId(), 0, 0
        end = np.array([end_id], dtype="<u4").tobytes()
        names, held, size = [], [], 0

        def closed() -> pd.DataFrame:
            lengths = [len(x) // 4 for x in held]
            row = [part, block, start, names, lengths, *pack(np.frombuffer(b"".join(held), dtype="<u4"))]
            return pd.DataFrame([row], columns=["part", "block", "start", "doc_ids", "lengths", "ranked", "control", "data"])

        for frame in frames:
            for name, ids in zip(frame["doc_id"], encode(frame["text"], tokenizer_file)):
                names.append(None if pd.isna(name) else int(name))
                held.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= BLOCK_IDS:
                    yield closed()
                    block, start, names, held, size = block + 1, start + size, [], [], 0
        if held:
            yield closed()

    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids_crc32) for each document in the files at ``path``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(BLOCKS).parquet(path)
    count = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    totals = files.select("part", count.alias("n")).groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    starts, before = {}, 0  # one number for each partition written
    for part, n in totals:
        starts[part], before = before, before + n

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                ends = np.cumsum(row.lengths)
                ids = unpack(row.ranked, row.control, row.data, int(ends[-1]))
                first = ends - row.lengths
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids], dtype="Int64"),
                    "start": first + row.start + starts[row.part],
                    "n_tokens": row.lengths,
                    "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(first, ends)],
                })

    return files.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
