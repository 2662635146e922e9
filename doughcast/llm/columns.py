"""Small helpers for columns and hashes shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from typing import TypeVar

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

T = TypeVar("T")


_KEPT: list[tuple[object, object]] = []


def kept_in_worker(key: Hashable, build: Callable[[], T]) -> T:
    """What ``build`` made for ``key`` earlier in this Python worker, else made now.

    Workers outlive tasks and stages. They keep one such object only, so that the
    models and word tables of several operators never share a worker's memory.
    """
    if not _KEPT or _KEPT[0][0] != key:
        _KEPT.clear()
        _KEPT.append((key, build()))
    return _KEPT[0][1]


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` parts a row falls in: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def whole_runs(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup frames sorted by ``key`` so that all rows of one key value share a frame."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        keys = frame[key].to_numpy()
        start = int((keys != keys[-1]).sum())  # sorted: the last key's rows are at the end
        if start:
            yield pd.concat([*held, frame.iloc[:start]], ignore_index=True)
            held = []
        elif held and held[-1][key].iloc[-1] != keys[0]:
            yield pd.concat(held, ignore_index=True)
            held = []
        held.append(frame.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)
