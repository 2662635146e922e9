"""Quality rules for whole texts: plain counts, then a trained classifier.

The classifier is a logistic regression on hashed words and hashed four-byte
character n-grams, both as shares of the text. It learns from labelled rows, is
calibrated on rows it has not seen, and is scored in Arrow batches against a
fixed chance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doughcast.llm.linear import SparseRows, calibrate, fit_logistic, sigmoid

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3
LEAST_WORDS = 50
REPEATED_PERCENT = 50
# A text is dropped where the chance that it is good is below this.
LEAST_CHANCE = 0.5
HASH_BITS = 16
WIDTH = 2 << HASH_BITS  # words first, then character n-grams
SPARSITY = 1e-6
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualityModel(NamedTuple):
    weights: np.ndarray
    offset: float


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    found = Counter(windows)
    if len(found) == len(windows):
        return 0
    marked = np.zeros(len(words) + WINDOW_WORDS, dtype=bool)
    twice = np.array([found[w] > 1 for w in windows])
    for i in range(WINDOW_WORDS):
        marked[i : i + len(twice)] |= twice
    return int(marked.sum())


def counts(text: str, words: list[bytes]) -> tuple[int, ...]:
    """The measures named in COUNTS."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def buckets(text: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash buckets of a text's words and of its four-byte n-grams."""
    octets = np.frombuffer(text.encode(), dtype=np.uint8).astype(np.uint32)
    grams = octets[:-3] | octets[1:-2] << 8 | octets[2:-1] << 16 | octets[3:] << 24 if len(octets) > 3 else octets[:0]
    hashed = grams * np.uint32(2_654_435_761) >> np.uint32(32 - HASH_BITS)
    named = np.fromiter(map(crc32, words), dtype=np.uint32, count=len(words)) >> np.uint32(32 - HASH_BITS)
    return named, hashed + np.uint32(1 << HASH_BITS)


MEASURES = "buckets binary, shares binary"


def term_shares(texts: pd.Series) -> pd.DataFrame:
    """What :func:`learn_quality` needs of each text: the buckets it uses, and the share of its words or n-grams in each."""
    rows = []
    for text in texts:
        found = [np.unique(b, return_counts=True) for b in buckets(text, text.encode().lower().split())]
        shares = np.concatenate([n / max(n.sum(), 1) for _, n in found]).astype(np.float32)
        rows.append((np.concatenate([c for c, _ in found]).astype(np.int32).tobytes(), shares.tobytes()))
    return pd.DataFrame(rows, columns=["buckets", "shares"], index=texts.index)


def learn_quality(sample: pd.DataFrame) -> QualityModel:
    """Fit on rows of :func:`term_shares` with their target, 1 for good texts; every fifth row calibrates."""
    columns = [np.frombuffer(x, np.int32) for x in sample["buckets"]]
    values = [np.frombuffer(x, np.float32) for x in sample["shares"]]
    truth, held = sample["target"].to_numpy(dtype=float), np.arange(len(sample)) % 5 == 0
    pick = lambda rows, mask: SparseRows(*([x for x, m in zip(part, mask) if m] for part in rows), WIDTH)
    weights, offset = fit_logistic(pick((columns, values), ~held), truth[~held], SPARSITY)
    slope, shift = calibrate(pick((columns, values), held).dot(weights) + offset, truth[held])
    return QualityModel((slope * weights).astype(np.float32), slope * offset + shift)


def judge_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return one row for each row of ``docs``: doc_id, the counts, base_failed, kept and chance.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    windows. ``kept``: passes that, and is good with a chance of at least one half. A
    null text has no words and fails.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)  # WIDTH numbers

    def judged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows, scores = [], []
            for whole in frame["text"]:
                whole = whole or ""
                octets = whole.encode()
                rows.append(counts(whole, octets.split()))
                named, grams = buckets(whole, octets.lower().split())
                means = [weights.value[b].mean(dtype=np.float64) if len(b) else 0.0 for b in (named, grams)]
                scores.append(sum(means) + model.offset)
            out = pd.DataFrame(rows, columns=list(COUNTS))
            out.insert(0, "doc_id", frame["doc_id"].astype("Int64"))
            yield out.assign(chance=sigmoid(np.array(scores)))

    model = model._replace(weights=None)  # the broadcast carries them
    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = chosen.mapInPandas(judged, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, chance double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    found = found.withColumn("base_failed", failed)
    return found.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & (F.col("chance") >= LEAST_CHANCE)).alias("kept"), "chance")
