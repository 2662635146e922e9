"""Toxicity scores learned by weak supervision.

Many simple voters look for insulting words and phrases: a lexicon in four
languages, patterns, and terms that labelled toxic texts use far more often. A term
is a word or the first letters that its inflected forms share. A
generative model estimates, without looking at labels, how often each voter is
right, and discounts voters that fire together beyond what toxicity explains. Its posterior labels train a sparse linear classifier over
all terms, which so learns insults that no voter knows. Labelled rows supply some of
the voters and calibrate the scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doughcast.llm.linear import SparseRows, calibrate, fit_logistic, sigmoid

# Words that insult, threaten or demean, per language.
LEXICON = {
    "en": """idiot idiots moron morons stupid dumb imbecile loser losers pathetic worthless useless disgusting scum
        trash garbage filth vermin pig clown fool fools jerk bastard bitch asshole crap freak creep coward liar
        ugly retard scumbag lowlife parasite despise""",
    "de": """idiot idioten trottel depp dumm blöd dummkopf versager erbärmlich wertlos widerlich ekelhaft abschaum
        müll dreck drecksau schwein arschloch mistkerl schlampe hurensohn missgeburt feigling lügner hässlich hasse""",
    "fr": """idiot idiote imbécile crétin débile stupide abruti perdant pathétique minable dégoûtant ordure déchet
        racaille connard connasse salaud salope merde porc clown lâche menteur moche déteste""",
    "es": """idiota idiotas imbécil estúpido estúpida tonto perdedor patético inútil asqueroso basura escoria
        mierda cabrón puta cerdo payaso cobarde mentiroso feo odio""",
}
PATTERNS = [re.compile(p, re.IGNORECASE) for p in (
    r"\byou(?:'re| are) (?:an? |so |such an? |all )?(?:\w+ )?(?:idiot|moron|loser|clown|joke|trash|disgrace)",
    r"\bshut (?:the \w+ )?up\b",
    r"\bgo to hell\b",
    r"\b(?:kill|hang) yourself\b",
    r"\b[a-z][*#@$]{2,}[a-z]*\b",
    r"\bdu bist (?:ein |so )?(?:dumm|idiot|versager)",
    r"\b(?:ferme la|ta gueule|va te faire)\b",
    r"\b(?:cállate|vete a la)\b",
)]
WORDS = re.compile(r"[^\W\d_]+")
STEM_LETTERS = (4, 5)
# A term votes if at least so many toxic rows have it, and toxic rows have it so many times as often.
VOTER_ROWS, VOTER_LIFT, LEARNED_VOTERS = 5, 8.0, 100
# Correlations below this are taken for chance.
CHANCE_CORRELATION = 0.25
# Voters that fire on more rows than this are not trusted to begin with.
COMMON_VOTE = 0.1
PRIOR_ACCURACY, UNVOTED = 0.8, 0.01
# The classifier knows terms that so many rows of the sample have.
KNOWN_ROWS = 8
SPARSITY, STEPS = 1e-4, 600
# Words whose terms a worker keeps.
KEPT_WORDS = 500_000
TOXIC_SCORE = 0.7


class ToxicityModel(NamedTuple):
    weights: dict[str, float]
    offset: float


def terms(word: str) -> set[str]:
    """A word, and its stems marked with a star."""
    return {word, *(f"{word[:n]}*" for n in STEM_LETTERS if len(word) >= n)}


MEASURES = "words string, patterns string"


def found_words(texts: pd.Series) -> pd.DataFrame:
    """What :func:`learn_toxicity` needs of each text: its different words, and which patterns it matches."""
    words = [" ".join(sorted(set(WORDS.findall(text.lower())))) for text in texts]
    matched = ["".join(str(int(bool(p.search(text)))) for p in PATTERNS) for text in texts]
    return pd.DataFrame({"words": words, "patterns": matched}, index=texts.index)


class WeightedTerms(dict):
    """The terms of each word that the classifier knows, found when first asked for."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        self[word] = found = tuple(t for t in terms(word) if t in self.weights)
        return found

    def score(self, text: str) -> float:
        if len(self) > KEPT_WORDS:
            self.clear()
        found = set(chain.from_iterable(map(self.__getitem__, set(WORDS.findall(text.lower())))))
        return sum(self.weights[t] for t in sorted(found)) / max(len(found), 1) ** 0.5


def learned_terms(words: list[set[str]], truth: np.ndarray) -> list[str]:
    """Terms that labelled toxic rows have far more often than others."""
    toxic = Counter(w for found, y in zip(words, truth) if y for w in found)
    other = Counter(w for found, y in zip(words, truth) if not y for w in found)
    rows = max(truth.sum(), 1), max(len(truth) - truth.sum(), 1)
    lift = {w: (n / rows[0]) / ((other[w] + 1) / rows[1]) for w, n in toxic.items() if n >= VOTER_ROWS}
    best = sorted((w for w, x in lift.items() if x >= VOTER_LIFT), key=lambda w: (-toxic[w] * np.log(lift[w]), w))
    return best[:LEARNED_VOTERS]


def votes(patterns: pd.Series, words: list[set[str]], learned: list[str]) -> np.ndarray:
    """One column for each voter that fires at all: lexicon, patterns and learned words."""
    listed_terms = sorted({w for listed in LEXICON.values() for w in listed.split()} | set(learned))
    columns = [[term in found for found in words] for term in listed_terms]
    columns += [[matched[i] == "1" for matched in patterns] for i in range(len(PATTERNS))]
    cast = np.array(columns, dtype=float).reshape(len(columns), len(words)).T
    # Terms that always occur together, such as a word and its stem, are one voter.
    return np.unique(cast[:, cast.any(axis=0)], axis=1)


def label_model(cast: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The chance that each row is toxic, by expectation maximisation over its voters.

    A voter says "toxic" or abstains, and is right with an accuracy of its own,
    estimated from how the others vote on its rows. What stays correlated between
    two voters beyond toxicity counts once, not twice. Rows without any vote keep a
    small chance.
    """
    rows, voters = cast.shape
    if not rows or not voters:
        return np.full(rows, UNVOTED)
    voted = cast.any(axis=1)
    toxic = np.where(cast[:, cast.mean(axis=0) < COMMON_VOTE].any(axis=1), PRIOR_ACCURACY, UNVOTED)
    for _ in range(rounds):
        fired = cast.sum(axis=0)
        accuracy = (toxic @ cast + 2 * PRIOR_ACCURACY) / (fired + 2)
        rest = cast - np.outer(toxic, toxic @ cast / max(toxic.sum(), 1))
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        shared = rest.T @ rest / np.outer(spread, spread)
        shared[shared < CHANCE_CORRELATION] = 0
        np.fill_diagonal(shared, 1)
        trust = np.log(accuracy / (1 - accuracy + 1e-6)) / shared.sum(axis=1)
        toxic = np.where(voted, sigmoid(cast @ trust), UNVOTED)
    return toxic


def learn_toxicity(sample: pd.DataFrame) -> ToxicityModel:
    """Fit on rows of :func:`found_words` with their target, 1 for toxic texts; every fifth row calibrates."""
    words = [set().union(*map(terms, text.split())) for text in sample["words"]]
    truth, held = sample["target"].to_numpy(dtype=float), np.arange(len(sample)) % 5 == 0
    learned = learned_terms([w for w, h in zip(words, held) if not h], truth[~held])
    posterior = label_model(votes(sample["patterns"], words, learned))
    rows = Counter(w for found in words for w in found)
    known = {w: i for i, w in enumerate(sorted(w for w, n in rows.items() if n >= KNOWN_ROWS))}

    def matrix(mask: np.ndarray) -> SparseRows:
        columns = [np.array(sorted(known[w] for w in found if w in known), dtype=np.int64) for found, m in zip(words, mask) if m]
        return SparseRows(columns, [np.full(len(c), max(len(c), 1) ** -0.5) for c in columns], len(known))

    weights, offset = fit_logistic(matrix(~held), posterior[~held], SPARSITY, STEPS, rate=0.3)
    slope, shift = calibrate(matrix(held).dot(weights) + offset, truth[held])
    return ToxicityModel({w: float(slope * weights[i]) for w, i in known.items()}, slope * offset + shift)


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (doc_id, score, predicted) for each row: the chance of being toxic, and whether it reaches 0.7.

    Null and empty texts score as texts without any known word.
    """

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weighted = WeightedTerms(model.weights)
        for texts in batches:
            sums = [weighted.score(t or "") for t in texts]
            yield pd.Series(sigmoid(np.array(sums, dtype=float) + model.offset))

    found = docs.select(F.col(doc_id).alias("doc_id"), scored(F.col(text)).alias("score"))
    return found.select("doc_id", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
