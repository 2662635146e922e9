"""Language identification by cross-parsing.

Each language is known by a suffix automaton over a sample of its labelled
text. A text is cut into phrases, each the longest match that the automaton
offers, and words are parsed with the spaces around them. A phrase costs as many
bits as it takes to point into the language's sample, so samples of unlike size
stay comparable. The language whose phrases cost the fewest bits wins.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doughcast.llm.columns import kept_in_worker, unused

# Characters of labelled text that each language's automaton indexes, and of the parts in which they are drawn.
SAMPLE_CHARS = 60_000
PART_CHARS = 1_000
UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
# Words whose phrase counts a worker keeps.
KEPT_WORDS = 250_000
# Bits that hold one language's phrase count where the counts of all share a number.
COUNT_BITS = 48


class SuffixAutomaton:
    """Recognises every substring of a text, one character at a time."""

    def __init__(self, text: str):
        self.size = len(text)
        self.next: list[dict[str, int]] = [{}]
        lengths, links, last = [0], [-1], 0
        for letter in text:
            state, at = len(lengths), last
            self.next.append({})
            lengths.append(lengths[last] + 1)
            links.append(0)
            while at != -1 and letter not in self.next[at]:
                self.next[at][letter] = state
                at = links[at]
            if at != -1:
                follows = self.next[at][letter]
                if lengths[follows] == lengths[at] + 1:
                    links[state] = follows
                else:
                    copy = len(lengths)
                    self.next.append(dict(self.next[follows]))
                    lengths.append(lengths[at] + 1)
                    links.append(links[follows])
                    links[follows] = links[state] = copy
                    while at != -1 and self.next[at].get(letter) == follows:
                        self.next[at][letter] = copy
                        at = links[at]
            last = state

    def phrases(self, text: str) -> int:
        """How many longest matches, one after another, make up the text; an unseen letter is one."""
        count, state, following = 1, 0, self.next
        for letter in text:
            reached = following[state].get(letter)
            if reached is None:
                count += state != 0
                reached = following[0].get(letter, 0)
                count += reached == 0
            state = reached
        return count - (state == 0)


class LanguageModel:
    """The automata of all languages, with the phrase counts of words met before."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in samples]
        self.automata = [SuffixAutomaton(text) for _, text in samples]
        self.bits = np.array([np.log2(a.size + 2) for a in self.automata])
        self.known: dict[str, int] = {}

    def counts(self, word: str) -> int:
        """The phrases of a word in every language, side by side in one number."""
        total = self.known.get(word)
        if total is None:
            total = sum(a.phrases(f" {word} ") << (COUNT_BITS * i) for i, a in enumerate(self.automata))
            self.known[word] = total
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        words = LETTERS.findall((text or "").lower())
        # Some signs, such as fractions and raised figures, count as word characters but are no letters.
        if not self.names or not any(c.isalpha() for word in words for c in word):
            return UNKNOWN, 0.0
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        total = sum(map(self.counts, words))
        phrases = [total >> (COUNT_BITS * i) & ((1 << COUNT_BITS) - 1) for i in range(len(self.names))]
        cost = self.bits * phrases
        best = int(np.argmin(cost))
        return self.names[best], float(1 / np.exp2(cost[best] - cost).sum())


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Mapping[str, str]:
    """A sample of each language's words from labelled rows: at most ``SAMPLE_CHARS`` characters each.

    Whole texts are cut into parts, which are drawn by a hash, so any passage of a text can be learned from. Rows
    without text or language are left out. Copies count once, so a part that is repeated often takes no
    room from the others.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull() & (F.trim(text) != ""))
    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART_CHARS}}}"), F.lit(0))
    rows = rows.select(F.col(lang).alias("lang"), F.explode(parts).alias("part"))
    rows = rows.withColumn("mark", F.xxhash64("part")).withColumn("draw", F.pmod("mark", F.lit(1 << 40)) / (1 << 40))
    distinct = rows.groupBy("lang", "mark").agg(F.max(F.length("part")).alias("size"))
    sizes = distinct.groupBy("lang").agg(F.sum("size").alias("size"))
    drawn = rows.join(F.broadcast(sizes), "lang").where(F.col("draw") * F.col("size") < SAMPLE_CHARS)
    texts: dict[str, str] = {}
    for row in drawn.select("lang", "part").distinct().orderBy("lang", "part").toLocalIterator():
        texts[row["lang"]] = f"{texts.get(row['lang'], ' ')}{' '.join(LETTERS.findall(row['part'].lower()))} "
    return {name: sample[:SAMPLE_CHARS] for name, sample in sorted(texts.items())}


def identify_language(
    docs: DataFrame, samples: Mapping[str, str], text: str = "text", keep: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the columns ``keep`` (all of ``docs`` where None) with lang_pred and score.

    ``score`` is the chance of the predicted language, from the bits that each
    would need. A null text, and one without letters, is ``und`` with score 0.
    New columns replace those of the same name.
    """
    known = tuple(samples.items())

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        model = kept_in_worker(("languages", known), lambda: LanguageModel(known))
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = unused(docs, "found")
    kept = {c: F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")} if keep is None else keep
    # Called non-deterministic, the prediction is not made a second time for a later filter on it.
    rows = docs.withColumn(found, predicted.asNondeterministic()(F.col(text)))
    return rows.select(*(c.alias(name) for name, c in kept.items()), F.col(f"{found}.lang_pred"), F.col(f"{found}.score"))


def keep_known_languages(docs: DataFrame, samples: Mapping[str, str], text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows whose language can be told; null texts and texts without letters go.

    A row without a ``lang`` gets the predicted one, where ``docs`` has that column; all else
    is unchanged. Where no language was learned, every text with a letter stays.
    """
    if not samples:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    inner = {f"c{i}": F.col(f"`{c}`") for i, c in enumerate(docs.columns)}
    found = identify_language(docs, samples, text, inner).where(F.col("lang_pred") != UNKNOWN)
    told = lambda i, name: F.coalesce(i, "lang_pred") if name.lower() == lang.lower() else F.col(i)
    return found.select(*(told(i, name).alias(name) for i, name in zip(inner, docs.columns)))
