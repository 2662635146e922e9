"""Fast, exact tokenization: a text's words are encoded once and looked up after that.

Both kinds of vocabulary that the `tokenizers` library reads here split a text
at white space before merging, so the ids of a text are the ids of its words,
one after another. A worker keeps the ids of the words it has met.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np

from doughcast.llm.columns import kept_in_worker

# White space beyond ASCII's joins runs of white space in ways that need all of the run.
WIDE_SPACE = re.compile(r"[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# Special tokens start like this; they are found before anything else is split.
SPECIAL = "<|"
# A word with the space before it; of a longer run of white space, the last character stands apart.
SPACED_WORDS = re.compile(r" ?[^ \t-\r]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")
# After letters, a run of these is split off before merging.
MARKS = ".,;:!?|*$%&#"
# Vocabularies spell bytes as letters: printable Latin-1 as itself, the rest from U+0100 on, in order.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(0x100) if b not in PRINTABLE)}
# In a text with wide white space, only a single space between two other characters is a safe place to cut.
SINGLE_SPACE = re.compile(r"(?<=\S)(?= \S)")
# Words whose ids a worker keeps, some 250 bytes each; when full, it starts again. Longer ones are
# not kept, so a text without a place to cut takes no lasting room.
KEPT_WORDS, KEPT_LETTERS = 600_000, 64


class WordIds(dict):
    """The ids of each word as little-endian unsigned 32-bit integers, found when first asked for."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker a core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.drops_space = self.encoded("a b") == self.encoded("a\n b")

    def encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def merged(self, letters: str) -> bytes:
        """The ids of one word of letters, which no rule splits: merging is all it needs."""
        text = letters.lower() if self.drops_space else letters
        if not unicodedata.is_normalized("NFC", text) or len(text) != len(letters):
            return self.encoded(letters)
        found = self.tokenizer.model.tokenize(text.encode().decode("latin-1").translate(BYTE_LETTERS))
        return np.array([token.id for token in found], dtype="<u4").tobytes()

    def __missing__(self, word: str | bytes) -> bytes:
        text = word.decode() if isinstance(word, bytes) else word
        letters = text.rstrip(MARKS)
        if not letters.removeprefix(" ").isalpha():
            ids = self.encoded(text)
        elif len(letters) == len(text):
            ids = self.merged(text)
        else:
            marks = text[len(letters) :]
            ids = self[word[: -len(marks)]] + self[word[-len(marks) :]]
        if len(word) <= KEPT_LETTERS:
            self[word] = ids
        return ids

    def words(self, text: str) -> list:
        if self.drops_space:
            return text.encode().split() if SPECIAL in text else text.encode().lower().split()
        if SPECIAL in text:
            return [text]
        if not text.isascii() and WIDE_SPACE.search(text):
            return SINGLE_SPACE.split(text)
        return SPACED_WORDS.findall(text)


def encode(texts: Iterable[str | None], path: str) -> Iterator[bytes]:
    """The ids of each text by the `tokenizers` file at ``path``, without special tokens; none for a null."""
    known = kept_in_worker(("words", path), lambda: WordIds(path))
    for text in texts:
        if len(known) > KEPT_WORDS:
            known.clear()
        yield b"".join(map(known.__getitem__, known.words(text or "")))
