"""SentencePiece encoding and decoding by suffix-array matching.

The new words of a batch are joined into one text, whose suffixes are sorted.
A binary search for every piece of the vocabulary then gives all its
occurrences. Each is an edge from its start to its end; the edges are sorted by
position and relaxed from left to right. In a vocabulary of merges, a text up to
any position has one encoding, and a piece extends it only if the last piece and
it, joined and merged afresh, fall into the same two. So a
position needs to keep nothing but its last piece.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
from sentencepiece import SentencePieceProcessor

from doughcast.llm.columns import kept_in_worker

SPACE = "▁"
# A word with the spaces before it: pieces have spaces at their start only, so none reaches over.
WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
# The same with marks apart, for texts without the few pieces that join them to something else.
MARKS = ".,;:!?|*$%&#"
PLAIN_WORDS = re.compile(f"{SPACE}*[^{SPACE}\n{MARKS}]+|{SPACE}*[{MARKS}]+|{SPACE}+|\n")
# Characters of new words that are indexed at once.
INDEXED_CHARS = 200_000
# Words whose ids a worker keeps before it drops those not met since the last time it did so.
KEPT_WORDS = 250_000
# Characters of text that are split into words at once.
SPLIT_CHARS = 4_000_000
# Slots of the table that remembers which pieces can follow each other; a pair takes the place of the one before it.
PAIR_BITS = 21
UNKNOWN, UNREACHED = -1, -2


class PieceCodec:
    """Encodes and decodes with the vocabulary of a SentencePiece file of merges."""

    def __init__(self, path: str):
        self.processor = model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.names = {i: model.id_to_piece(i) for i in plain}
        if any(SPACE in name.lstrip(SPACE) or "\n" in name for name in self.names.values()):
            raise ValueError("this vocabulary has pieces that reach over words")
        bare = {name.lstrip(SPACE) for name in self.names.values()}
        self.mixed = re.compile("|".join(re.escape(name) for name in sorted(bare) if name.strip(MARKS) and set(name) & set(MARKS)) or "(?!)")
        self.rank = {name: (-model.get_score(i), i) for i, name in self.names.items()}
        self.octets = [b""] * len(every)
        for i in every:
            if model.is_byte(i):
                self.octets[i] = bytes([int(model.id_to_piece(i)[1:-1], 16)])
            elif i in self.names:
                self.octets[i] = self.names[i].replace(SPACE, " ").encode()
        self.byte_ids = {self.octets[i][0]: i for i in every if model.is_byte(i)}
        self.width = max(map(len, self.rank))
        self.sought = np.array(sorted(self.rank), dtype=f"<U{self.width}")
        self.past = np.array([name.ljust(self.width, "\U0010ffff") for name in sorted(self.rank)])
        self.ids = np.array([self.rank[name][1] for name in sorted(self.rank)])
        self.letters = np.array([ord(name) for name in self.rank if len(name) == 1], dtype="<u4")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.pairs = np.full(1 << PAIR_BITS, -1, dtype=np.int64)  # pairs that were asked for, twice their number, plus 1 if they fit

    def _merged(self, text: str) -> list[str]:
        """Merge the best-ranked neighbours, leftmost first, until no two join to a piece."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.rank.get(a + b, (np.inf,))[0] for a, b in zip(parts, parts[1:])]
            at = min(range(len(joined)), key=joined.__getitem__)
            if joined[at] == np.inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, last: int, piece: int) -> bool:
        """Whether a text that ends in ``last`` can go on with ``piece``, both staying whole."""
        before = [] if last == UNKNOWN else [self.names[last]]
        return self._merged("".join([*before, self.names[piece]])) == [*before, self.names[piece]]

    def follows(self, last: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """For each pair, whether a text that ends in ``last`` can go on with ``piece``."""
        pair = (last.astype(np.int64) + 1) * len(self.octets) + piece
        slot = (pair * 0x9E3779B97F4A7C1 >> 20) & ((1 << PAIR_BITS) - 1)
        found = self.pairs[slot]
        new = found >> 1 != pair
        if new.any():
            asked, each = np.unique(pair[new], return_inverse=True)
            answers = [self._fits(pair // len(self.octets) - 1, pair % len(self.octets)) for pair in asked.tolist()]
            found[new] = (2 * asked + np.array(answers))[each]
            self.pairs[slot[new]] = found[new]
        return (found & 1).astype(bool)

    def _edges(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Occurrences of all pieces, and of characters that no piece has, as (start, end, id)."""
        codes = np.frombuffer(text.encode("utf-32-le") + bytes(4 * self.width), dtype="<u4")
        suffixes = np.lib.stride_tricks.sliding_window_view(codes, self.width)[: len(text)]
        suffixes = np.ascontiguousarray(suffixes).view(f"<U{self.width}")[:, 0]
        order = np.argsort(suffixes)
        ranked = suffixes[order]
        first, end = np.searchsorted(ranked, self.sought), np.searchsorted(ranked, self.past, side="right")
        many = end - first
        places = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
        starts, ids = order[places], np.repeat(self.ids, many)
        ends = starts + np.repeat(np.char.str_len(self.sought), many)
        alone = np.flatnonzero(~np.isin(codes[: len(text)], self.letters))
        starts, ends = np.concatenate([starts, alone]), np.concatenate([ends, alone + 1])
        return starts, ends, np.concatenate([ids, np.full(len(alone), UNKNOWN)])

    def _learn(self, words: list[str]) -> None:
        """Encode new words together: all their edges that end after the same number of characters at once."""
        text = "\0".join(words) + "\0"
        bounds = np.cumsum([0, *(len(w) + 1 for w in words)])
        last = np.full(len(text) + 1, UNREACHED)  # the last piece of the encoding up to here
        back = np.zeros(len(text) + 1, dtype=np.int64)
        last[bounds] = UNKNOWN
        starts, ends, pieces = self._edges(text)
        depth = ends - np.repeat(bounds[:-1], np.diff(bounds))[ends - 1]
        order = np.lexsort((starts, ends, depth))
        starts, ends, pieces = starts[order], ends[order], pieces[order]
        steps = np.flatnonzero(np.diff(depth[order], prepend=0, append=0))
        for a, b in zip(steps, steps[1:]):
            before, piece = last[starts[a:b]], pieces[a:b]
            fits = before != UNREACHED
            asked = np.flatnonzero(fits & (piece != UNKNOWN))
            fits[asked] = self.follows(before[asked], piece[asked])
            chosen = a + np.flatnonzero(fits)
            reached, first = np.unique(ends[chosen], return_index=True)
            last[reached], back[reached] = pieces[chosen[first]], starts[chosen[first]]
        last, back = last.tolist(), back.tolist()
        for word, start in zip(words, bounds.tolist()):
            at, ids = start + len(word), []
            while at > start:
                if last[at] == UNKNOWN:
                    ids += [self.byte_ids[b] for b in reversed(text[at - 1].encode())]
                else:
                    ids.append(last[at])
                at = back[at]
            self.known[word] = array("i", reversed(ids)).tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; none for a null or empty one."""
        some, size = [], 0
        for text in texts:
            some.append(text)
            size += len(text or "")
            if size >= SPLIT_CHARS:
                yield from self._encoded(some)
                some, size = [], 0
        yield from self._encoded(some)

    def _encoded(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        whole = [self.processor.normalize(text) if text else "" for text in texts]
        split = [(WORDS if self.mixed.search(text) else PLAIN_WORDS).findall(text) for text in whole]
        del whole
        if len(self.known) > KEPT_WORDS:
            self.older, self.known = self.known, {}
        some, size = [], 0
        for word in sorted(set().union(*split).difference(self.known)):
            if word in self.older:
                self.known[word] = self.older[word]
                continue
            some.append(word)
            size += len(word)
            if size >= INDEXED_CHARS:
                self._learn(some)
                some, size = [], 0
        if some:
            self._learn(some)
        for words in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype="<i4")

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids, without the space that encoding puts first."""
        return b"".join(map(self.octets.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


def codec(path: str) -> PieceCodec:
    """The worker's codec for a file."""
    return kept_in_worker(("pieces", path), lambda: PieceCodec(path))
