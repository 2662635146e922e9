"""Repair the structure of conversations with the cheapest list of edits.

A conversation should be empty, or an optional system turn followed by pairs of user and
assistant turns. Blank and repeated rows have to go; rows that break off cost extra to keep. An
audit is one letter for each edit, in order: (K)eep a row, (R)erole it to user or
assistant, (D)elete it, or (I)nsert an empty turn. Of equally cheap audits, the least in ASCII order wins.

Rows are sorted across tasks and cut into blocks, so that a conversation of any length is spread
out. For a block, the cheapest audits are found from each place in the structure to each other one. A
short summary of every block then settles which of these audits a conversation uses.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doughcast.session import materialize

# Where a conversation stands: nothing yet, after its system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = PLACES = range(4)
INSERT, REROLE, DELETE, CUT_OFF = 3, 3, 4, 3
# A turn's role by the letter it starts with: the place it leads to, and those it may follow.
TURNS = {"s": (SYSTEM, (START,)), "u": (USER, (START, SYSTEM, ASSISTANT)), "a": (ASSISTANT, (USER,))}
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # what an inserted or changed turn becomes
LEGAL = ("su", "ua", "au")
BLOCK_ROWS, BLOCK_CHARS = 1_000, 4_000_000
PRIME, BASE = (1 << 61) - 1, 1_000_003


class Audits:
    """Many lists of edits that share their beginnings: each is a node that continues another.

    A node knows its ancestors 1, 2, 4, ... edits back and a rolling hash of all its edits. Two audits are
    compared at the end of their longest common beginning, which a search over those ancestors finds.
    """

    def __init__(self) -> None:
        self.edit, self.length, self.hash = [""], [0], [0]
        self.back: list[list[int]] = [[]]
        self.equal: set[tuple[int, int]] = set()

    def extend(self, node: int, edit: str) -> int:
        back = [node]
        while len(back) <= len(self.back[back[-1]]):
            back.append(self.back[back[-1]][len(back) - 1])
        self.edit.append(edit)
        self.length.append(self.length[node] + 1)
        self.hash.append((self.hash[node] * BASE + ord(edit)) % PRIME)
        self.back.append(back)
        return len(self.edit) - 1

    def _at(self, node: int, length: int) -> int:
        """The beginning of an audit with this many edits."""
        while extra := self.length[node] - length:
            node = self.back[node][extra.bit_length() - 1]
        return node

    def _same(self, a: int, b: int) -> bool:
        """Whether two audits of one length and hash are truly equal."""
        walked = []
        while a != b and (a, b) not in self.equal:
            if self.edit[a] != self.edit[b]:
                return False
            walked.append((a, b))
            a, b = self.back[a][0], self.back[b][0]
        self.equal.update(walked)
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether audit ``a`` comes before ``b``."""
        length = min(self.length[a], self.length[b])
        x, y = self._at(a, length), self._at(b, length)
        if self.hash[x] == self.hash[y]:
            return self.length[a] < self.length[b] if self._same(x, y) else self.text(a) < self.text(b)
        for step in reversed(range(len(self.back[x]))):
            if step < len(self.back[x]) and self.hash[self.back[x][step]] != self.hash[self.back[y][step]]:
                x, y = self.back[x][step], self.back[y][step]
        if not self._same(self.back[x][0], self.back[y][0]):
            return self.text(a) < self.text(b)
        return self.edit[x] < self.edit[y]

    def text(self, node: int) -> str:
        edits = []
        while node:
            edits.append(self.edit[node])
            node = self.back[node][0]
        return "".join(reversed(edits))


@lru_cache(maxsize=20_000)
def _cheapest(rows: str, start: int) -> dict[int, tuple[int, str]]:
    """The cost and text of the best audit of some rows from one place to each place it can reach.

    ``rows`` has one letter a row: ``d`` must go, else the role (``x``: none that may stay), in capitals if
    it breaks off. Turns are inserted before the row that they precede, so no audit ends in an insert. Two audits
    of the same rows therefore never continue one another, and the best one stays the best whatever follows.
    """
    audits = Audits()
    best = {start: (0, 0)}
    for row in rows:
        ready: dict[int, list[tuple[int, int]]] = {place: [] for place in PLACES}
        for place, (cost, node) in best.items():
            ready[place].append((cost, node))
            for _ in range(2):  # a third insert would only repeat a place
                place, cost, node = NEXT[place], cost + INSERT, audits.extend(node, "I")
                ready[place].append((cost, node))
        found: dict[int, tuple[int, int]] = {}

        def offer(place: int, cost: int, node: int) -> None:
            held = found.get(place)
            if held is None or cost < held[0] or cost == held[0] and audits.less(node, held[1]):
                found[place] = (cost, node)

        extra = CUT_OFF if row.isupper() else 0
        kept, after = TURNS.get(row.lower(), (None, ()))
        for place, options in ready.items():
            for cost, node in options:
                offer(place, cost + DELETE, audits.extend(node, "D"))
                if row != "d":
                    offer(NEXT[place], cost + REROLE + extra, audits.extend(node, "R"))
                if place in after:
                    offer(kept, cost + extra, audits.extend(node, "K"))
        best = found
    return {place: (cost, audits.text(node)) for place, (cost, node) in best.items()}


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
CHOICE = f"block long, start int, end int, tail string, last boolean, {REPORT}"
TURN = "conv_id long, block long, place int, role string, text string"
BLOCK = (
    "conv_id long, block long, counts array<long>, initials string, first_turn long, last_turn long, turns long, "
    "costs array<int>, ranks array<int>, audits array<string>, roles array<string>, texts array<string>"
)


def _faults(rows: DataFrame) -> DataFrame:
    """Each row with its first fault, and ``copy``, which tells repeats of a row apart."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = rows.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))
    at = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn"))  # nulls first
    repeated = rows.groupBy("conv_id", "role", "digest").agg(F.min(at).alias("first"), F.count("*").alias("times")).where("times > 1")
    repeated = repeated.toDF("in", "as", "of", "first", "times")
    same = F.col("conv_id").eqNullSafe(F.col("in")) & (F.col("role") == F.col("as")) & (F.col("digest") == F.col("of"))
    # Equal rows are counted before the shuffle and dealt out again after it.
    counted = rows.groupBy("conv_id", "turn", "role", "text", "digest").agg(F.count("*").alias("copies"))
    found = counted.join(repeated, same, "left").withColumn("later", F.coalesce(at > F.col("first"), F.lit(False)))
    each = F.lit(1000).cast("long")  # repeats dealt out at once, so that no array grows with their number
    found = found.withColumn("from", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"), each)))
    found = found.withColumn("copy", F.explode(F.sequence(F.col("from"), F.least("copies", F.col("from") + each - 1))))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("later") | (F.col("copy") > 1), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return found.select("conv_id", "turn", "role", "text", "copy", fault.alias("fault"))


def _summary(conv_id: int, block: int, rows: list[tuple]) -> tuple:
    """One block: its faults, its ends, and the best audits from each place to each other one."""
    turns, roles, texts, faults = zip(*rows)
    initials = "".join(role[0] if role[:1] in TURNS else "x" for role in roles)
    letters = "".join(
        "d" if fault in ("blank", "duplicate") else letter.upper() if fault else letter for letter, fault in zip(initials, faults)
    )
    illegal = sum(initials[i : i + 2] not in LEGAL for i in range(len(initials) - 1))
    known = [turn for turn in turns if turn is not None]
    costs, ranks, audits = [], [], []
    for start in PLACES:
        found = _cheapest(letters, start)
        order = sorted(audit for _, audit in found.values())
        for end in PLACES:
            cost, audit = found.get(end, (None, None))
            costs.append(cost)
            audits.append(audit)
            ranks.append(None if audit is None else order.index(audit))
    return (
        conv_id, block, [*map(faults.count, ("blank", "duplicate", "truncated")), illegal], initials[0] + initials[-1],
        known[0] if known else None, known[-1] if known else None, len(set(known)), costs, ranks, audits, list(roles), list(texts),
    )


ARROW = {
    "long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(),
    "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string()),
}


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _rows(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in _names(schema)]
    types = [ARROW[field.split()[1]] for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=_names(schema))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 33
    done, held, chars, of = [], [], 0, None
    for conv_id, *row in _rows(batches, ["conv_id", "turn", "role", "text", "fault"]):
        if held and (conv_id != of or len(held) == BLOCK_ROWS or chars > BLOCK_CHARS):
            done.append(_summary(of, number, held))
            number, held = number + 1, []
            if len(done) == BLOCK_ROWS or chars > BLOCK_CHARS:
                yield _batch(done, BLOCK)
                done, chars = [], 0
        of = conv_id
        held.append(tuple(row))
        chars += len(row[2])
    if held:
        done.append(_summary(of, number, held))
    yield _batch(done, BLOCK)


class _Conversation:
    """Goes through the block summaries of one conversation and then tells which audits to use."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.best = {START: (0, 0)}  # the cost up to here, and the rank of the audit among those to other places
        self.blocks: list[int] = []
        self.came = bytearray()  # for each block and place after it, the place before it
        self.counts = [0, 0, 0, 0]
        self.initial = ""
        self.first = self.last = None
        self.turns = 0

    def add(self, block: int, counts: list[int], initials: str, first: int | None, last: int | None, turns: int, costs, ranks) -> None:
        found: dict[int, tuple[int, tuple[int, int], int]] = {}
        for place, (cost, rank) in self.best.items():
            for end in PLACES:
                more, inner = costs[4 * place + end], ranks[4 * place + end]
                if more is not None:
                    option = (cost + more, (rank, inner), place)
                    found[end] = min(found.get(end, option), option)
        order = sorted(rank for _, rank, _ in found.values())
        self.best = {end: (cost, order.index(rank)) for end, (cost, rank, _) in found.items()}
        self.blocks.append(block)
        self.came += bytes(found[end][2] if end in found else 0 for end in PLACES)
        self.counts = [a + b for a, b in zip(self.counts, counts)]
        if self.initial and self.initial + initials[0] not in LEGAL:
            self.counts[3] += 1
        self.initial = initials[1]
        if first is not None:
            self.turns += turns - (self.last == first)
            self.first, self.last = first if self.first is None else self.first, last

    def choices(self) -> list[tuple]:
        """For each block, where it starts and ends, the inserts after it, and the report on the whole conversation."""
        tails = {START: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}
        cost, _, end = min((cost + INSERT * len(tails[place]), rank, place) for place, (cost, rank) in self.best.items())
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        tail, out = tails[end], []
        for i in reversed(range(len(self.blocks))):
            start = self.came[4 * i + end]
            out.append((self.blocks[i], start, end, tail, i == len(self.blocks) - 1, gaps, *self.counts, cost))
            tail, end = "", start
        return out


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, done = None, []
    for conv_id, *summary in _rows(batches, ["conv_id", "block", "counts", "initials", "first_turn", "last_turn", "turns", "costs", "ranks"]):
        if now is None or now.conv_id != conv_id:
            done += now.choices() if now else []
            now = _Conversation(conv_id)
            if len(done) >= BLOCK_ROWS:
                yield _batch(done, CHOICE)
                done = []
        now.add(*summary)
    yield _batch(done + (now.choices() if now else []), CHOICE)


def plan_repairs(rows: DataFrame) -> DataFrame:
    """Blocks of rows of (conv_id, turn, role, text), each with the edits that repair it.

    Rows are taken by turn, nulls first; rows of one turn by role, then text. A null role or text counts as one
    space, a null conv_id as a conversation. A row that repeats the role and text of an earlier one of its
    conversation is a duplicate. An empty table gives no blocks. The result feeds
    :func:`repaired_turns` and :func:`repair_report`.
    """
    spark = rows.sparkSession
    order = ["conv_id", "turn", "role", "text", "copy"]
    blocks = _faults(rows).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocks, BLOCK)
    blocks = materialize(spark, blocks, "blocks")
    summaries = blocks.drop("audits", "roles", "texts").repartition("conv_id").sortWithinPartitions("conv_id", "block")
    choices = summaries.mapInArrow(_choose, CHOICE)
    edits = F.concat(F.element_at("audits", 4 * F.col("start") + F.col("end") + 1), "tail")
    columns = ["conv_id", "block", "roles", "texts", "start", edits.alias("edits"), "last"]
    return blocks.join(choices, "block").select(*columns, *_names(REPORT))


def _apply(start: int, edits: str, roles: list[str], texts: list[str]) -> Iterator[tuple[str, str]]:
    """The repaired turns of a block."""
    place, rows = start, zip(roles, texts)
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(rows)
        if edit == "K":
            place = TURNS[role[0]][0]
            yield role, text
        elif edit != "D":
            place = NEXT[place]
            yield "user" if place == USER else "assistant", text


def repaired_turns(plan: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, block and place (together the order of turns), role and text."""

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, block, *rest in _rows(batches, ["conv_id", "block", "start", "edits", "roles", "texts"]):
            yield _batch([(conv_id, block, i, *turn) for i, turn in enumerate(_apply(*rest))], TURN)

    return plan.mapInArrow(turns, TURN)


def repair_report(plan: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost and audit of its repair, and a digest of the result.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours in the wrong order; ``repaired_sha256`` is over
    the repaired turns as ``role:text`` lines. Conversations pass block by block, so no task holds a whole one.
    """
    schema = f"conv_id long, {REPORT}, audit string, repaired_sha256 string"

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, digest, lines = [], hashlib.sha256(), 0
        for batch in batches:
            done = []
            columns = ["conv_id", "start", "edits", "roles", "texts", "last", *_names(REPORT)]
            for conv_id, start, edits, roles, texts, last, *numbers in _rows(iter([batch]), columns):
                audit.append(edits)
                for role, text in _apply(start, edits, roles, texts):
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
                if last:
                    done.append((conv_id, *numbers, "".join(audit), digest.hexdigest()))
                    audit, digest, lines = [], hashlib.sha256(), 0
            yield _batch(done, schema)

    ordered = plan.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return ordered.mapInArrow(report, schema)
