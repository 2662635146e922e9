"""The manifest, the source mix and the repair of conversations against plain Python, on rows made up here."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from doughcast.llm.conversations import Audits, plan_repairs, repair_report, repaired_turns
from doughcast.llm.merkle import fold, manifest, row_digest
from doughcast.llm.mixing import mix_sources

BLANK = "\x20\t\n\x0b\x0c\r"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i : i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def test_row_digest_writes_lengths_in_bytes_and_nulls_as_dashes(spark):
    rows = spark.createDataFrame([(7, "é", None)], "id long, text string, other string")
    assert rows.select(row_digest(["id", "text", "other"])).first()[0] == digest("1:72:é-")


def test_manifest_matches_a_tree_built_in_one_place(spark):
    # One source needs a second superblock; the others have a single leaf, repeated ids and no name.
    ids = [("big", i) for i in range(4_500)] + [("one", 3)] + [(None, 5), (None, 5), (None, None)] + [("", i) for i in range(20)]
    random.Random(1).shuffle(ids)
    rows = spark.createDataFrame([(s, i, f"row {n}") for n, (s, i) in enumerate(ids)], "source string, id long, text string")
    leaf, changed = row_digest(["id", "text"]), row_digest(["id", F.lit("changed")])
    found = manifest(rows, "id", "source", leaf, F.when(F.col("id") % 5 == 0, changed).otherwise(leaf), proofs=True).collect()

    leaves = defaultdict(list)
    for r in rows.select("source", "id", leaf.alias("leaf")).collect():
        leaves[r.source].append((r.id is not None, r.id or 0, r.leaf))
    names = sorted(leaves, key=lambda s: (s is not None, s or ""))
    trees = [levels([leaf for *_, leaf in sorted(leaves[s])]) for s in names]
    top = levels([tree[-1][0] for tree in trees])
    want = {}
    for k, tree in enumerate(trees):
        for i, node in enumerate(tree[0]):
            siblings, part = "", i
            for tower, place in ((tree, i), (top, k)):
                for level in tower[:-1]:
                    run = level[place - place % 16 : place - place % 16 + 16]
                    siblings += "".join(run[: place % 16] + run[place % 16 + 1 :])
                    place //= 16
            want[node] = (tree[-1][0], top[-1][0], digest(siblings))
    assert len(found) == len(ids)
    for r in found:
        assert (r.subroot, r.root, r.proof_sha256) == want[r.leaf]
        assert fold(r.leaf, r.lefts, r.rights) == r.root
        assert r.verified == (r.id is None or r.id % 5 != 0) == (r.folded_root == r.root)


def test_manifest_of_an_empty_table_is_empty(spark):
    rows = spark.createDataFrame([], "id long, source string")
    assert manifest(rows, "id", "source", row_digest(["id"])).count() == 0


def test_mix_comes_near_the_targets_and_repeats_itself(spark):
    draw = random.Random(2)
    docs = [(i, draw.choice(["a", "a", "a", "b", "c", None]), int(draw.lognormvariate(5, 1.2))) for i in range(3_000)]
    docs += [(5_000, "", 0), (5_001, "empty", 0), *docs[:30]]
    df = spark.createDataFrame(docs, "doc_id long, source string, size long")
    found = mix_sources(df).collect()
    assert sorted(map(tuple, mix_sources(df.repartition(5)).collect())) == sorted(map(tuple, found))

    sizes = defaultdict(int)
    for _, source, size in docs:
        sizes[source] += size
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target: dict = {}
    while True:  # fix the sources that would exceed their limit, share the rest out again
        rest = [s for s in names if s not in target]
        level = (1.5 * sum(sizes.values()) - sum(target.values())) / sum(weight[s] for s in rest)
        full = {s: 2 * sizes[s] for s in rest if weight[s] * level >= 2 * sizes[s]}
        if not full:
            target |= {s: weight[s] * level for s in rest}
            break
        target |= full
    by_size = {(sizes[s], round(target[s], 3)): s for s in names if sizes[s]}
    taken = defaultdict(int)
    for r in found:
        assert 0 <= r.copies <= 2
        if r.source_size:
            taken[by_size[r.source_size, round(r.target, 3)]] += r.copies * r.size
    assert len(found) == len(docs)
    for source, words in taken.items():
        assert words == pytest.approx(target[source], rel=0.01)


def test_longer_documents_are_not_always_chosen(spark):
    docs = spark.createDataFrame([(i, "a", 100 + i % 15) for i in range(2_000)], "doc_id long, source string, size long")
    copies = [r.copies for r in mix_sources(docs, share=0.5).collect()]
    assert set(copies) == {0, 1} and sum(copies) == pytest.approx(1_000, rel=0.01)


def test_mix_of_an_empty_table_is_empty(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0


def plain_repair(rows: list[tuple]) -> tuple:
    """Every fault and the least audit of the least cost, with whole strings kept for each place."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        ends = text.strip(BLANK)
        faults.append("b" if not ends else "d" if (role, text) in seen else "" if ends[-1] in ".!?" else "t")
        seen.add((role, text))
    names = {"u": "user", "a": "assistant"}
    best = {"": (0, "", ())}

    def with_inserts(best: dict) -> dict:
        out = dict(best)
        for _ in range(2):
            for place, (cost, audit, turns) in list(out.items()):
                new = "a" if place == "u" else "u"
                option = (cost + 3, audit + "I", (*turns, (names[new], "")))
                out[new] = min(out.get(new, option), option)
        return out

    for (_, role, text), fault in zip(rows, faults):
        found: dict = {}
        for place, (cost, audit, turns) in with_inserts(best).items():
            new, extra, first = "a" if place == "u" else "u", 3 * (fault == "t"), role[:1]
            options = [(place, (cost + 4, audit + "D", turns))]
            if fault not in ("b", "d"):
                options.append((new, (cost + 3 + extra, audit + "R", (*turns, (names[new], text)))))
                if first == new or first == "s" and place == "":
                    options.append((first, (cost + extra, audit + "K", (*turns, (role, text)))))
            for end, option in options:
                found[end] = min(found.get(end, option), option)
        best = found
    cost, audit, turns = min(v for k, v in with_inserts(best).items() if k in ("", "a"))
    numbers = [r[0] for r in rows if r[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *map(faults.count, "bdt"), illegal, cost, audit), turns


def test_repairs_are_the_cheapest_and_least_ones(spark):
    # Made-up turns with every kind of fault; the last conversation spans several blocks.
    draw = random.Random(3)
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "", " "]
    texts = ["Hello there.", "Yes!", "and then", "", " \t", "Why?\n", "No full stop", "…"] + [f"Answer {i}." for i in range(40)]
    rows = []
    for conv_id in range(120):
        turns = [draw.choice([None, *range(9)]) for _ in range(draw.randrange(1, 9))]
        rows += [(conv_id, turn, draw.choice(roles), draw.choice(texts)) for turn in turns]
    rows += rows[:50]
    rows += [(500, i // 2, draw.choice(roles[:9]), draw.choice([f"Part {i}.", f"part {i}"])) for i in range(2_300)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    given = defaultdict(list)
    for conv_id, *row in rows:
        given[conv_id].append(tuple(row))

    plan = plan_repairs(df)
    turns = defaultdict(list)
    for r in repaired_turns(plan).orderBy("conv_id", "block", "place").collect():
        turns[r.conv_id].append((r.role, r.text))
    report = repair_report(plan).collect()
    assert len(report) == len(given)
    for conv_id, *found, written in report:
        want, repaired = plain_repair(given[conv_id])
        assert tuple(found) == want
        assert turns[conv_id] == list(repaired)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))
        assert written == digest("\n".join(f"{role}:{text}" for role, text in repaired))


def test_nulls_and_empty_tables_of_turns(spark):
    schema = "conv_id long, turn long, role string, text string, fault string"
    assert repair_report(plan_repairs(spark.createDataFrame([], schema))).count() == 0
    rows = spark.createDataFrame([(None, None, None, None, "x"), (1, None, None, "Fine.", "x")], schema)
    found = {r.conv_id: (r.blank, r.audit) for r in repair_report(plan_repairs(rows)).collect()}
    assert found == {None: (1, "D"), 1: (0, "D")}


def test_audits_compare_like_their_texts_even_when_hashes_collide():
    draw, audits = random.Random(4), Audits()
    nodes = [0]
    for _ in range(400):
        nodes.append(audits.extend(draw.choice(nodes[-40:]), draw.choice("DIKR")))
    for collide in (False, True):
        if collide:
            audits.hash = [h % 7 for h in audits.hash]
        for _ in range(4_000):
            a, b = draw.choice(nodes), draw.choice(nodes)
            assert audits.less(a, b) == (audits.text(a) < audits.text(b))
