"""Repeated lines, spelling variants and conversation repair against plain Python,
on small tables made up here."""

import hashlib
import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jacquard.llm import conversations, line_dedup, spelling

WHITE = " \t\n\x0b\x0c\r"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    lines = ["All rights reserved.", "  all rights RESERVED.\t", "Home | About | Contact", "short", "", "Ünïcode Ärger hier", "ünïcode Ärger hier",
             "tail line one\r", "tail line one"]
    own = [f"own sentence number {i}" for i in range(200)]
    made = ["\n".join(draw.choice(lines if draw.random() < 0.5 else own) for _ in range(draw.randint(1, 12))) for _ in range(120)]
    return [None, "", "\n", "\n\n", *made, "x" * 100_000, "\n".join(["Home | About | Contact"] * 3_000), "y z " * 5 + "\n" + "x" * 100_000]


@pytest.mark.parametrize("documents, length", [(2, 10), (4, 3)])
def test_repeated_lines(spark, texts, documents, length, monkeypatch):
    monkeypatch.setattr(line_dedup, "FREQUENT", 20)  # some lines take either way
    holders = {}
    for i, text in enumerate(texts):
        for key in {lower(x.strip(WHITE)) for x in (text or "").split("\n")}:
            if len(key) >= length:
                holders.setdefault(key, []).append(i)
    want = []
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        held = [holders.get(lower(x.strip(WHITE)), []) for x in lines]
        kept = [x for x, h in zip(lines, held) if len(h) < documents or h[0] == i]
        want.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, lines string, a int")
    got = line_dedup.drop_repeated_lines(docs, documents, length).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == want
    assert sum(r[3] for r in want) > 50


def test_repeated_lines_of_odd_rows(spark):
    rows = [(1, "the same line\nmore"), (1, "the same line\nmore"), (1, "other\nthe same line"), (None, "the same line"), (2, "a\nthe same line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r)[:2] for r in line_dedup.drop_repeated_lines(docs).collect()]
    assert sorted(got, key=str) == sorted([*rows[:4], (2, "a")], key=str)
    assert line_dedup.drop_repeated_lines(docs.where("false")).count() == 0


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("cell, rows, letters", [(4096, 256, "abé"), (7, 5, "ab"), (40, 16, "abcd")])
def test_spelling_variants(spark, cell, rows, letters, monkeypatch):
    monkeypatch.setattr(spelling, "ROWS", rows)
    draw = random.Random(cell)
    counts = {"".join(draw.choices(letters, k=draw.choice([1, 2, 5, 6, 7, 7, 8, 9]))): int(5 ** draw.uniform(0, 6)) for _ in range(400)}
    counts |= {"a" * 70_000: 900, "a" * 69_999: 6, "a" * 69_998: 5}
    known = {w: n for w, n in counts.items() if len(w) >= 2 and n >= 3}
    want = {}
    for w, n in known.items():
        near = sorted((-known[x], x) for x in known if one_edit(w, x))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        want[w] = (form, n, len(near), form and known[form])
    table = [(w, n - 1, 0) for w, n in counts.items()] + [(w, 1, 0) for w in counts] + [(None, 7, 0), ("abab", None, 0)]
    got = spelling.variants(spark.createDataFrame(table, "word string, n long, edge int"), 2, 3, 5, cell).collect()
    assert {r["word"]: (r["form"], r["n"], r["n_near"], r["form_n"]) for r in got} == want and len(got) == len(want)
    for row in got:
        root = row["word"]
        while want[root][0]:
            root = want[root][0]
        assert row["root"] == root
    assert len([w for w in want.values() if w[0]]) > 20


def test_words_of_texts(spark, texts):
    docs = spark.createDataFrame([(t, i) for i, t in enumerate([*texts, "Straße×2 ÀB-c 😀é"[:13]])], "text string, n int")
    want = Counter(w for (t, _) in docs.collect() for w in re.findall("[a-zÀ-ÿ]+", lower(t or "")))
    assert {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()} == want
    assert spelling.variants(spelling.word_counts(docs.where("false"))).count() == 0
    with pytest.raises(ValueError):
        spelling.variants(spelling.word_counts(docs), ratio=1)


def cheapest(marks):
    """The best edits of a conversation: all ways to each state, turn by turn."""
    add, keep = {0: ("u", 2), 1: ("u", 2), 2: ("a", 3), 3: ("u", 2)}, {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
    ways = {0: (0, "")}
    for mark in [*marks, None]:
        for _ in range(4):
            for state, (cost, edits) in list(ways.items()):
                after = add[state][1]
                ways[after] = min(ways.get(after, (1e9,)), (cost + 2, edits + "I"))
        if mark is None:
            return min(ways[q] for q in (0, 3) if q in ways)
        after, cut = {}, mark.isupper()
        for state, (cost, edits) in ways.items():
            options = [(state, 3, "D")]
            if mark != "-":
                options.append((add[state][1], 2 + cut, "R"))
                options += [(q, 0 + cut, "K") for p, q in keep.get(mark.lower(), {}).items() if p == state]
            for q, more, edit in options:
                after[q] = min(after.get(q, (1e9,)), (cost + more, edits + edit))
        ways = after


def test_repairs_are_the_cheapest():
    draw = random.Random(2)
    some = ["".join(m) for n in range(1, 4) for m in itertools.product("suaoSUAO-", repeat=n)]
    some += ["".join(draw.choices("suuaaaoSUA-", k=draw.randint(4, 60))) for _ in range(500)]
    for marks in some:
        for size in (3, 4096):
            blocks = [marks[i:i + size] for i in range(0, len(marks), size)]
            states = conversations.crossings([[x for s in range(4) for pair in conversations.forward(b, s) for x in pair] for b in blocks])
            edits = [conversations.edits_of(b, *states[i:i + 2], i == len(blocks) - 1) for i, b in enumerate(blocks)]
            assert "".join(e["edit"] for part in edits for e in part) == cheapest(marks)[1]


@pytest.mark.parametrize("block", [3, 4096])
def test_repaired_conversations(spark, block):
    draw, rows = random.Random(4), []
    # Invented turns; some are doubled, blank or cut off.
    for conv in range(60):
        for turn in range(draw.choice([1, 2, 5, 20])):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            rows.append((conv, draw.choice([turn, turn, turn + 3, None]), role, draw.choice(["Yes.", "No", " \t", None, f"Answer {turn}!\n", f"Part {turn}"]), "x"))
    rows += rows[::9]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    got = {r["conv_id"]: r for r in conversations.report(conversations.repair(turns, block=block)).collect()}
    for conv, own in itertools.groupby(sorted(((c, t if t is not None else -1, r or "", x or "") for c, t, r, x, _ in rows)), key=lambda r: r[0]):
        own, seen, marks, faults = list(own), set(), "", Counter()
        for _, _, role, text in own:
            bare = text.strip(WHITE)
            fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
            seen.add((role, text))
            faults[fault] += 1
            letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
            marks += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
        cost, audit = cheapest(marks)
        lines, place, spoken = [], 0, []
        for edit in audit:
            role, text = own[place][2:] if edit != "I" else ("", "")
            place += edit != "I"
            if edit in "IR":
                role = "assistant" if spoken and spoken[-1] == "user" else "user"
            if edit != "D":
                spoken.append(role)
                lines.append(f"{role}:{text}")
        known = {t for _, t, _, _ in own if t >= 0}
        initials = [r[2][:1] for r in own]
        want = {"gaps": max(known) - min(known) + 1 - len(known) if known else 0, "blank": faults["blank"], "duplicate": faults["duplicate"],
                "truncated": faults["truncated"], "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}
        assert {k: got[conv][k] for k in want} == want
        assert re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r in spoken))
    assert conversations.report(conversations.repair(turns.where("false"))).count() == 0
