"""Repairing the structure of conversations with as few edits as possible.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. What has been said so far leaves it in one of four
states: nothing yet, after the system, after a user or after an assistant turn. Each
turn can be kept, given another role or deleted, and turns can be inserted before it.

The cheapest repair is found by divide and conquer: costs of reaching each state from
the front and of ending well from each state at the back meet in the middle, the best
crossing is chosen, and both halves are solved in the same way, in linear space. Of
equally cheap repairs, the one whose edits come first in the alphabet wins; so the
forward vectors also rank the edits that lead to each state.

A turn is a single letter to the solver. Conversations are cut into blocks of
``BLOCK`` turns; blocks are summed up side by side, their crossings chosen from the
sums alone, and then solved side by side, so a conversation of any length is spread
over tasks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from jacquard.operators.ranking import number_within_groups
from jacquard.sources.tables import WorkDir

#: Turns of a conversation that are solved at a time.
BLOCK = 4_096
#: Costs of a new role, a deletion, an insertion, and of leaving a cut-off turn in.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
WHITE_SPACE = r"\x20\x09-\x0D"

#: State: the role that can be added to it by an edit, and the state after it.
ADD = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}
_KEEP = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
#: Insertions that end a conversation well from each state.
ENDINGS = ("", "II", "I", "")
_NEVER = 1 << 60


@lru_cache(maxsize=None)
def steps(mark: str) -> tuple[tuple[int, int, int, str], ...]:
    """``(state before, state after, cost, edits)``: the best ways past a turn.

    ``mark`` is the initial of its role, a capital if the turn is cut off, or ``-``
    if it must go. Insertions stand before the turn."""
    left_in = CUT_OFF if mark.isupper() else 0
    best = {}
    for before in range(4):
        state = before
        for inserted in range(4):
            ways = [("D", state, DELETE)]
            if mark != "-":
                ways.append(("R", ADD[state][1], REROLE + left_in))
                if (mark.lower(), state) in _KEEP:
                    ways.append(("K", _KEEP[mark.lower(), state], left_in))
            for edit, after, cost in ways:
                way = (cost + inserted * INSERT, "I" * inserted + edit)
                best[before, after] = min(best.get((before, after), way), way)
            state = ADD[state][1]
    return tuple((before, after, *way) for (before, after), way in best.items())


@lru_cache(maxsize=100_000)
def _forward_step(vector: tuple, mark: str) -> tuple[int, tuple]:
    """The vector after one more turn, without its least cost, and that cost."""
    found = {}
    for before, after, cost, edits in steps(mark):
        way = (vector[before][0] + cost, vector[before][1], edits)
        if vector[before][0] < _NEVER and way < found.get(after, (_NEVER,)):
            found[after] = way
    least = min(way[0] for way in found.values())
    order = sorted(found, key=lambda state: found[state][1:])
    return least, tuple((found[q][0] - least, order.index(q)) if q in found else (_NEVER, 4) for q in range(4))


def forward(marks: str, start: int) -> list[tuple[int, int]]:
    """``(cost, rank)`` of the best edits from state ``start`` to each state. Ranks
    follow the alphabet. No edits are the beginning of others, as all end with a turn."""
    vector, total = tuple((0, 0) if q == start else (_NEVER, 4) for q in range(4)), 0
    for mark in marks:
        least, vector = _forward_step(vector, mark)
        total += least
    return [(cost + total if cost < _NEVER else _NEVER, rank) for cost, rank in vector]


@lru_cache(maxsize=100_000)
def _backward_step(vector: tuple, mark: str) -> tuple[int, tuple]:
    costs = [_NEVER] * 4
    for before, after, cost, _ in steps(mark):
        costs[before] = min(costs[before], vector[after] + cost)
    return min(costs), tuple(c - min(costs) if c < _NEVER else _NEVER for c in costs)


def backward(marks: str, end: int) -> list[int]:
    """Costs of the best edits from each state to state ``end``."""
    vector, total = tuple(0 if q == end else _NEVER for q in range(4)), 0
    for mark in reversed(marks):
        least, vector = _backward_step(vector, mark)
        total += least
    return [min(c + total, _NEVER) for c in vector]


def solve(marks: str, start: int, end: int) -> str:
    """The cheapest edits from one state to another, first in the alphabet."""
    if len(marks) < 2:
        return next((edits for a, b, _, edits in steps(marks) if (a, b) == (start, end)), "") if marks else ""
    half = len(marks) // 2
    reach, rest = forward(marks[:half], start), backward(marks[half:], end)
    crossing = min(range(4), key=lambda q: (reach[q][0] + rest[q], reach[q][1]))
    return solve(marks[:half], start, crossing) + solve(marks[half:], crossing, end)


def crossings(sums: list[list[int]]) -> list[int]:
    """States before the first and after each block of a conversation. A block's sum
    holds ``forward`` from each state: 16 pairs of cost and rank."""
    rest = [[len(e) * INSERT for e in ENDINGS]]
    for block in reversed(sums):
        rest.append([min(min(block[8 * a + 2 * b] + rest[-1][b] for b in range(4)), _NEVER) for a in range(4)])
    states = [0]
    for block, after in zip(sums, rest[-2::-1]):
        own = block[8 * states[-1]:]
        states.append(min(range(4), key=lambda b: (own[2 * b] + after[b], own[2 * b + 1])))
    return states


@F.pandas_udf(ArrayType(LongType()))
def _sum_up(marks: pd.Series) -> pd.Series:
    return marks.map(lru_cache(10_000)(lambda m: [x for start in range(4) for pair in forward(m, start) for x in pair]))


@F.pandas_udf(ArrayType(IntegerType()))
def _cross(sums: pd.Series) -> pd.Series:
    return sums.map(lambda blocks: crossings([list(map(int, b)) for b in blocks]))


def edits_of(marks: str, start: int, end: int, last: bool) -> list[dict]:
    """The edits of a block: letter, new role if any, and the turn's number in it."""
    state, turn, out = start, 0, []
    for edit in solve(marks, start, end) + (ENDINGS[end] if last else ""):
        role, after = ADD[state] if edit in "IR" else (None, state)
        if edit == "K":
            after = _KEEP[marks[turn].lower(), state]
        out.append({"edit": edit, "new_role": role, "turn_no": None if edit == "I" else turn})
        state, turn = after, turn + (edit != "I")
    return out


@F.pandas_udf(ArrayType(StructType().add("edit", "string").add("new_role", "string").add("turn_no", "long")))
def _edits(marks: pd.Series, start: pd.Series, end: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series(list(map(lru_cache(10_000)(edits_of), marks, start, end, last)), dtype=object)


def repair(turns: DataFrame, id_col: str = "conv_id", block: int = BLOCK) -> DataFrame:
    """``(id, step, edit, new_role, role, text, turn, fault)``: for each conversation
    the cheapest edits in order that make it sound, for rows ``(id, turn, role, text)``.

    ``edit`` is K (kept), R (gets ``new_role``), D (deleted) or I (an empty turn of
    ``new_role`` inserted; ``role``, ``text`` and ``turn`` are null). Steps ascend but
    have gaps. Turns are taken by ``turn``, nulls first, equal ones by role and text.
    ``fault`` is ``blank`` for a text of white space, else ``duplicate`` if role and
    text were there before, else ``truncated`` if the text does not end with ``.``,
    ``!`` or ``?``. Blank and duplicate turns always go. Null roles and texts count as
    empty; an unknown role is one that begins with neither s, u nor a. Rows without an
    id form a conversation; other columns are ignored."""
    work = WorkDir(turns.sparkSession, "conversations")
    rows = turns.select(F.col(id_col).alias("conv"), F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = work.store("numbered", number_within_groups(
        rows, ["conv"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "place", start=0))
    hashes = [F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), F.col("text"), F.col("role")).alias("b")]
    first = rows.groupBy("conv", *hashes).agg(F.min("place").alias("place")).select("conv", "place", F.lit(True).alias("new"))
    same = rows["conv"].eqNullSafe(first["conv"]) & (rows["place"] == first["place"])
    blank = ~F.col("text").rlike(f"[^{WHITE_SPACE}]")
    fault = F.when(blank, "blank").when(F.col("new").isNull(), "duplicate").when(
        ~F.col("text").rlike(rf"[.!?][{WHITE_SPACE}]*\z"), "truncated")
    rows = work.store("faults", rows.join(first, same, "left").select(rows["*"], fault.alias("fault")))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    number = F.floor(F.col("place") / block)
    blocks = work.store("blocks", rows.groupBy("conv", number.alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", mark.alias("mark")))).alias("turns")).select(
        "conv", "block", F.array_join("turns.mark", "").alias("marks")))
    summed = blocks.select("conv", "block", _sum_up("marks").alias("sum"))
    states = summed.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("block", "sum"))).alias("blocks")).select(
        "conv", _cross("blocks.sum").alias("states"))
    states = states.select("conv", F.explode(F.transform(F.sequence(F.lit(0), F.size("states") - 2), lambda i: F.struct(
        i.cast("long").alias("block"), F.col("states")[i].alias("start"), F.col("states")[i + 1].alias("end"),
        (i == F.size("states") - 2).alias("last")))).alias("s")).select("conv", "s.*")
    found = blocks.alias("b").join(states.alias("s"), F.expr("b.conv <=> s.conv and b.block = s.block")).select(
        "b.conv", "b.block", F.posexplode(_edits("marks", "start", "end", "last")).alias("no", "e"))
    # No block has more than four edits for a turn and two at its end.
    edits = found.select(F.col("conv").alias("c"), (F.col("block") * (4 * block + 2) + F.col("no")).alias("step"), "e.edit", "e.new_role",
                         (F.col("block") * block + F.col("e.turn_no")).alias("at"))
    joined = edits.join(rows, F.expr("c <=> conv and at = place"), "left")
    return joined.select(F.col("c").alias(id_col), "step", "edit", "new_role", "role", "text", "turn", "fault")


_REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


class _Report:
    """Running figures of one conversation."""

    def __init__(self, conversation):
        self.conversation, self.edits, self.text, self.spoken = conversation, [], hashlib.sha256(), 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.cost, self.before = 0, 0, None
        self.turns, self.first, self.last = 0, None, None

    def add(self, edit, new_role, role, text, turn, fault) -> None:
        self.edits.append(edit)
        if edit != "I":
            if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = role[:1]
            if turn is not None and turn != self.last:
                self.turns, self.last = self.turns + 1, turn
                self.first = turn if self.first is None else self.first
            if fault:
                self.faults[fault] += 1
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (fault == "truncated" and edit != "D") * CUT_OFF
        if edit != "D":
            self.text.update(("\n" * (self.spoken > 0) + f"{new_role or role}:{text or ''}").encode())
            self.spoken += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.text.hexdigest())


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, current = None, None
    for batch in batches:
        done, columns = [], [c.to_pylist() for c in batch.columns]
        names = ["conv", *(c.split()[0] for c in _REPORT.split(", "))]
        for conversation, _, *edit in zip(*columns):
            if current is None or current.conversation != conversation:
                done += [current.row()] if current else []
                current = _Report(conversation)
            current.add(*edit)
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done])
    if current:
        yield pa.RecordBatch.from_pylist([dict(zip(names, current.row()))])


def report(edits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """A row for each conversation in the result of ``repair``: turn numbers missing
    between its first and last one (``gaps``), turns with each fault, neighbours in an
    order of roles that no sound conversation has (``illegal``), the cost and letters
    of its edits, and the SHA-256 of the repaired turns ``role:text``, one on a line.

    A conversation's edits pass through one task in order, and none but its letters
    are held in memory."""
    ordered = edits.select(F.col(id_col).alias("conv"), "step", "edit", "new_role", "role", "text", "turn", "fault")
    ordered = ordered.repartition("conv").sortWithinPartitions("conv", "step")
    kind = edits.schema[id_col].dataType.simpleString()
    return ordered.mapInArrow(_reports, f"conv {kind}, {_REPORT}").withColumnRenamed("conv", id_col)
