"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Turns may be kept, given another role, deleted or
inserted, each at its cost.

The least cost of repairing the rest of a conversation depends on what may come
next, so it is a vector with one entry per state of the grammar.  Less its
smallest entry, only a few dozen such vectors exist.  A table therefore tells
for every block of turns and every vector behind it the vector before it; a
conversation is priced by one lookup per block, from its end.  To find the edits
from the start, each block is expanded turn by turn again.
"""

from __future__ import annotations

from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.functions import arrow_udf

WHITE = " \t\n\x0b\x0c\r"

#: Costs of the edits; keeping a turn is free.  A cut-off turn that stays costs extra.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

#: States: at the start, behind the system turn, behind a user turn, behind an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state behind each turn that a state allows, by the initial of the turn's role.
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: A conversation may end in these states.
COMPLETE = (START, ASSISTANT)

#: Kinds of turns: to be deleted, or by the initial of the role (``o``: any other), in capitals if cut off.
KINDS = "xsuaoSUAO"
#: Turns per block.
BLOCK = 4

#: Roles that turns may be given.
ROLES = {"u": "user", "a": "assistant"}

EDITS = "struct<cost long, edits array<struct<edit string, place int, role string>>>"


def _insertable(state: int) -> str:
    """Initial of the user or assistant turn that ``state`` allows; there is always one."""
    return next(role for role in "ua" if role in NEXT[state])


def _steps(kind: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn of this ``kind`` in ``state``, in alphabetical order: letter, cost, state behind it."""
    steps = [("D", DELETE, state)]
    if kind != "x":
        extra = CUT_OFF * kind.isupper()
        if kind.lower() in NEXT[state]:
            steps.append(("K", extra, NEXT[state][kind.lower()]))
        steps.append(("R", REROLE + extra, NEXT[state][_insertable(state)]))
    return steps


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    """Costs from each state when turns may be inserted first."""
    for _ in NEXT:
        costs = [min(cost, INSERT + costs[NEXT[s][_insertable(s)]]) for s, cost in enumerate(costs)]
    return tuple(costs)


def _before(kind: str, costs: tuple[float, ...]) -> tuple[float, ...]:
    """Costs from each state before a turn, given those behind it."""
    return _with_inserts([min(cost + costs[after] for _, cost, after in _steps(kind, s)) for s in range(len(NEXT))])


class BlockTable:
    """All cost vectors less their smallest entry, and how each block of ``size`` turns changes them."""

    def __init__(self, size: int):
        self.size = size
        end = _with_inserts([0 if s in COMPLETE else np.inf for s in range(len(NEXT))])
        self.vectors = [end]
        numbers, moves = {end: 0}, []
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for kind in KINDS:
                costs = _before(kind, vector)
                least = min(costs)
                reduced = tuple(cost - least for cost in costs)
                if reduced not in numbers:
                    numbers[reduced] = len(self.vectors)
                    self.vectors.append(reduced)
                row.append((numbers[reduced], least))
            moves.append(row)
        one = np.array(moves, np.int64)
        self.one = one[..., 0], one[..., 1]
        self.block = reduce(self._longer, range(size - 1), self.one)

    def _longer(self, table: tuple[np.ndarray, np.ndarray], _: int) -> tuple[np.ndarray, np.ndarray]:
        """The table for blocks with one more turn at their end; a block's number has its first turn's kind as highest digit."""
        after, cost = self.one
        vectors, costs = table[0][after], table[1][after] + cost[..., None]
        # From (vector, last kind, block before it) to (vector, block before it, last kind).
        return tuple(x.transpose(0, 2, 1).reshape(len(self.vectors), -1) for x in (vectors, costs))

    def repair(self, kinds: str) -> tuple[int, list[tuple[str, int | None, str | None]]]:
        """Least cost and edits for the turns' ``kinds``; of equally cheap edits, those first in the alphabet.

        An edit is its letter (D, I, K or R), the number of its turn from 1 (null
        if inserted) and the turn's new role, if any.
        """
        codes = [KINDS.index(kind) for kind in kinds]
        starts = range(0, len(codes), self.size)
        vector, total, behind = 0, 0, []
        for start in reversed(starts):
            behind.append(vector)
            block = codes[start : start + self.size]
            if len(block) == self.size:
                number = reduce(lambda n, code: n * len(KINDS) + code, block)
                total += int(self.block[1][vector, number])
                vector = int(self.block[0][vector, number])
            else:
                for code in reversed(block):
                    total += int(self.one[1][vector, code])
                    vector = int(self.one[0][vector, code])
        total += int(self.vectors[vector][START])

        edits, state = [], START
        for start in starts:
            block = codes[start : start + self.size]
            after = [behind.pop()]
            for code in reversed(block[1:]):
                after.append(int(self.one[0][after[-1], code]))
            for place, (code, vector) in enumerate(zip(block, reversed(after), strict=True), start + 1):
                steps, state = self._edits(code, vector, state)
                edits += [(letter, None if letter == "I" else place, role) for letter, role in steps]
        while self.vectors[0][state]:
            edits.append(("I", None, ROLES[_insertable(state)]))
            state = NEXT[state][_insertable(state)]
        return total, edits

    @cache
    def _edits(self, code: int, vector: int, state: int) -> tuple[list[tuple[str, str | None]], int]:
        """First cheapest edits up to and including a turn, given the vector behind it, and the state after them."""
        kind, behind = KINDS[code], self.vectors[vector]
        before = _before(kind, behind)
        edits = []
        while True:
            added = NEXT[state][_insertable(state)]
            steps = [*_steps(kind, state), ("I", INSERT, added)]
            letter, after = min(
                (letter, after)
                for letter, cost, after in steps
                if cost + (before if letter == "I" else behind)[after] == before[state]
            )
            edits.append((letter, ROLES[_insertable(state)] if letter in "IR" else None))
            state = after
            if letter != "I":
                return edits, state


@cache
def block_table() -> BlockTable:
    """One table per Python worker."""
    return BlockTable(BLOCK)


def cheapest_edits(kinds: pa.Array) -> pa.Array:
    """Cost and edits for each string of turn kinds."""
    found = [block_table().repair(k) for k in kinds.to_pylist()]
    edit = pa.struct([("edit", pa.string()), ("place", pa.int32()), ("role", pa.string())])
    names = ("edit", "place", "role")
    lists = pa.array([[dict(zip(names, e, strict=True)) for e in edits] for _, edits in found], pa.list_(edit))
    return pa.StructArray.from_arrays([pa.array([cost for cost, _ in found], pa.int64()), lists], ["cost", "edits"])


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``turns``, ``cost``, ``edits`` and ``repaired`` for every conversation.

    ``turns`` are the given ones by number, those without one first, equal
    numbers by role and text.  Each has its ``fault``: ``blank``, ``duplicate``
    (role and text as in an earlier turn), ``truncated`` (no full stop, question
    or exclamation mark at the end) or null.  Blank and duplicate turns are
    always deleted.  ``repaired`` lists role and text of the sound conversation.
    A null role or text is empty; rows without ``conv_id`` make one conversation.
    Other columns are left out.  One conversation must fit in one task.
    """
    text = F.coalesce("text", F.lit(""))
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    # Turns are dealt out once, by conversation; both the window and the grouping find them so.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = (
        F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    )
    turn = F.struct("turn", "role", "text", "copy", fault.alias("fault"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def kind(t: Column) -> Column:
        initial = F.substring(t["role"], 1, 1)
        initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
        return F.when(t["fault"].isNull(), initial).when(t["fault"] == "truncated", F.upper(initial)).otherwise("x")

    edits = arrow_udf(cheapest_edits, EDITS)
    found = whole.withColumn("found", edits(F.array_join(F.transform("turns", kind), "")))

    def repaired(e: Column) -> Column:
        given = F.get("turns", e["place"] - 1)
        return F.struct(
            F.coalesce(e["role"], given["role"]).alias("role"), F.coalesce(given["text"], F.lit("")).alias("text")
        )

    kept = F.filter("found.edits", lambda e: e["edit"] != "D")
    return found.select("conv_id", "turns", "found.cost", "found.edits", F.transform(kept, repaired).alias("repaired"))


def repair_report(conversations: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faults, role changes that don't belong, cost and edits, and a hash of the result.

    ``gaps`` counts the numbers missing between the first and the last;
    ``illegal`` the neighbouring turns whose roles can't follow each other;
    ``audit`` holds the edits' letters; ``repaired_sha256`` is that of the
    repaired turns as ``role:text``, joined by line breaks.
    """
    numbers = F.array_compact(F.array_distinct(F.transform("turns", lambda t: t["turn"])))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0))
    initials = F.transform("turns", lambda t: F.substring(t["role"], 1, 1))
    pairs = F.transform(F.sequence(F.lit(1), F.size("turns")), lambda i: F.array_join(F.slice(initials, i, F.lit(2)), ""))
    followed = F.slice(pairs, F.lit(1), F.size("turns") - 1)

    def faulty(name: str) -> Column:
        return F.size(F.filter("turns", lambda t: t["fault"] == name)).cast("long").alias(name)

    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(conversations).select(
        "conv_id",
        gaps.cast("long").alias("gaps"),
        faulty("blank"),
        faulty("duplicate"),
        faulty("truncated"),
        F.size(F.filter(followed, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "cost",
        F.array_join(F.transform("edits", lambda e: e["edit"]), "").alias("audit"),
        F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"),
    )
