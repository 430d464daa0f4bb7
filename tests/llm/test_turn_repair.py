import hashlib
import random
from functools import cache

from pyspark.sql import functions as F

from ridelens.llm import turn_repair
from ridelens.llm.turn_repair import KINDS, BlockTable


@cache
def cheapest(kinds: str, last: str = "", inserted: int = 0) -> tuple[int, str]:
    """Least cost and first edits in the alphabet, by trying every edit of every turn."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
    ways = [(0, "")] if not kinds and last in ("", "a") else []
    if kinds:
        steps = [("D", 2, last)]
        if kinds[0] != "x":
            extra = 5 * kinds[0].isupper()
            steps += [("K", extra, role) for role in after if role == kinds[0].lower()]
            steps += [("R", 1 + extra, role) for role in after if role in "ua"]
        for letter, cost, role in steps:
            rest = cheapest(kinds[1:], role)
            ways.append((cost + rest[0], letter + rest[1]))
    if inserted < 3:
        for role in after:
            if role in "ua":
                rest = cheapest(kinds, role, inserted + 1)
                ways.append((5 + rest[0], "I" + rest[1]))
    return min(ways, default=(10**9, ""))


def test_blocks_find_the_first_cheapest_edits():
    rng = random.Random(7)
    tables = [BlockTable(size) for size in (1, 3, 4)]
    for n in range(600):
        kinds = "".join(rng.choices(KINDS if n % 2 else "suaU", k=rng.randrange(12)))
        for table in tables:
            cost, edits = table.repair(kinds)
            assert (cost, "".join(letter for letter, _, _ in edits)) == cheapest(kinds), kinds


# Made-up conversations with every fault.
ROWS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "user", "Hello?"),
    (1, 2, "assistant", "Hi. "),
    (1, 2, "assistant", "Hi. "),
    (1, 5, "user", "Tell me"),
    (2, None, None, "What?"),
    (2, 3, "tool", "42."),
    (2, 4, "user", None),
    (None, 1, "assistant", "Alone!"),
    (3, 1, "user", " \t\n"),
    (4, 0, "user", "Same?"),
    (4, 1, "assistant", "Yes."),
    (4, 2, "user", "Same?"),
    (4, 3, "assistant", "Yes!" * 100_000),
]


def test_report_on_odd_conversations(spark):
    rows = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string")
    rows = rows.withColumns({name: F.lit("extra") for name in ("copy", "fault", "turns", "cost", "edits", "found")})
    found = {r.conv_id: r for r in turn_repair.repair_report(rows).collect()}
    counts = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in found.items()}
    assert counts == {
        1: (2, 0, 1, 1, 1, 4, "KKKDD"),
        2: (0, 1, 0, 0, 2, 4, "RRD"),
        None: (0, 0, 0, 0, 0, 2, "D"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 0, 1, 0, 0, 4, "KDDK"),
    }
    text = "system:Be kind.\nuser:Hello?\nassistant:Hi. "
    assert found[1].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert found[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    turns = {r.conv_id: r.repaired for r in turn_repair.repair_conversations(rows).collect()}
    assert [tuple(t) for t in turns[2]] == [("user", "What?"), ("assistant", "42.")]
    assert turn_repair.repair_report(rows.limit(0)).count() == 0
