"""Conversation repair against a search through all edits.  All turns here are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from gridcast.llm.conversations import repair, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, Fault string, seen int"
WHITE = " \t\n\x0b\x0c\r"


def judge(turns):
    """The first fault of each turn, in order."""
    seen, out = set(), []
    for _, role, text in turns:
        bare = text.strip(WHITE)
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Cost, audit and lines of the best repair, found by trying everything."""
    faults, best = judge(turns), None
    gaps = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    for edits in itertools.product("DKua", repeat=len(turns)):
        for inserts in itertools.product(gaps, repeat=len(turns) + 1):
            cost, audit, roles, lines = 0, "", [], []
            for i, (_, role, text) in enumerate([*turns, (0, "", "")]):
                for new in inserts[i]:
                    cost, audit, roles, lines = cost + 5, audit + "I", [*roles, new], [*lines, f"{new}:"]
                if i == len(turns):
                    break
                edit = edits[i]
                if edit == "D":
                    cost, audit = cost + 2, audit + "D"
                    continue
                cost += (edit != "K") + 5 * (faults[i] == "truncated") + 1000 * (faults[i] in ("blank", "duplicate"))
                role = {"K": role, "u": "user", "a": "assistant"}[edit]
                audit, roles, lines = audit + ("K" if edit == "K" else "R"), [*roles, role], [*lines, f"{role}:{text}"]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r in roles)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, lines
    return best


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_repair_equals_a_search_through_all_edits(spark, tiny_batches):
    rng = random.Random(3)
    rows, plain = [], {}
    for conv in range(25):
        turns = []
        for turn in sorted(rng.sample(range(9), rng.randrange(1, 4))):
            role = rng.choice(["user", "assistant", "system", "user", "assistant", " "])
            turns.append((turn, role, rng.choice(["Yes.", "Why?", "cut of", " ", "", f"No {turn}!", "Fine. \n"])))
        plain[conv] = turns
        rows += [(conv, t, None if r == " " else r, None if x == " " else x, "own", 1) for t, r, x in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    report = repair(turns, memory=3)
    found = {r.conv_id: r for r in report.collect()}
    assert found.keys() == plain.keys()
    kept = {}
    for r in repaired_turns(turns, report).collect():
        kept.setdefault(r.conv_id, {})[r.turn] = f"{r.role}:{r.text}"
    for conv, turns in plain.items():
        r, faults, numbers = found[conv], judge(turns), [t for t, _, _ in turns]
        cost, audit, lines = cheapest(turns)
        assert (r.cost, r.audit) == (cost, audit), turns
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest(), turns
        assert [kept.get(conv, {})[i] for i in range(len(kept.get(conv, {})))] == lines
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.gaps == numbers[-1] - numbers[0] + 1 - len(numbers)
        initials = [role[0] for _, role, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))


def test_a_long_conversation_passes_through_many_batches(spark):
    """Fifty thousand turns: alternating speakers, every tenth turn said by the wrong one."""
    n = 50_000
    rows = spark.range(n).selectExpr("7L AS conv_id", "id AS turn", "IF((id % 2 = 0) = (id % 10 != 4), 'user', 'assistant') AS role",
                                     "concat('Turn ', id, '.') AS text")
    r = repair(rows, memory=1000).first()
    assert (r.gaps, r.blank, r.duplicate, r.truncated) == (0, 0, 0, 0)
    assert r.audit == "".join("R" if i % 10 == 4 else "K" for i in range(n))
    lines = [f"{'assistant' if i % 2 else 'user'}:Turn {i}." for i in range(n)]
    assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_odd_conversations(spark):
    """Turns without a number come first, repeated rows are duplicates, and no turns give no rows."""
    rows = [(1, None, "user", "First."), (1, 0, "assistant", "Second."), (None, 5, "user", "Alone."), (2, 3, "user", "Twice."), (2, 3, "user", "Twice."), (3, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.cost, r.audit) for r in repair(turns).collect()}
    assert found == {1: (0, 0, 0, 0, "KK"), None: (0, 0, 0, 2, "D"), 2: (0, 0, 1, 4, "DD"), 3: (0, 1, 0, 2, "D")}
    assert repair(turns.limit(0)).count() == 0
