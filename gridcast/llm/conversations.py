"""Repairing the structure of conversations: the cheapest edits after which speakers take turns.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn.  Turns are sorted by
conversation and turn within a partition and streamed through Python, which carries the costs of the few states such a conversation can be
in from one Arrow batch to the next.  Of a long conversation only the edits behind each state are kept, one byte a turn, and they
go to a scratch file when they grow; texts are hashed as they pass.  So a conversation may be far larger than memory.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, BROKEN = 0, 1, 2, 5, 5  # costs; BROKEN is that of a truncated turn that stays
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)

# States: nothing said yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
REPLY = (USER, USER, ASSISTANT, USER)  # who has to speak next, unless the system does
OPENING = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# Edits as single letters that tell the speaker too: K keep, D delete, U and A a new role, i and j an inserted user or assistant turn.
NEW_ROLE, INSERTED = {USER: "U", ASSISTANT: "A"}, {USER: "i", ASSISTANT: "j"}
NAMES = {"U": b"user", "A": b"assistant", "i": b"user", "j": b"assistant"}
EDITS = str.maketrans("UAij", "RRII")

REPORT = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "edits string, repaired_sha256 string")


def choices(state: int, initial: str, fault: int) -> Iterator[tuple[int, int, str]]:
    """``next state, cost, edits`` of all ways to treat one turn, with up to two turns inserted before it."""
    spent, edits = 0, ""
    for _ in range(3):
        yield state, spent + DELETE, edits + "D"
        if fault in (FINE, TRUNCATED):
            kept = spent + (BROKEN if fault == TRUNCATED else 0)
            if (state, initial) in OPENING:
                yield OPENING[state, initial], kept + KEEP, edits + "K"
            yield REPLY[state], kept + REROLE, edits + NEW_ROLE[REPLY[state]]
        state, spent = REPLY[state], spent + INSERT
        edits += INSERTED[state]


class Steps:
    """One turn's effect on all states at once, worked out once for each situation that occurs.

    A situation is, for each state, its cost above the cheapest one and the rank of its edits in ASCII order.  Edits of
    equally many turns are never the beginning of one another, so ranks are all it takes to compare longer ones.
    """

    FIRST = ((0, 0), None, None, None)

    def __init__(self):
        self.known = {}

    def __call__(self, now: tuple, initial: str, fault: int):
        key = now, initial if initial in ("s", "u", "a") else "", fault
        if key not in self.known:
            self.known[key] = self.work_out(*key)
        return self.known[key]

    @staticmethod
    def work_out(now: tuple, initial: str, fault: int):
        """The situation after the turn, the cost all states share, and for each state ``state before, edits``."""
        best = [None] * 4
        for state, held in enumerate(now):
            for after, cost, edits in choices(state, initial, fault) if held else ():
                found = held[0] + cost, held[1], edits.translate(EDITS), state, edits
                if best[after] is None or found < best[after]:
                    best[after] = found
        low = min(b[0] for b in best if b)
        order = sorted((b[1:3], state) for state, b in enumerate(best) if b)
        ranks = {state: rank for rank, (_, state) in enumerate(order)}
        return (tuple(b and (b[0] - low, ranks[state]) for state, b in enumerate(best)), low,
                tuple(b and (b[3], b[4]) for b in best))


class Conversation:
    """What is carried of a conversation from one batch to the next."""

    def __init__(self, conv_id, steps: Steps, memory: int):
        self.conv_id, self.steps = conv_id, steps
        self.now, self.cost = Steps.FIRST, 0
        self.hashes = {START: hashlib.sha256()}
        self.said = {START: False}  # whether a state's repaired text has a line yet
        self.path, self.places = tempfile.SpooledTemporaryFile(max_size=memory), []
        self.faults, self.illegal, self.last = [0] * 4, 0, None
        self.low = self.high = None
        self.turns = 0

    def count(self, turns: list, initials: list, faults: list) -> None:
        for fault in range(4):
            self.faults[fault] += faults.count(fault)
        pairs = zip([self.last, *initials] if self.last is not None else initials, initials if self.last is not None else initials[1:], strict=False)
        self.illegal += sum(p not in {("s", "u"), ("u", "a"), ("a", "u")} for p in pairs)
        self.last = initials[-1]
        for turn in turns:
            if turn is not None and turn != self.high:  # turns come in order
                self.low = turn if self.low is None else self.low
                self.high, self.turns = turn, self.turns + 1

    def add(self, turns: list, initials: list, faults: list, roles: list, texts: list, ends: bool) -> None:
        """The conversation's next turns, which are all that one batch holds of it."""
        self.count(turns, initials, faults)
        behind = []
        for initial, fault in zip(initials, faults, strict=True):
            self.now, cost, back = self.steps(self.now, initial, fault)
            self.cost += cost
            behind.append(back)
        alive = [self.final()[0]] if ends else [s for s, held in enumerate(self.now) if held]
        hashes, said, place = {}, {}, {}
        for end in alive:
            state, edits = end, []
            for back in reversed(behind):
                state, edit = back[state]
                edits.append(edit)
            edits.reverse()
            lines = list(repaired(edits, roles, texts))
            hashes[end], said[end] = self.hashes[state].copy(), self.said[state] or bool(lines)
            hashes[end].update((b"\n" if self.said[state] and lines else b"") + b"\n".join(lines))
            data = "".join(edits).encode()
            place[end] = state, self.path.tell(), len(data)
            self.path.write(data)
        self.hashes, self.said = hashes, said
        self.places.append(place)

    def final(self) -> tuple[int, int, str]:
        """The state to end in, and the cost and edits of the replies missing then."""
        missing = {START: "", SYSTEM: "ij", USER: "j", ASSISTANT: ""}
        state = min((held[0] + INSERT * len(missing[s]), held[1], s) for s, held in enumerate(self.now) if held)[2]
        return state, self.now[state][0] + INSERT * len(missing[state]), missing[state]

    def report(self) -> tuple:
        state, cost, missing = self.final()
        digest = self.hashes[state]
        lines = [NAMES[m] + b":" for m in missing]
        digest.update((b"\n" if self.said[state] and lines else b"") + b"\n".join(lines))
        parts = [missing]
        for place in reversed(self.places):
            state, at, size = place[state]
            self.path.seek(at)
            parts.append(self.path.read(size).decode())
        self.path.close()
        edits = "".join(reversed(parts))
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults[1:], self.illegal, self.cost + cost, edits.translate(EDITS), edits, digest.hexdigest())


def repaired(edits: list[str], roles: list[bytes], texts: list[bytes]) -> Iterator[bytes]:
    """The lines ``role:text`` that are left after the edits of each turn."""
    for edit, role, text in zip(edits, roles, texts, strict=True):
        for inserted in edit[:-1]:
            yield NAMES[inserted] + b":"
        if edit[-1] != "D":
            yield NAMES.get(edit[-1], role) + b":" + text


def in_order() -> list[Column]:
    """Turns in order; those of one number by role and text."""
    return [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]


def judged(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, initial, fault`` of all turns, each conversation in one partition."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"))
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    # Equal texts lie together after this sort; it needs no shuffle of its own.
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", F.xxhash64("text"), "text").orderBy(F.asc_nulls_first("turn")))
    fault = (F.when(last == "", BLANK).when(F.col("seen") > 1, DUPLICATE).when(last.isin(".", "!", "?"), FINE).otherwise(TRUNCATED))
    return (rows.repartition("conv_id").withColumn("seen", seen)
            .select("conv_id", "turn", "role", "text", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")))


def repair(turns: DataFrame, memory: int = 8 << 20) -> DataFrame:
    """One row for each conversation of ``turns(conv_id, turn, role, text)``: its faults and its cheapest repair.

    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault, ``gaps`` the turn numbers missing between the first
    and the last, ``illegal`` the neighbours whose roles do not follow one another.  ``audit`` has the edits in order: K keep, R new
    role, D delete, I insert; of equally cheap ones the first in ASCII order.  ``edits`` tells new roles apart, see ``repaired_turns``.
    Null roles and texts count as one blank, turns without a number come first, and turns without a ``conv_id`` are one
    conversation.  Edits beyond ``memory`` bytes wait in a scratch file of the task.
    """
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, open_one, done = Steps(), None, []

        def reports():
            out = pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in done], schema=schema)
            done.clear()
            return out

        waiting = None  # the last conversation of a batch: only the next batch tells whether it ends there
        for batch in batches:
            if not batch.num_rows:
                continue
            schema = pa.schema([batch.schema.field("conv_id"), *rest])
            ids, numbers, initials, faults = (batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault"))
            roles, texts = (batch.column(c).cast(pa.binary()).to_pylist() for c in ("role", "text"))
            starts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
            if waiting:
                same = open_one.conv_id == ids[0]
                open_one.add(*waiting, ends=not same)
                if not same:
                    done.append(open_one.report())
                    open_one = None
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                if open_one is None:
                    open_one = Conversation(ids[a], steps, memory)
                waiting = [c[a:b] for c in (numbers, initials, faults, roles, texts)]
                if b < len(ids):
                    open_one.add(*waiting, ends=True)
                    done.append(open_one.report())
                    open_one = waiting = None
            if done:
                yield reports()
        if waiting:
            open_one.add(*waiting, ends=True)
            done.append(open_one.report())
            yield reports()

    rest = [pa.field(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    rest += [pa.field(c, pa.string()) for c in ("audit", "edits", "repaired_sha256")]
    rows = judged(turns).sortWithinPartitions(F.asc_nulls_first("conv_id"), *in_order())
    return rows.mapInArrow(stream, REPORT.format(id=turns.schema["conv_id"].dataType.simpleString()))


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` after the edits of ``report``, numbered from 0."""
    numbered = judged(turns).withColumn("at", F.row_number().over(Window.partitionBy("conv_id").orderBy(*in_order())) - 1)
    treated = report.select(F.col("conv_id").alias("id"), F.posexplode(F.regexp_extract_all("edits", F.lit("[ij]*[KDUA]|[ij]+$"), F.lit(0))).alias("n", "edit"))
    pairs = treated.join(numbered, F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("n") == F.col("at")), "left")
    each = pairs.select(F.col("id").alias("conv_id"), "n", "role", "text", F.posexplode(F.split("edit", "")).alias("k", "e")).filter("e NOT IN ('D', '')")
    said = F.when(F.col("e").isin("U", "i"), "user").when(F.col("e").isin("A", "j"), "assistant").otherwise(F.col("role"))
    return each.select("conv_id", (F.row_number().over(Window.partitionBy("conv_id").orderBy("n", "k")) - 1).alias("turn"), said.alias("role"),
                       F.when(F.col("e").isin("i", "j"), "").otherwise(F.col("text")).alias("text"))
