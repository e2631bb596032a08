"""Repairing the structure of conversations by the cheapest edits, streamed in order of turns.

A sound conversation is empty, or has turns of user and assistant in pairs, after one
system turn at most. Turns are partitioned by conversation and sorted, and a task walks
over them once: for each place in that pattern it knows the least cost to get there.
That state is a few numbers, whatever the length of a conversation. Each turn leaves a
back pointer of two bytes, which goes to the task's disk where a conversation is very
long; followed from the end, they give the edits. The walk needs only a digest and a few marks of
each turn. The texts are shuffled once, when the edits are applied.
"""

from __future__ import annotations

import hashlib
import tempfile
from array import array
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import stored

WHITE_SPACE = " \t\n\u000b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
#: Places in the pattern: start, after the system turn, after a user turn, after an assistant turn.
START, ASKING, ANSWERING, ANSWERED = range(4)
KEPT = ({"s": ASKING, "u": ANSWERING}, {"u": ANSWERING}, {"a": ANSWERED}, {"u": ANSWERING})
#: The role that must come next where none is given, and the place after it.
WANTED = (("user", ANSWERING), ("user", ANSWERING), ("assistant", ANSWERED), ("user", ANSWERING))
#: Inserted turns that complete the pattern from each place.
CLOSING = (0, 2, 1, 0)
IN_ORDER = {"su", "ua", "au"}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
#: Bytes of back pointers held in memory; more go to disk.
POINTER_BYTES = 1 << 24


@cache
def _moves(initial: str, fault: str | None) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits (of equal cost, the first in ASCII order) that take a turn from one place to another."""
    best = {}
    for start in range(4):
        place, inserted = start, ""
        for _ in range(3):
            options = [(DELETE, place)]
            if fault not in (BLANK, DUPLICATE):
                options.append((REROLE, WANTED[place][1]))
                if initial in KEPT[place]:
                    options.append((KEEP, KEPT[place][initial]))
            for edit, end in options:
                edits = inserted + edit
                cost = sum(COST[e] for e in edits) + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
                best[start, end] = min(best.get((start, end), (cost, edits)), (cost, edits))
            place, inserted = WANTED[place][1], inserted + INSERT
    return best


class _Walk:
    """Steps from one state to the next, each worked out once.

    A state holds, for each place that can be reached, the cost above the least one
    and the rank of the edits so far in ASCII order. Edits that took in the same
    turns never begin with one another, so ranks decide between equal costs.
    """

    def __init__(self):
        self.steps: dict[tuple, tuple] = {}
        self.pointers: list[dict[int, tuple[int, str]]] = []

    def step(self, state: tuple, initial: str, fault: str | None) -> tuple[tuple, int, int]:
        """The next state, what the least cost grows by, and the number of the back pointer."""
        key = state, initial if initial in ("s", "u", "a") else "", fault
        if key not in self.steps:
            reached = {}
            for place, (cost, rank) in enumerate(state):
                if cost is None:
                    continue
                for end in range(4):
                    move = _moves(*key[1:]).get((place, end))
                    if move:
                        found = cost + move[0], rank, move[1], place
                        reached[end] = min(reached.get(end, found), found)
            least = min(found[0] for found in reached.values())
            order = sorted(reached, key=lambda end: reached[end][1:3])
            after = tuple((reached[e][0] - least, order.index(e)) if e in reached else (None, None) for e in range(4))
            self.pointers.append({end: (found[3], found[2]) for end, found in reached.items()})
            self.steps[key] = after, least, len(self.pointers) - 1
        return self.steps[key]


_BEGIN = ((0, 0), (None, None), (None, None), (None, None))


class _Conversation:
    """What a task knows of the conversation it walks over."""

    def __init__(self, name: int | None, walk: _Walk):
        self.name, self.walk = name, walk
        self.state, self.cost, self.faults = _BEGIN, 0, dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.first = self.last = self.role = self.same = None
        self.turns = self.illegal = 0
        self.pointers = tempfile.SpooledTemporaryFile(max_size=POINTER_BYTES)

    def add(self, turn: int | None, initial: str, ending: str | None, seen: bool, digest: bytes) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        self.illegal += self.role is not None and self.role + initial not in IN_ORDER
        fault = BLANK if ending == BLANK else DUPLICATE if seen or digest == self.same else ending
        self.role, self.same = initial, digest
        if fault:
            self.faults[fault] += 1
        self.state, more, pointer = self.walk.step(self.state, initial, fault)
        self.cost += more
        self.pointers.write(pointer.to_bytes(2, "little"))

    def audit(self) -> tuple[int, str]:
        """The least cost, and its edits from first to last."""
        ends = [(c + COST[INSERT] * CLOSING[p], rank, p) for p, (c, rank) in enumerate(self.state) if c is not None]
        cost, _, place = min(ends)
        edits = [INSERT * CLOSING[place]]
        at = self.pointers.tell()
        while at:
            size = min(at, 1 << 20)
            at -= size
            self.pointers.seek(at)
            for pointer in reversed(array("H", self.pointers.read(size))):
                place, made = self.walk.pointers[pointer][place]
                edits.append(made)
        return self.cost + cost, "".join(reversed(edits))

    def row(self) -> dict:
        cost, audit = self.audit()
        self.pointers.close()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {"conv_id": self.name, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost, "audit": audit}


PLANS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_PLANS = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in PLANS.split(", ")])


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    walk, now, done = _Walk(), None, []
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "ending", "seen", "digest"))
        for name, turn, initial, ending, seen, digest in zip(*columns):
            if now is None or name != now.name:
                done += [now.row()] if now else []
                now = _Conversation(name, walk)
            if digest is not None:
                now.add(turn, initial, ending, seen, digest)
        if done:
            yield pa.RecordBatch.from_pylist(done, _PLANS)
            done = []
    if now:
        yield pa.RecordBatch.from_pylist([now.row()], _PLANS)


def _place() -> Column:
    """The turn number, with a missing one before all others."""
    return F.coalesce(F.col("turn").cast("decimal(20,0)"), F.lit("-1" + "0" * 19).cast("decimal(20,0)"))


def _digested(turns: DataFrame) -> DataFrame:
    """The columns of a turn, null roles and texts as empty, with what sorts it inside its conversation."""
    named = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    digest = F.unhex(F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text")))
    return named.withColumns({"place": _place(), "digest": digest})


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The cheapest edits that make each conversation sound, and what is wrong with it.

    ``turns`` has ``conv_id, turn, role, text``. A turn is blank if its text has only
    white space, a duplicate if an earlier one has the same role and text, truncated
    if its text doesn't end in ``.``, ``!`` or ``?``; only the first of these counts.
    Edits: keep (free), give another role (2), delete (3; a must for blank turns and
    duplicates), insert an empty turn (2). A truncated turn that stays costs 1 more.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``:
    missing turn numbers, turns by fault, neighbours whose roles don't follow each other,
    and the initials of the edits in order (of equally cheap ones, the first in ASCII order).

    Turns without a number come first; those that share one are in an order that
    depends on their contents alone. Null roles and texts count as empty. Turns without ``conv_id``
    make one conversation. Ids in ``conversations`` (``conv_id``) that have no
    turns get a row of zeros. No turns make no rows.
    """
    digested = _digested(turns)
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    ending = F.when(bare == "", BLANK).when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    marks = digested.select("conv_id", "turn", "place", "digest", F.left("role", F.lit(1)).alias("initial"), ending.alias("ending"))
    said = digested.groupBy(F.col("conv_id").alias("_conv"), F.col("digest").alias("_digest"))
    again = said.agg(F.min("place").alias("_first"), F.max("place").alias("_last")).where("_first < _last")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("digest") == F.col("_digest"))
    marks = marks.join(again, same, "left").withColumn("seen", F.coalesce(F.col("place") > F.col("_first"), F.lit(False)))
    marks = marks.select("conv_id", "turn", "place", "digest", "initial", "ending", "seen")
    if conversations is not None:
        names = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        marks = marks.unionByName(names, allowMissingColumns=True)
    walked = marks.repartition("conv_id").sortWithinPartitions("conv_id", "place", "digest").mapInArrow(_plan, PLANS)
    return stored(walked, "conversation-repairs")


Turn = tuple[int | None, int, str, str]


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[Turn]:
    """The turns of each repaired conversation in order, after a row with position 0 that opens it."""
    name, audit, at, place, position = None, "", 0, START, 0

    def inserted() -> Iterator[Turn]:
        nonlocal at, place, position
        while at < len(audit) and audit[at] == INSERT:
            role, place = WANTED[place]
            at, position = at + 1, position + 1
            yield name, position, role, ""

    for batch in batches:
        for conv, planned, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if planned is not None:
                yield from inserted()
                name, audit, at, place, position = conv, planned, 0, START, 0
                yield name, 0, "", ""
                continue
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit == DELETE:
                continue
            role, place = (role, KEPT[place][role[0]]) if edit == KEEP else WANTED[place]
            position += 1
            yield name, position, role, text
    yield from inserted()


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """All turns in the order in which they were planned, each conversation led by its edits."""
    rows = _digested(turns).select("conv_id", "place", "digest", "role", "text")
    rows = rows.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place", "digest").select("conv_id", "audit", "role", "text")


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    rows, size = [], 0
    for turn in _edited(batches):
        if turn[1]:
            rows.append(turn)
            size += len(turn[3])
        if len(rows) == 10_000 or size > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Apply the edits of :func:`plan_repairs` to the same turns: ``conv_id, position, role, text``.

    Positions count from 1 without gaps. Conversations that end up empty have no rows.
    """
    return _with_plans(turns, plans).mapInArrow(_turns, "conv_id long, position long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, digests, digest = [], [], None
    for name, position, role, text in _edited(batches):
        if position == 0:
            digests += [digest.hexdigest()] if digest else []
            names.append(name)
            digest = hashlib.sha256()
        else:
            digest.update(f"{chr(10) if position > 1 else ''}{role}:{text}".encode())
    if names:
        digests.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(digests)], names=["_conv", "repaired_sha256"])


def with_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``plans`` with ``repaired_sha256``: the SHA-256 of each repaired conversation.

    Its turns are written as ``role:text``, one per line. An empty one has the digest of no text.
    """
    digests = _with_plans(turns, plans).mapInArrow(_digests, "_conv long, repaired_sha256 string")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
