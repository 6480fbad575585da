"""Repair the turn structure of chat transcripts with as few edits as possible.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user's and an assistant's turn. The cheapest edits are found by
dynamic programming over the turns in order, with one state for each role that
may stand last. The edits that lead to a state are a linked list whose front is
shared with other states. Between equally cheap lists the first in ASCII order
is taken: their longest common prefix is found through ancestors at distances
of powers of two, whose rolling hashes are compared.

Conversations arrive sorted and are read as a stream. A task holds no texts but
those of one batch, so the length of a conversation is bounded only by its list
of edits, one character a turn.
"""

from __future__ import annotations

import hashlib
import os.path
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from staffbook.llm.batches import slices
from staffbook.llm.workers import map_arrow

WHITE_SPACE = " \t\n\v\f\r"
# The role initial that may follow each state; the states are "" at the start, or the last initial.
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1
# Edits after which the part that all states share is written out and forgotten.
SETTLE_AFTER = 10_000

REPORT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string,"
    " repaired_sha256 string"
)


class Edit:
    """One edit at the end of a list that may be shared."""

    __slots__ = ("letter", "depth", "hash", "up")

    def __init__(self, parent: Edit | None, letter: str):
        self.letter = letter
        self.depth = parent.depth + 1 if parent else 0
        self.hash = (parent.hash * HASH_BASE + ord(letter)) % HASH_PRIME if parent else 0
        # The ancestors 1, 2, 4, ... edits back.
        self.up = [parent] if parent else []
        while self.up and len(self.up[-1].up) >= len(self.up):
            self.up.append(self.up[-1].up[len(self.up) - 1])

    def text(self) -> str:
        letters, edit = [], self
        while edit.up:
            letters.append(edit.letter)
            edit = edit.up[0]
        return "".join(reversed(letters))


def _cut(edit: Edit, depth: int) -> Edit:
    while edit.depth > depth:
        edit = edit.up[min(len(edit.up), (edit.depth - depth).bit_length()) - 1]
    return edit


def before(a: Edit, b: Edit) -> bool:
    """Whether the list ending in ``a`` comes before that ending in ``b`` in ASCII order."""
    depth = min(a.depth, b.depth)
    x, y = _cut(a, depth), _cut(b, depth)
    if x.hash != y.hash:
        for k in reversed(range(len(x.up))):
            if k < len(x.up) and x.up[k].hash != y.up[k].hash:
                x, y = x.up[k], y.up[k]
        if x.up[0] is y.up[0]:
            return x.letter < y.letter
    # Equal hashes of separate lists may be a collision.
    return a.text() < b.text()


class Conversation:
    """The cheapest repairs of the turns added so far, one for each state."""

    def __init__(self):
        self.settled: list[str] = []
        self.settle_at = SETTLE_AFTER
        # Each state's cost, edits and digest of the repaired turns.
        self.states = {"": (0, Edit(None, ""), hashlib.sha256())}
        self._insert()
        self.first = self.last = self.initial = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def _offer(self, to: dict, state: str, came: str, letter: str, cost: int, turn: bytes | None = None) -> None:
        total = self.states[came][0] + cost
        held = to.get(state)
        if held is None or total <= held[0]:
            edit = Edit(self.states[came][1], letter)
            if held is None or total < held[0] or before(edit, held[1]):
                to[state] = (total, edit, came, turn)

    def _digest(self, came: str, turn: bytes | None):
        digest = self.states[came][2]
        if turn is not None:
            digest = digest.copy()
            digest.update(b"\n" + turn if came else turn)
        return digest

    def _insert(self) -> None:
        """Let missing turns be put in after the last one."""
        for state in "ua":
            to = {state: (*self.states[state][:2], None, None)} if state in self.states else {}
            for came in list(self.states):
                if (came, state) in FOLLOWS:
                    self._offer(to, state, came, "I", INSERT, f"{ROLES[state]}:".encode())
            if state in to and to[state][2] is not None:
                cost, edit, came, turn = to[state]
                self.states[state] = (cost, edit, self._digest(came, turn))

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        """Add the next turn; ``seen`` tells whether an earlier one has the same role and text."""
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        end = text.rstrip(WHITE_SPACE)[-1:]
        useless = not end or seen
        cut = not useless and end not in ".!?"
        self.blank += not end
        self.duplicate += bool(end) and seen
        self.truncated += cut

        to: dict[str, tuple] = {}
        for state in self.states:
            self._offer(to, state, state, "D", DELETE)
            if useless:
                continue
            if (state, initial) in FOLLOWS:
                self._offer(to, initial, state, "K", TRUNCATED * cut, f"{role}:{text}".encode())
            for other, name in ROLES.items():
                if (state, other) in FOLLOWS:
                    self._offer(to, other, state, "R", REROLE + TRUNCATED * cut, f"{name}:{text}".encode())
        self.states = {s: (cost, edit, self._digest(came, body)) for s, (cost, edit, came, body) in to.items()}
        self._insert()
        self._prune()
        if self.states["a"][1].depth > self.settle_at:
            self._settle()

    def _prune(self) -> None:
        """Drop states that cannot lead to the cheapest edits any more.

        Whatever follows a leading system turn may also follow an assistant's, and
        what follows the start may too, if a system turn in it is deleted.
        """
        least = self.states["a"][0]
        for state, more in (("s", 0), ("", DELETE)):
            if state in self.states and self.states[state][0] > least + more:
                del self.states[state]

    def _settle(self) -> None:
        """Write out the edits that all states share, and keep the rest in new lists."""
        lists = {state: edit.text() for state, (_, edit, _) in self.states.items()}
        shared = os.path.commonprefix(list(lists.values()))
        self.settled.append(shared)
        edits = {"": Edit(None, "")}
        for state, letters in lists.items():
            rest = letters[len(shared):]
            for n in range(1, len(rest) + 1):
                if rest[:n] not in edits:
                    edits[rest[:n]] = Edit(edits[rest[:n - 1]], rest[n - 1])
            cost, _, digest = self.states[state]
            self.states[state] = (cost, edits[rest], digest)
        self.settle_at = max(SETTLE_AFTER, 2 * self.states["a"][1].depth)

    def report(self) -> tuple:
        """The values of ``REPORT``."""
        cost, edit, digest = self.states["a"]
        empty = self.states.get("")
        if empty and (empty[0] < cost or empty[0] == cost and before(empty[1], edit)):
            cost, edit, digest = empty
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost,
                "".join(self.settled) + edit.text(), digest.hexdigest())


def _ordered(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    return turns.select(
        F.col(key).alias("_key"), F.col(turn).cast("bigint").alias("_turn"),
        F.coalesce(F.col(role), F.lit("")).alias("_role"), F.coalesce(F.col(text), F.lit("")).alias("_text"))


def plan_repairs(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Faults of each conversation and the cheapest edits that make it well-formed.

    Turns are taken in order of ``turn``, missing numbers first, then role and
    text. A turn is blank (white space only), else a duplicate (role and text
    seen earlier), else truncated (no sentence end). ``audit`` has one letter an
    edit: K keeps a turn; R gives it the role user or assistant (cost 2); D
    deletes it (3), which blank turns and duplicates require; I inserts an empty
    turn (2). Each truncated turn that stays adds 1.

    Returns the key and the columns of ``REPORT``, one row for each conversation:
    missing turn numbers (``gaps``), turns by fault, neighbours whose roles may
    not follow each other (``illegal``), and the digest of the repaired turns, as
    ``role:text`` lines. Null roles and texts count as empty; rows without a key
    are one conversation; other columns are ignored; an empty table gives no rows.
    """
    order = ["_key", "_turn", "_role", "_text", "_seen"]
    seen = F.row_number().over(Window.partitionBy("_key", "_role", "_text").orderBy("_turn")) > 1
    # One shuffle: both sorts below work within its partitions.
    rows = _ordered(turns, key, turn, role, text).repartition("_key").withColumn("_seen", seen).sortWithinPartitions(*order)
    result = StructType([StructField(key, turns.schema[key].dataType), *StructType.fromDDL(REPORT)])
    schema = turns.sparkSession.createDataFrame([], result).toArrow().schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush():
            columns = zip(*done)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        current, name, done = None, None, []
        for batch in slices(batches, "_text"):
            for this, *values in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or this != name:
                    if current is not None:
                        done.append((name, *current.report()))
                    current, name = Conversation(), this
                current.add(*values)
            if len(done) > 1_000:
                yield flush()
                done = []
        if current is not None:
            done.append((name, *current.report()))
            yield flush()

    return map_arrow(rows, scan, result)


def repaired_turns(turns: DataFrame, plans: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """The turns of all conversations after the edits that ``plan_repairs`` gave for them.

    Returns the key, ``place`` (from 1), role and text. The edits are joined to
    the turns one by one, so a long conversation is spread over many tasks.
    """
    in_order = Window.partitionBy("_key").orderBy("_turn", "_role", "_text")
    rows = _ordered(turns, key, turn, role, text).withColumn("_row", F.row_number().over(in_order))
    by_edit = Window.partitionBy("_owner").orderBy("_at")
    edits = (
        plans.select(F.col(key).alias("_owner"), F.posexplode(F.split("audit", "")).alias("_at", "_edit"))
        .filter("_edit <> ''")
        .withColumn("_number", F.sum(F.when(F.col("_edit") != "I", 1).otherwise(0)).over(by_edit))
        .filter("_edit <> 'D'")
        .withColumn("place", F.row_number().over(by_edit))
        .withColumn("_after", F.count("*").over(Window.partitionBy("_owner")) - F.col("place"))
    )
    found = edits.join(
        rows, F.col("_owner").eqNullSafe(F.col("_key")) & (F.col("_number") == F.col("_row")) & (F.col("_edit") != "I"), "left")
    # Users and assistants alternate, and an assistant comes last.
    named = F.when(F.col("_edit") == "K", F.col("_role")).when(F.col("_after") % 2 == 0, "assistant").otherwise("user")
    return found.select(
        F.col("_owner").alias(key), "place", named.alias(role), F.coalesce("_text", F.lit("")).alias(text))
