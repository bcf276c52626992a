"""Repairs the structure of conversations with the fewest and cheapest edits.

A repaired conversation is empty or has an optional system turn first, then user and assistant
turns in alternation that end with the assistant.  Turns can be kept, given another role or
deleted, and empty turns inserted.  The cheapest edits are searched with the Viterbi algorithm
over what the next turn may be.  Its survivors, the best edits that lead to each state, form a
tree of back pointers in which each node counts its branches.  As soon as all survivors have an
ancestor in common, the edits up to there are final: they leave memory, and only the part that
is still open is kept.  Survivors that cost the same are compared by that whole open part.

A conversation's turns pass through one task in order, but never lie there together; sorting
spills to disk.

Defined results: null roles and texts count as empty ones; turns without a number come first;
turns with equal numbers are ordered by role and text; rows without a conversation id belong to
one conversation without id; repeated rows are duplicates; other columns are dropped; an empty
table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What an undeleted turn with a cut-off text costs besides.
TRUNCATED_COST = 3
#: What may follow when nothing is left yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: State after a turn whose role has this initial, by the state before it.
NEXT = {("s", START): SYSTEM, **{("u", s): USER for s in (START, SYSTEM, ASSISTANT)}, ("a", USER): ASSISTANT}
#: Any state can go on like any other for this much more, so costlier survivors can't win.
MOST_DETOUR = 7
ROWS_AT_ONCE = 5000
#: Characters that leave a text blank.
BLANKS = " \t\n\v\f\r"

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
EDITS = "conv_id long, turn long, given_role string, fault string, edit string, cost int, role string, text string"
EDITS_SCHEMA = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("given_role", pa.string()), ("fault", pa.string()),
                          ("edit", pa.string()), ("cost", pa.int32()), ("role", pa.string()), ("text", pa.string())])


def inserted(state: int) -> int:
    """The state after an inserted turn."""
    return ASSISTANT if state == USER else USER


def ways(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, edits) of all ways past a turn, insertions before it
    included.  An insertion before a deletion never comes first among equals, so none is tried."""
    out = [(state, state, COSTS[DELETE], DELETE) for state in range(4)]
    if fault in (BLANK, DUPLICATE):
        return out
    extra = TRUNCATED_COST * (fault == TRUNCATED)
    for before in range(4):
        state = before
        for n in range(3):
            cost = n * COSTS[INSERT] + extra
            if (initial, state) in NEXT:
                out.append((before, NEXT[initial, state], cost, INSERT * n + KEEP))
            out.append((before, inserted(state), cost + COSTS[REROLE], INSERT * n + REROLE))
            state = inserted(state)
    return out


WAYS = {(initial, fault): ways(initial, fault) for initial in ("s", "u", "a", "") for fault in (None, BLANK, DUPLICATE, TRUNCATED)}


class Node:
    """Edits at one turn; ``branches`` counts the nodes and survivors that go on from here."""

    __slots__ = ("parent", "edits", "branches")

    def __init__(self, parent: Node | None, edits: str):
        self.parent, self.edits, self.branches = parent, edits, 0
        if parent:
            parent.branches += 1


def comes_first(a: tuple[Node, str], b: tuple[Node, str]) -> bool:
    """Whether the edits that end with ``a`` (node, next edits) sort before those with ``b``.

    Both cover the same turns, so the edits right after their last common node decide."""
    (a, first), (b, second) = a, b
    while a is not b:
        first, second, a, b = a.edits, b.edits, a.parent, b.parent
    return first < second


class RepairSearch:
    """Finds the cheapest edits of one conversation, turn by turn."""

    def __init__(self):
        self.root = Node(None, "")
        self.root.branches = 1
        self.best: dict[int, tuple[int, Node]] = {START: (0, self.root)}

    def add(self, initial: str, fault: str | None) -> list[str]:
        """Takes the next turn; returns the edits, one text per turn, that became final."""
        found: dict[int, tuple[int, Node, str]] = {}
        for before, after, cost, edits in WAYS[initial if initial in ("s", "u", "a") else "", fault]:
            if before in self.best:
                cost += self.best[before][0]
                node = self.best[before][1]
                now = found.get(after)
                if now is None or cost < now[0] or (cost == now[0] and comes_first((node, edits), now[1:])):
                    found[after] = (cost, node, edits)
        limit = min(cost for cost, _, _ in found.values()) + MOST_DETOUR
        survivors = {s: (cost, Node(node, edits)) for s, (cost, node, edits) in found.items() if cost <= limit}
        return self.replace(survivors)

    def replace(self, survivors: dict[int, tuple[int, Node]]) -> list[str]:
        for _, node in survivors.values():
            node.branches += 1
        for _, node in self.best.values():
            while node:
                node.branches -= 1
                node = None if node.branches else node.parent
        self.best = survivors
        if self.root.branches > 1:
            return []
        # All survivors share the first open node: follow one of them down from the root.
        path, node = [], next(iter(survivors.values()))[1]
        while node is not self.root:
            path.append(node)
            node = node.parent
        final = []
        while path and self.root.branches == 1:
            self.root = path.pop()
            self.root.parent = None
            final.append(self.root.edits)
        return final

    def finish(self) -> list[str]:
        """The open edits, and last the turns to insert at the end."""
        ends = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
        cost, node, last = None, None, ""
        for state, (c, n) in self.best.items():
            c += COSTS[INSERT] * len(ends[state])
            if cost is None or c < cost or (c == cost and comes_first((n, ends[state]), (node, last))):
                cost, node, last = c, n, ends[state]
        path = [last]
        while node is not self.root:
            path.append(node.edits)
            node = node.parent
        return path[::-1]


class Repairs:
    """Applies final edits to the turns that wait for them."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.search, self.waiting, self.state = conv_id, RepairSearch(), deque(), START

    def apply(self, final: list[str]) -> Iterator[tuple]:
        for edits in final:
            for edit in edits:
                if edit == INSERT:
                    self.state = inserted(self.state)
                    yield self.conv_id, None, None, None, edit, COSTS[edit], ROLES[self.state], ""
                    continue
                turn, given, text, fault = self.waiting.popleft()
                cost, role = COSTS[edit], given
                if edit == DELETE:
                    yield self.conv_id, turn, given, fault, edit, cost, None, None
                    continue
                self.state = inserted(self.state) if edit == REROLE else NEXT[given[:1], self.state]
                role = ROLES[self.state] if edit == REROLE else given
                yield self.conv_id, turn, given, fault, edit, cost + TRUNCATED_COST * (fault == TRUNCATED), role, text

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        self.waiting.append((turn, role, text, fault))
        return self.apply(self.search.add(role[:1], fault))

    def finish(self) -> Iterator[tuple]:
        return self.apply(self.search.finish())


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per edit of ``turns`` (conv_id, turn, role, text), conversation by conversation
    and in order: the turn's number, given role and fault (null for inserted ones), the edit's
    letter and cost, and the repaired role and text (null for deleted ones).

    A turn without any text is blank, one whose role and text came before is a duplicate, and
    one whose text doesn't end with a full stop, question or exclamation mark is truncated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: Repairs | None = None
        out: list[tuple] = []
        for row in chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches):
            conv_id, turn, role, text, fault = row
            if now is None or conv_id != now.conv_id:
                out.extend(now.finish() if now else ())
                now = Repairs(conv_id)
            out.extend(now.add(turn, role, text, fault))
            if len(out) >= ROWS_AT_ONCE:
                yield as_batch(out)
                out = []
        out.extend(now.finish() if now else ())
        yield as_batch(out)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(EDITS_SCHEMA)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, EDITS_SCHEMA)], schema=EDITS_SCHEMA)

    filled = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                          F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", F.md5(F.concat_ws("\n", "role", "text")), "role").orderBy(F.col("turn").asc_nulls_first())
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    fault = (F.when(last == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED))
    ordered = (filled.repartition("conv_id").select("*", fault.alias("fault"))
               .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text"))
    return ordered.mapInArrow(run, EDITS)


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``' result, as it comes from there.

    ``gaps`` are numbers missing between the first and the last turn; ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault; ``illegal`` neighbours that can't follow each other;
    the ``cost`` and letters of all edits; and the SHA-256 of the repaired ``role:text`` lines.
    """
    legal = {"su", "ua", "au"}
    names = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]
    schema = pa.schema([(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: dict[str, object] | None = None
        for batch in batches:
            done = []
            for conv_id, turn, given, fault, edit, cost, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or conv_id != now["conv_id"]:
                    done.extend([closed(now)] if now else [])
                    now = dict.fromkeys(names, 0) | {"conv_id": conv_id, "audit": [], "hash": hashlib.sha256(), "turns": 0,
                                                     "first": None, "last": None, "before": None, "line": b""}
                now["audit"].append(edit)
                now["cost"] += cost
                if fault:
                    now[fault] += 1
                if edit != INSERT:
                    if now["before"] is not None and now["before"] + given[:1] not in legal:
                        now["illegal"] += 1
                    now["before"] = given[:1]
                    if turn is not None and turn != now["last"]:
                        now["first"] = turn if now["first"] is None else now["first"]
                        now["last"], now["turns"] = turn, now["turns"] + 1
                if role is not None:
                    now["hash"].update(now["line"] + f"{role}:{text}".encode())
                    now["line"] = b"\n"  # before every line but the first
            yield pa.RecordBatch.from_pylist(done, schema)
        if now:
            yield pa.RecordBatch.from_pylist([closed(now)], schema)

    def closed(now: dict[str, object]) -> dict[str, object]:
        gaps = now["last"] - now["first"] + 1 - now["turns"] if now["turns"] else 0
        return {n: now[n] for n in names[:-2]} | {"gaps": gaps, "audit": "".join(now["audit"]), "repaired_sha256": now["hash"].hexdigest()}

    return edits.mapInArrow(run, ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in schema))
