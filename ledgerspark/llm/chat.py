"""Repairing the roles of conversations at the lowest cost, and rendering them.

A legal conversation may open with a system turn; then user and assistant turns
alternate, from the user on. Each turn can be kept, merged with the turn before,
relabelled, or preceded by an empty turn. Dynamic programming over the last legal
role finds the cheapest choice for a whole conversation.

A conversation may be larger than one task should hold. All turns are therefore
sorted over the cluster, and a conversation may span several partitions. Each
such piece is first reduced to the cost of passing from every role to every
other. These few small tables settle the roles at the borders, and then every
piece is repaired by itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import read_table

ROLES = ("system", "user", "assistant")
START = "start"
STATES = (START, *ROLES)
MERGE, RELABEL, INSERT = 1, 3, 4
# Role that may follow each state, and the empty turn that makes another role legal there.
LEGAL = {(START, "system"), (START, "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user")}
INSERTED = {(START, "assistant"): "user", ("system", "assistant"): "user"}

_INFINITE = float("inf")


def moves(role: str | None) -> list[tuple[str, str, str, int]]:
    """``(state before, state after, action, cost)`` of every way to place a turn of a role.

    A role other than the three known ones, or a null one, can take any of them
    at the cost of one relabelling.
    """
    given = (role or "").strip().lower()
    found = []
    for before in STATES:
        for after in ROLES:
            cost, action = (0, "keep") if after == given else (RELABEL, "relabel")
            if (before, after) in LEGAL:
                found.append((before, after, action, cost))
            elif before == after:
                found.append((before, after, "merge", cost + MERGE))
            elif (before, after) in INSERTED:
                found.append((before, after, "insert", cost + INSERT))
    return found


def crossing_costs(roles: Iterable[str | None]) -> dict[str, dict[str, float]]:
    """The lowest cost of a run of turns from every state to every state."""
    costs = {start: {state: 0 if state == start else _INFINITE for state in STATES} for start in STATES}
    for role in roles:
        options = moves(role)
        for start, row in costs.items():
            after = dict.fromkeys(STATES, _INFINITE)
            for before, state, _, cost in options:
                after[state] = min(after[state], row[before] + cost)
            costs[start] = after
    return costs


def repair(roles: list[str | None], start: str = START, end: str | None = None) -> list[tuple[str, str, str]]:
    """``(role before, role, action)`` of each turn on the cheapest path; ties go to the first role in order."""
    best = {state: 0 if state == start else _INFINITE for state in STATES}
    steps = []
    for role in roles:
        after, back = dict.fromkeys(STATES, _INFINITE), {}
        for before, state, action, cost in moves(role):
            if best[before] + cost < after[state]:
                after[state], back[state] = best[before] + cost, (before, state, action)
        best = after
        steps.append(back)
    state = end or min(STATES, key=best.__getitem__)
    path = []
    for back in reversed(steps):
        path.append(back[state])
        state = back[state][0]
    return path[::-1]


def render(text: str | None, before: str, role: str, action: str, last: bool = False) -> str:
    """A turn's part of the conversation; put together in order, the parts are the whole.

    Markers within a text are broken up by a space, so no text can end its turn
    or start another.
    """
    text = (text or "").replace("<|im_", "<| im_") + ("<|im_end|>" if last else "")
    if action == "merge" or before == role:
        return f"\n\n{text}"
    closing = "" if before == START else "<|im_end|>\n"
    if action == "insert":
        closing += f"<|im_start|>{INSERTED[before, role]}\n<|im_end|>\n"
    return f"{closing}<|im_start|>{role}\n{text}"


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, place, role, action, rendered)`` for every row of ``turns``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by
    ``turn`` (null last), then role and text. The ``rendered`` parts of a
    conversation in the order of ``place`` are its training text. Null texts are empty turns, and rows without a ``conv_id``
    form one conversation. Repeated rows are repeated turns and are merged.
    """
    columns = [F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
               F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")]
    keys = ["conv_id", F.col("turn").asc_nulls_last(), "role", F.xxhash64("text")]
    ordered = turns.select(*columns).repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only the first and last conversation of a partition can go on in another one.
        piece = TaskContext.get().partitionId()
        pieces: list[tuple[int | None, dict]] = []
        for conv_id, rows in groupby(_rows(batches, "conv_id", "role"), itemgetter(0)):
            pieces[1:] = [(conv_id, crossing_costs(role for _, role in rows))]
        for conv_id, costs in pieces:
            table = [[float(costs[a][b]) for b in STATES] for a in STATES]
            yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int64()), "conv_id": pa.array([conv_id], pa.int64()), "costs": [table]})

    edges = ordered.select("conv_id", "role").mapInArrow(measure, "piece long, conv_id long, costs array<array<double>>").collect()
    edges = sorted(edges, key=itemgetter("piece"))
    borders = _settle(edges)
    # Conversations that go on in a later partition, by the piece that they go on from.
    open_ends = {(a["piece"], a["conv_id"]) for a, b in pairwise(edges) if a["conv_id"] == b["conv_id"]}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId()
        for conv_id, rows in groupby(_rows(batches, "conv_id", "turn", "role", "text"), itemgetter(0)):
            rows = list(rows)
            path = repair([row[2] for row in rows], *borders.get((piece, conv_id), (START, None)))
            out = [(conv_id, row[1], (piece << 40) + place, role, action, render(row[3], before, role, action, place == len(rows) - 1 and (piece, conv_id) not in open_ends))
                   for place, (row, (before, role, action)) in enumerate(zip(rows, path))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _TYPES)], _NAMES)

    return ordered.mapInArrow(write, "conv_id long, turn long, place long, role string, action string, rendered string")


_NAMES = ["conv_id", "turn", "place", "role", "action", "rendered"]
_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]


def _rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in names))


def _settle(edges: list) -> dict[tuple[int, int | None], tuple[str, str]]:
    """Entry and exit role of every piece of the conversations that span partitions (two pieces a partition at most)."""
    borders = {}
    for conv_id, pieces in groupby(edges, itemgetter("conv_id")):
        pieces = list(pieces)
        if len(pieces) == 1:
            continue
        best, back = [0.0 if state == START else _INFINITE for state in STATES], []
        for piece in pieces:
            options = [[best[a] + piece["costs"][a][b] for a in range(len(STATES))] for b in range(len(STATES))]
            back.append([row.index(min(row)) for row in options])
            best = [min(row) for row in options]
        state = best.index(min(best))
        for piece, origin in zip(reversed(pieces), reversed(back)):
            borders[piece["piece"], conv_id] = STATES[origin[state]], STATES[state]
            state = origin[state]
    return borders


def repaired_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations with legal roles, rendered turn by turn."""
    return format_conversations(read_table(spark, tables_dir, "conversations"))
