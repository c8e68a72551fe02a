"""Repair the order of roles in damaged conversations with the cheapest edits.

A repaired conversation may open with a system turn; user and assistant then alternate,
ending with the assistant. So four states matter: nothing yet, after the system, after a
user and after an assistant turn. Edits keep, rerole or delete a turn, or insert one.

The edits come from divide and conquer in linear space: forward costs of the four states
meet backward costs in the middle of a conversation, the best crossing is chosen, and both
halves are solved in the same way. Turns lie sorted over all tasks, so a very long
conversation is spread over several; for its crossings at the borders of tasks only small
cost tables are gathered, at most two a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakefeeds.llm.batches import small, whole_groups
from lakefeeds.session import materialize

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
# Where the next turn of each role leads from each state; absent if it may not follow.
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
           "a": {USER: ASSISTANT}}
# The turn that an edit makes in each state.
MADE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}
FAULTS = ("blank", "duplicate", "truncated")
# A turn's code: its role's initial in the low digit, its fault (from 1) in the high one.
INITIALS = "sua"
END = 255
FAR = 1 << 60
# Characters of repaired text that a row carries if a conversation spans several tasks.
PIECE = 1 << 20


@lru_cache(maxsize=None)
def _steps(code: int) -> list[list[tuple[int, str]]]:
    """Cheapest cost and edits, least in ASCII order, to pass one turn, by state before and after.

    Inserted turns come before the turn. The end of a conversation counts as a last turn
    that only a complete one passes; its mark sorts before all edits.
    """
    table = [[(FAR, "")] * 4 for _ in STATES]
    fault, initial = divmod(code, 4)
    for before in STATES:
        state, paid, edits = before, 0, ""
        for _ in range(3):
            if code == END:
                choices = [(START, 0, "$")] if state in (START, ASSISTANT) else []
            else:
                choices = [(state, DELETE, "D")]
                if fault not in (1, 2):
                    extra = CUT_OFF if fault == 3 else 0
                    choices.append((FOLLOWS[MADE[state]][state], REROLE + extra, "R"))
                    if initial < 3 and state in FOLLOWS[INITIALS[initial]]:
                        choices.append((FOLLOWS[INITIALS[initial]][state], extra, "K"))
            for after, cost, edit in choices:
                table[before][after] = min(table[before][after], (paid + cost, edits + edit))
            state, paid, edits = FOLLOWS[MADE[state]][state], paid + INSERT, edits + "I"
    return table


def _forward(codes: bytes, start: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Cost and rank by state after some turns, and the state before them that each came from.

    The rank orders the states by their edits. Edits that lead to different states are
    never equal, nor does one begin with the other, so later turns keep the order.
    """
    vector, origin = start, list(STATES)
    for code in codes:
        table = _steps(code)
        found = []
        for after in STATES:
            best = min((vector[s][0] + table[s][after][0], vector[s][1], table[s][after][1], s)
                       for s in STATES)
            found.append(best)
        order = sorted(STATES, key=lambda t: found[t][1:3])
        ranks = {t: i for i, t in enumerate(order)}
        vector = [(min(found[t][0], FAR), ranks[t]) for t in STATES]
        origin = [origin[found[t][3]] for t in STATES]
    return vector, origin


def _backward(codes: bytes, last: int) -> list[int]:
    """Cheapest cost from each state through some turns to the state ``last``."""
    costs = [0 if s == last else FAR for s in STATES]
    for code in reversed(codes):
        costs = [min(cost + costs[t] for t, (cost, _) in enumerate(row)) for row in _steps(code)]
    return costs


def _from(state: int) -> list[tuple[int, int]]:
    return [(0 if s == state else FAR, s) for s in STATES]


@lru_cache(maxsize=1 << 12)
def _short(codes: bytes, first: int, last: int) -> str:
    return _solve(codes, first, last)


def edits_between(codes: bytes, first: int = START, last: int = START) -> str:
    """The cheapest edits, least in ASCII order, that lead through the turns between two states."""
    return _short(codes, first, last) if len(codes) <= 16 else _solve(codes, first, last)


def _solve(codes: bytes, first: int, last: int) -> str:
    if not codes:
        return ""
    if len(codes) == 1:
        return _steps(codes[0])[first][last][1]
    half = len(codes) // 2
    ahead, _ = _forward(codes[:half], _from(first))
    behind = _backward(codes[half:], last)
    middle = min(STATES, key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
    return edits_between(codes[:half], first, middle) + edits_between(codes[half:], middle, last)


def _cost(codes: bytes, edits: str) -> int:
    turns = iter(codes)
    total = 0
    for edit in edits:
        if edit == "I":
            total += INSERT
        elif edit != "$":
            code = next(turns)
            total += DELETE if edit == "D" else ((REROLE if edit == "R" else 0)
                                                 + (CUT_OFF if code // 4 == 3 else 0))
    return total


def _lines(edits: str, state: int, roles: list[str], texts: list[str]) -> list[str]:
    """The repaired turns as ``role:text``."""
    turns = zip(roles, texts, strict=True)
    lines = []
    for edit in edits.rstrip("$"):
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        initial = role[:1] if edit == "K" else MADE[state]
        lines.append(f"{role if edit == 'K' else ROLES[initial]}:{text}")
        state = FOLLOWS[initial][state]
    return lines


# --- over all tasks ----------------------------------------------------------------------

def _marked(turns: DataFrame) -> DataFrame:
    """Turns with the code of their role and first fault, sorted over all tasks."""
    text, role = F.col("text"), F.col("role")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), 1).when(F.col("seen"), 2)
             .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), 3).otherwise(0))
    initial = F.when(role.startswith("s"), 0).when(role.startswith("u"), 1).when(
        role.startswith("a"), 2).otherwise(3)
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return (rows.withColumn("seen", seen)
            .select("conv_id", "turn", "role", "text", (4 * fault + initial).cast("int").alias("code"))
            .repartitionByRange("conv_id", "turn", "role", "text")
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


def _codes(column: pa.ChunkedArray) -> bytes:
    return column.to_numpy().astype(np.uint8).tobytes()


def _border_tables(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The codes' cost tables of the first and the last conversation of a task."""
    groups = []
    for part in parts:
        if not part.num_rows:
            continue
        ids = part.column("conv_id").to_numpy()
        cuts = np.flatnonzero(np.diff(ids)) + 1
        for code, conv in zip(np.split(part.column("code").to_numpy(), cuts), ids[np.r_[0, cuts]], strict=True):
            if groups and groups[-1][0] == conv:
                groups[-1][1].append(code)
            else:
                groups = [*groups[:1], (conv, [code])]
    rows = []
    for conv, codes in groups:
        whole = np.concatenate(codes).astype(np.uint8).tobytes()
        tables = [_forward(whole, _from(s))[0] for s in STATES]
        rows.append({"conv_id": int(conv), "task": TaskContext.get().partitionId(),
                     "last": whole[-1] % 4, "table": [x for t in tables for pair in t for x in pair]})
    if rows:
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("conv_id", pa.int64()), ("task", pa.int32()), ("last", pa.int32()),
            ("table", pa.list_(pa.int64()))]))


def _crossings(tables: list) -> dict[tuple[int, int], tuple[int, int, int, bool]]:
    """By (task, conversation): states before and after a fragment, the role before it and
    whether it is the conversation's last, for conversations that lie in several tasks."""
    found = {}
    for conv, rows in groupby(sorted(tables, key=lambda r: (r.conv_id, r.task)), lambda r: r.conv_id):
        rows = list(rows)
        if len(rows) == 1:
            continue
        vector, came = _from(START), []
        for row in rows:
            pairs = list(zip(row.table[::2], row.table[1::2], strict=True))
            best = [min((vector[s][0] + pairs[4 * s + t][0], vector[s][1], pairs[4 * s + t][1], s)
                        for s in STATES) for t in STATES]
            order = sorted(STATES, key=lambda t: best[t][1:3])
            vector = [(min(best[t][0], FAR), order.index(t)) for t in STATES]
            came.append([b[3] for b in best])
        ends = _steps(END)
        after = min(STATES, key=lambda s: (vector[s][0] + ends[s][START][0], vector[s][1]))
        for at in range(len(rows) - 1, -1, -1):
            before = came[at][after]
            found[rows[at].task, conv] = (before, after, rows[at - 1].last if at else -1,
                                          at == len(rows) - 1)
            after = before
    return found


RESULT = pa.schema([("conv_id", pa.int64()), ("task", pa.int32()), ("piece", pa.int32()),
                    *[(name, pa.int64()) for name in (*FAULTS, "illegal", "cost")],
                    ("audit", pa.string()), ("repaired", pa.string()), ("repaired_sha256", pa.string())])


def repair(turns: DataFrame) -> DataFrame:
    """Repair every conversation of a table of turns (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken by ``turn`` (nulls first, then by role and text); a null role or text
    counts as one space. A turn's first fault counts: ``blank``, ``duplicate`` (role and text
    came earlier) or ``truncated`` (its text ends without a stop). Blank and duplicate turns
    are deleted.

    One row per conversation: the ``gaps`` in its turn numbers, the number of each fault,
    the ``illegal`` successions of roles, the ``cost`` of the cheapest edits, their initials
    as ``audit`` (Delete, Insert, Keep, Rerole) and the SHA-256 of the repaired turns.
    """
    marked = materialize(_marked(turns))
    crossings = _crossings(marked.select("conv_id", "code").mapInArrow(
        _border_tables, "conv_id bigint, task int, last int, table array<bigint>").collect())

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for table in whole_groups(small(parts), "conv_id"):
            ids = table.column("conv_id").to_numpy()
            codes = _codes(table.column("code"))
            roles, texts = (table.column(c).to_pylist() for c in ("role", "text"))
            cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
            rows = []
            for a, b in zip(cuts, cuts[1:]):
                rows += _rows(int(ids[a]), task, codes[a:b], roles[a:b], texts[a:b],
                              crossings.get((task, int(ids[a]))))
            yield pa.RecordBatch.from_pylist(rows, RESULT)

    kinds = {pa.int64(): "bigint", pa.int32(): "int", pa.string(): "string"}
    schema = ", ".join(f"{f.name} {kinds[f.type]}" for f in RESULT)
    rows = marked.select("conv_id", "role", "text", "code").mapInArrow(run, schema)
    if crossings:
        rows = materialize(rows)
        pieces = (rows.where(F.col("repaired").isNotNull()).repartition("conv_id")
                  .sortWithinPartitions("conv_id", "task", "piece"))
        rows = rows.where(F.col("repaired").isNull()).unionByName(pieces.mapInArrow(_joined, schema))
    numbers = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    return numbers.join(rows.drop("task", "piece", "repaired"), "conv_id")


def _rows(conv: int, task: int, codes: bytes, roles: list[str], texts: list[str], crossing) -> list[dict]:
    """The result of a conversation, or of its fragment in this task in pieces of text."""
    before, after, role_before, ends = crossing or (START, START, -1, True)
    edits = (edits_between(codes, before, after) + _steps(END)[after][START][1] if crossing and ends
             else edits_between(codes, before, after) if crossing else edits_between(codes + bytes([END])))
    initials = [role_before, *(c % 4 for c in codes)][0 if role_before >= 0 else 1:]
    legal = {(0, 1), (1, 2), (2, 1)}
    row = {"conv_id": conv, "task": task, "piece": 0, "cost": _cost(codes, edits),
           "illegal": sum(pair not in legal for pair in zip(initials, initials[1:])),
           **{name: sum(c // 4 == i for c in codes) for i, name in enumerate(FAULTS, 1)},
           "audit": edits.rstrip("$"), "repaired": None, "repaired_sha256": None}
    lines = _lines(edits, before, roles, texts)
    if not crossing:
        return [row | {"repaired_sha256": sha256("\n".join(lines).encode()).hexdigest()}]
    text = "".join(f"\n{line}" for line in lines)
    rows = [row | {"repaired": text[:PIECE]}]
    nothing = dict.fromkeys((*FAULTS, "illegal", "cost"), 0) | {"audit": ""}
    return rows + [row | nothing | {"piece": n, "repaired": text[at:at + PIECE]}
                   for n, at in enumerate(range(PIECE, len(text), PIECE), 1)]


def _joined(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the pieces of each conversation as they come, without holding its text."""
    row, digest, audit, opened = None, None, [], False

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([row | {
            "audit": "".join(audit), "repaired": None, "repaired_sha256": digest.hexdigest()}], RESULT)

    for part in parts:
        for piece in part.to_pylist():
            if row is None or row["conv_id"] != piece["conv_id"]:
                if row:
                    yield finished()
                row, digest, audit, opened = dict(piece), sha256(), [], False
            else:
                for name in (*FAULTS, "illegal", "cost"):
                    row[name] += piece[name]
            audit.append(piece["audit"])
            # Every turn is preceded by a line feed, but for the first of the conversation.
            text = piece["repaired"] if opened else piece["repaired"][1:]
            opened = opened or bool(piece["repaired"])
            digest.update(text.encode())
    if row:
        yield finished()
