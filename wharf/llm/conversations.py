"""Repair of conversation structure with the fewest edits.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn, or nothing at all. Blank turns and exact repeats of an earlier turn
must go. The cheapest edits are found by a Viterbi search: after each turn there is at most one
best way to each of four states (nothing yet, or the last turn is the system's,
the user's or the assistant's). Of equally cheap ways, the one whose edits read first in
the alphabet wins; to tell, their edits since the last decided turn are compared in full.

The ways form a tree of back-pointers whose nodes know how many ways lead through them.
Once all surviving ways share a node, its edits are certain; they leave at once and
the memory is freed. A task therefore streams through conversations of any length and
holds only the turns still undecided.

Edits and their costs: K keep 0, R give the role user or assistant 2, D delete 3, I
insert an empty user or assistant turn 2. Each cut-off turn that stays costs 1 more.

Turns are taken in the order of their number, those without one first, then by role and
text. Null or unknown roles and null texts count as one space; such a role has to change and such a text is blank.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
ROWS_OUT = 2048

START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
ROLES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
"""The role a turn that is inserted or changed takes after each state."""

CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
"""The turns to insert at the end for a sound conversation."""

SLACK = 5
"""No state can cost more than this beyond another and still win: that much always makes up for the difference."""


class Turn(NamedTuple):
    number: int | None
    role: str
    text: str
    fault: str | None


class Way:
    """One turn's edits on a way through the conversation. ``nexts`` are the ways on from here that survive."""

    __slots__ = ("before", "edits", "nexts", "state", "turn")

    def __init__(self, before: Way | None, edits: str, state: str, turn: Turn | None) -> None:
        self.before, self.edits, self.state, self.turn = before, edits, state, turn
        self.nexts: set[Way] = set()
        if before is not None:
            before.nexts.add(self)

    def undecided(self) -> str:
        """All edits on this way since the last decided one."""
        parts, way = [], self
        while way.before is not None:
            parts.append(way.edits)
            way = way.before
        return "".join(reversed(parts))

    def drop(self) -> None:
        """Free this way and all before it that no other survivor needs."""
        way = self
        while not way.nexts and way.before is not None:
            way.before.nexts.discard(way)
            way = way.before


def _moves(state: str, role: str) -> list[tuple[str, str]]:
    """(edits, new state) for a turn whose role has this initial."""
    due = FOLLOWS[state]
    moves = [("D", state), ("R", due), ("IR", FOLLOWS[due])]
    if role == due or (role == SYSTEM and state == START):
        moves.append(("K", role))
    elif role == FOLLOWS[due]:
        moves.append(("IK", role))
    return moves


MOVES = {
    (state, role): [(edits, new, sum(COSTS[e] for e in edits)) for edits, new in _moves(state, role)]
    for state in FOLLOWS
    for role in (SYSTEM, USER, ASSISTANT, "other")
}


def cheapest_edits(turns: Iterable[Turn]) -> Iterator[tuple[str, str, Turn | None]]:
    """(edits, state after them, turn) for every turn, as soon as they are certain; insertions at the end have no turn."""
    decided = Way(None, "", START, None)
    alive = {START: (0, decided)}
    for turn in turns:
        role = turn.role[:1] if turn.role[:1] in (SYSTEM, USER, ASSISTANT) else "other"
        must_go, cut_off = turn.fault in ("blank", "duplicate"), turn.fault == "truncated"
        best: dict[str, tuple[int, Way, str]] = {}
        for state, (cost, way) in alive.items():
            for edits, new, price in MOVES[state, role]:
                if must_go and edits != "D":
                    continue
                total = cost + price + (cut_off and edits != "D")
                rival = best.get(new)
                if rival is None or total < rival[0] or (
                    total == rival[0] and way.undecided() + edits < rival[1].undecided() + rival[2]
                ):
                    best[new] = (total, way, edits)
        limit = min(total for total, _, _ in best.values()) + SLACK
        before, alive = alive, {
            state: (total, Way(way, edits, state, turn)) for state, (total, way, edits) in best.items() if total <= limit
        }
        for _, way in before.values():
            way.drop()
        while len(decided.nexts) == 1:
            decided = decided.nexts.pop()
            decided.before = None
            yield decided.edits, decided.state, decided.turn
    _, _, last = min(
        ((cost + len(CLOSING[state]) * COSTS["I"], way.undecided() + CLOSING[state], way) for state, (cost, way) in alive.items()),
        key=lambda x: x[:2],
    )
    rest, way = [], last
    while way.before is not None:
        rest.append((way.edits, way.state, way.turn))
        way = way.before
    yield from reversed(rest)
    if CLOSING[last.state]:
        yield CLOSING[last.state], ASSISTANT, None


def _edit_rows(turns: Iterable[Turn]) -> Iterator[tuple]:
    """(edit, cost, turn number, old role, fault, role, text) for each single edit."""
    for edits, state, turn in cheapest_edits(turns):
        inserted = edits.count("I")
        roles = [USER, ASSISTANT] if inserted == 2 else [state if turn is None else FOLLOWS[state]]
        for role in roles[:inserted]:
            yield "I", COSTS["I"], None, None, None, ROLES[role], ""
        if turn is None:
            continue
        edit = edits[-1]
        role = {"K": turn.role, "R": ROLES.get(state), "D": None}[edit]
        cost = COSTS[edit] + (turn.fault == "truncated" and edit != "D")
        yield edit, cost, turn.number, turn.role, turn.fault, role, None if edit == "D" else turn.text


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == ROWS_OUT:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*part), schema.types)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*part), schema.types)], schema=schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_OUT):
            yield from zip(*(column.to_pylist() for column in batch.slice(first, ROWS_OUT).columns))


def with_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault, copy): each turn with its first fault, blank, duplicate or truncated, else null."""
    numbers = (F.col(c).cast("long").alias(c) for c in ("conv_id", "turn"))
    turns = turns.select(*numbers, *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    copies = W.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    visible = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(visible == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return turns.repartition("conv_id").withColumn("copy", F.row_number().over(copies)).withColumn("fault", fault)


def repair(turns: DataFrame) -> DataFrame:
    """All edits that mend the conversations, in order within each.

    Columns: conv_id, ``step``, ``edit``, ``cost``, and of the turn edited ``turn``, ``old_role`` and ``fault`` (null
    for an insertion), then ``role`` and ``text`` as they are afterwards (null for a deletion).
    """
    ordered = with_faults(turns).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "copy")
    text = pa.string()
    schema = pa.schema(
        [("conv_id", pa.int64()), ("step", pa.int64()), ("edit", text), ("cost", pa.int64()), ("turn", pa.int64()),
         ("old_role", text), ("fault", text), ("role", text), ("text", text)]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conversation, members in groupby(_rows(batches), key=lambda row: row[0]):
                for step, row in enumerate(_edit_rows(Turn(*member[1:]) for member in members)):
                    yield conversation, step, *row

        yield from _batches(rows(), schema)

    return ordered.select("conv_id", "turn", "role", "text", "fault").mapInArrow(
        run,
        "conv_id long, step long, edit string, cost long, turn long, old_role string, fault string, role string, text string",
    )


SOUND_PAIRS = {"su", "ua", "au"}


def audit(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, and what mending it takes.

    ``gaps``: turn numbers missing between the first and the last. ``blank``, ``duplicate``, ``truncated``: turns
    with that fault. ``illegal``: neighbours whose roles may not follow one another. ``cost`` and ``audit``: cost and letters
    of the edits. ``repaired_sha256``: digest of the mended conversation, one line ``role:text`` per turn.

    The edits are summed up in the tasks that make them, one after the other, so a long conversation is never held whole.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
         ("audit", pa.string()), ("repaired_sha256", pa.string())]
    )

    def summary(conversation: int | None, edits: Iterator[tuple]) -> tuple:
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        first = last = before = None
        numbers = illegal = total = 0
        letters, digest, lead = [], hashlib.sha256(), ""
        for _, _, edit, cost, number, old_role, fault, role, text in edits:
            total += cost
            letters.append(edit)
            if fault:
                faults[fault] += 1
            if old_role is not None:
                illegal += before is not None and before[:1] + old_role[:1] not in SOUND_PAIRS
                before = old_role
            if number is not None:
                first = number if first is None else first
                numbers += number != last
                last = number
            if role is not None:
                digest.update(f"{lead}{role}:{text}".encode())
                lead = "\n"
        gaps = 0 if first is None else last - first + 1 - numbers
        return conversation, gaps, *faults.values(), illegal, total, "".join(letters), digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((summary(c, edits) for c, edits in groupby(_rows(batches), key=lambda row: row[0])), schema)

    return repair(turns).mapInArrow(
        run,
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired_sha256 string",
    )
