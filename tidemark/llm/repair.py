"""Repair of conversations whose turns are blank, repeated, cut off, missing or under the wrong role.

A repaired conversation is an optional system turn and then pairs of a user and an assistant turn, or empty. Its
edits are a path through a lattice: one step down for each turn that is kept, given another role or deleted, one
step across for each turn that is inserted. The cheapest path is found from both ends at once, by two
Dijkstra searches that meet; all equally cheap crossings are finished, and the path whose edits come first in
the alphabet is taken.

Turns stream through a task in order, a segment at a time. For each segment the cheapest path between
any two states is kept, and what all remaining paths share is written at once, so a conversation of any length
needs little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain, groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICE = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a turn costs besides if it stays although it is cut off.
CUT_OFF = 3
#: States by what the last turn was: none yet, system, user, assistant. Initial of the next turn -> next state.
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
COMPLETE = (0, 3)
#: The user or assistant turn that may follow each state.
ROLES = ["user", "user", "assistant", "user"]
#: From any state, edits worth this much make up for having come to any other.
DETOUR = 10
WHITE = " \t\n\v\f\r"


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None

    @classmethod
    def judged(cls, turn: int | None, role: str | None, text: str | None, again: bool) -> Turn:
        """The turn with its first fault: blank, duplicate (of an earlier turn) or truncated."""
        end = (text or "").rstrip(WHITE)[-1:]
        return cls(turn, role or "", text or "", "blank" if not end else "duplicate" if again else None if end in ".!?" else "truncated")


class Edit(NamedTuple):
    edit: str
    turn: int | None
    fault: str | None
    was: str | None
    role: str
    text: str


def moves(turn: Turn, state: int) -> list[tuple[str, int, int]]:
    """Edits that take ``turn`` from ``state``: letter, price and next state."""
    out = [(DELETE, PRICE[DELETE], state)]
    if turn.fault not in ("blank", "duplicate"):
        more = CUT_OFF if turn.fault else 0
        if turn.role[:1] in NEXT[state]:
            out.append((KEEP, more, NEXT[state][turn.role[:1]]))
        out.append((REROLE, PRICE[REROLE] + more, NEXT[state][ROLES[state][0]]))
    return out


def cheapest(turns: list[Turn], entry: int, exits: tuple[int, ...], last: bool) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits of ``turns`` from state ``entry`` to one of ``exits``.

    Of equally cheap ones the first in the alphabet; None if there are none. Turns are inserted after the
    end only if these are the ``last`` turns.
    """
    size = len(turns)
    onward = [[moves(turn, state) for state in range(4)] for turn in turns]
    backward = [[[] for _ in range(4)] for _ in turns]
    for row, into in zip(onward, backward):
        for state, found in enumerate(row):
            for letter, price, after in found:
                into[after].append((letter, price, state))
    inserted = [NEXT[state][ROLES[state][0]] for state in range(4)]
    # Settled places (turns behind, state), with cost and letters from the start or to the end.
    ahead: dict[tuple[int, int], tuple[int, str]] = {}
    behind: dict[tuple[int, int], tuple[int, str]] = {}
    forward = [(0, "", 0, entry)]
    # Of equally cheap places the later ones come first, so all ways on from a place are settled before it.
    reverse = [(0, -size, "", state) for state in exits]
    best: tuple[float, str] = (float("inf"), "")
    while forward and reverse and forward[0][0] + reverse[0][0] <= best[0]:
        if forward[0][0] < reverse[0][0]:
            cost, letters, at, state = heappop(forward)
            if (at, state) in ahead:
                continue
            ahead[at, state] = cost, letters
            if (at, state) in behind:
                rest = behind[at, state]
                best = min(best, (cost + rest[0], letters + rest[1]))
            steps = [(letter, price, (at + 1, after)) for letter, price, after in onward[at][state]] if at < size else []
            if at < size or last:
                steps.append((INSERT, PRICE[INSERT], (at, inserted[state])))
            for letter, price, place in steps:
                if place in behind:
                    rest = behind[place]
                    best = min(best, (cost + price + rest[0], letters + letter + rest[1]))
                if place not in ahead:
                    heappush(forward, (cost + price, letters + letter, *place))
        else:
            cost, at, letters, state = heappop(reverse)
            at = -at
            if (at, state) in behind:
                continue
            behind[at, state] = cost, letters
            if (at, state) in ahead:
                start = ahead[at, state]
                best = min(best, (start[0] + cost, start[1] + letters))
            steps = [(letter, price, (at - 1, before)) for letter, price, before in backward[at - 1][state]] if at else []
            if at < size or last:
                steps += [(INSERT, PRICE[INSERT], (at, before)) for before in range(4) if inserted[before] == state]
            for letter, price, place in steps:
                if place in ahead:
                    start = ahead[place]
                    best = min(best, (start[0] + price + cost, start[1] + letter + letters))
                if place not in behind:
                    heappush(reverse, (cost + price, -place[0], letter + letters, place[1]))
    return best if best[0] < float("inf") else None


def replay(turns: list[Turn], letters: str, state: int) -> tuple[list[Edit], int]:
    """The edits that ``letters`` stand for, and the state after them."""
    out, left = [], iter(turns)
    for letter in letters:
        if letter == INSERT:
            out.append(Edit(letter, None, None, None, ROLES[state], ""))
        else:
            turn = next(left)
            out.append(Edit(letter, turn.turn, turn.fault, turn.role, ROLES[state] if letter == REROLE else turn.role, turn.text))
        if letter != DELETE:
            state = NEXT[state][out[-1].role[0]]
    return out, state


def edits_of(turns: Iterator[Turn], segment: int) -> Iterator[Edit]:
    """The cheapest edits of one conversation, from its turns in order."""
    paths: dict[int, tuple[int, tuple[str, ...]]] = {0: (0, ())}
    waiting, state, now = [], 0, list(islice(turns, segment))
    while now:
        following = list(islice(turns, segment))
        found = {}
        for exits in [(0,), (1,), (2,), (3,)] if following else [COMPLETE]:
            ways = [(cost + way[0], (*before, way[1])) for entry, (cost, before) in paths.items()
                    if (way := cheapest(now, entry, exits, not following))]
            if ways:
                found[exits[0]] = min(ways)
        least = min(cost for cost, _ in found.values())
        paths = {end: path for end, path in found.items() if path[0] <= least + DETOUR}
        waiting.append(now)
        while waiting and len({letters[0] for _, letters in paths.values()}) == 1:
            letters = next(iter(paths.values()))[1][0]
            paths = {end: (cost, rest[1:]) for end, (cost, rest) in paths.items()}
            done, state = replay(waiting.pop(0), letters, state)
            yield from done
        now = following


def _edited(df: DataFrame, write, schema: str, segment: int) -> DataFrame:
    """``write(conv_id, edits)`` gives the rows of each conversation."""
    columns = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        rows = chain.from_iterable(
            write(conversation, edits_of((Turn.judged(*t[1:]) for t in own), segment)) for conversation, own in groupby(turns, lambda t: t[0]))
        while part := list(islice(rows, 2_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*part), columns.types)], columns.names)

    by_turn = F.col("turn").asc_nulls_first()
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(by_turn)) > 1
    rows = (
        df.select("conv_id", F.col("turn").cast("long"), "role", "text").repartition("conv_id")
        .withColumn("again", again).sortWithinPartitions("conv_id", by_turn, "role", "text", "again")
    )
    return rows.mapInArrow(run, schema)


def repair_turns(df: DataFrame, segment: int = 256) -> DataFrame:
    """Every turn of every conversation with its edit, and the turns that are inserted.

    ``df`` has conv_id, turn, role and text; other columns are left aside. Returns conv_id, place (0, 1, ... in the conversation),
    edit (K kept, R given another role, D deleted, I inserted), turn, fault (blank, duplicate, truncated or null), was (the role before), role
    and text. Without the deleted rows, this is the repaired conversation.

    Turns are taken by turn, nulls first, and then by role and text. Null roles and texts count as empty; turns without a conv_id are one conversation. A turn that repeats the role and text of an
    earlier one, or has no text, is always deleted. An empty table gives an empty result.
    """
    def write(conversation, edits: Iterator[Edit]) -> Iterator[tuple]:
        return ((conversation, place, e.edit, e.turn, e.fault, e.was, e.role, e.text) for place, e in enumerate(edits))

    kind = dict(df.dtypes)["conv_id"]
    return _edited(df, write, f"conv_id {kind}, place long, edit string, turn long, fault string, was string, role string, text string", segment)


def repair_report(df: DataFrame, segment: int = 256) -> DataFrame:
    """What ``repair_turns`` does to each conversation: one row with counts, cost, edits and a digest of the result.

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate and truncated turns, illegal (neighbours whose roles
    cannot follow each other), cost, audit (the letters of the edits) and repaired_sha256, over role:text of the
    repaired turns, one in each line. The texts are hashed as they stream by.
    """
    def write(conversation, edits: Iterator[Edit]) -> Iterator[tuple]:
        faults, letters, digest = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], hashlib.sha256()
        first = turn = role = None
        numbers = illegal = cost = 0
        between = b""
        for e in edits:
            letters.append(e.edit)
            cost += PRICE[e.edit]
            if e.edit != INSERT:
                if e.turn is not None and e.turn != turn:
                    first, turn, numbers = e.turn if first is None else first, e.turn, numbers + 1
                illegal += role is not None and role + e.was[:1] not in ("su", "ua", "au")
                role = e.was[:1]
            if e.fault:
                faults[e.fault] += 1
            if e.edit != DELETE:
                cost += CUT_OFF if e.fault else 0
                digest.update(between + f"{e.role}:{e.text}".encode())
                between = b"\n"
        gaps = turn - first + 1 - numbers if numbers else 0
        yield conversation, gaps, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest()

    kind = dict(df.dtypes)["conv_id"]
    return _edited(df, write, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                              "audit string, repaired_sha256 string", segment)
