"""Repairing the structure of conversations by the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn.  Each row may be kept, given the role user or assistant, or deleted,
and empty user or assistant turns may be inserted.  The edits are the edges of a
lattice: a node says how many rows are done and which role came last.

The cheapest way through the lattice is found from both ends (bidirectional
Dijkstra): a forward heap starts before the first row, a reverse heap behind the last
one.  Once they meet, the search goes on until no other way of equal cost can remain,
so every crossing of equal cost is known.  Of all cheapest ways, the one whose edits,
written as initials, come first in ASCII order is taken.  No node has two edges with
the same initial, so that way is found edge by edge, without storing any written
prefix.

Rows are shuffled by conversation once.  A task first reads the few facts of each row
that the search needs, a byte per row, and then the texts one after the other, so the
texts of a conversation are never held together.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicerlake.shipping import ship_package

# Costs of the edits; an undeleted truncated row adds its own.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
# Which role came last: none, a system turn, a user turn, an assistant turn.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
# The role that may be put after each of them.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_FAULTS = ("blank", "duplicate", "truncated")
# Adjacent initials of a sound conversation.
LEGAL = ("su", "ua", "au")


def _kept_state(state: int, initial: str) -> int | None:
    """What keeping a row with this initial leads to; None if it may not follow."""
    if initial == "s":
        return _SYSTEM if state == _NONE else None
    follows = _NEXT[state]
    return follows if initial == "ua"[follows - _USER] else None


def _edges(node: tuple[int, int], initials: str, faults: str) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """(initial of the edit, cost, next node) of every edit that is possible at a node, in ASCII order."""
    row, state = node
    if row < len(initials):
        yield "D", DELETE, (row + 1, state)
    yield "I", INSERT, (row, _NEXT[state])
    if row < len(initials) and faults[row] not in "bd":
        own = TRUNCATED if faults[row] == "t" else 0
        kept = _kept_state(state, initials[row])
        if kept is not None:
            yield "K", KEEP + own, (row + 1, kept)
        yield "R", REROLE + own, (row + 1, _NEXT[state])


def _edges_into(node: tuple[int, int], initials: str, faults: str) -> Iterator[tuple[int, tuple[int, int]]]:
    """(cost, previous node) of every edit that leads to a node."""
    row, state = node
    for before in [(row, s) for s in range(4)] + ([(row - 1, s) for s in range(4)] if row else []):
        for _, cost, after in _edges(before, initials, faults):
            if after == node:
                yield cost, before


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """The least cost and the initials of the edits (Keep, Rerole, Delete, Insert) that repair a conversation.

    ``initials`` has the first letter of each row's role, ``faults`` a letter per row:
    b (blank) and d (duplicate) must be deleted, t is truncated, anything else is sound.
    """
    done: tuple[dict, dict] = ({}, {})
    reached: tuple[dict, dict] = ({(0, _NONE): 0}, {(len(initials), _NONE): 0, (len(initials), _ASSISTANT): 0})
    heaps = tuple([(cost, node) for node, cost in side.items()] for side in reached)
    best = min((reached[0][node] for node in reached[0] if node in reached[1]), default=None)
    # Beyond the least sum of both heaps, no way of equal cost is left to find.
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = min((0, 1), key=lambda k: (heaps[k][0][0], len(done[k])))
        cost, node = heapq.heappop(heaps[side])
        if node in done[side]:
            continue
        done[side][node] = cost
        around = _edges_into(node, initials, faults) if side else ((c, after) for _, c, after in _edges(node, initials, faults))
        for step, other in around:
            total = cost + step
            if total < reached[side].get(other, total + 1):
                reached[side][other] = total
                heapq.heappush(heaps[side], (total, other))
            if other in reached[1 - side]:
                whole = total + reached[1 - side][other]
                best = whole if best is None else min(best, whole)
    ends = dict.fromkeys([(len(initials), _NONE), (len(initials), _ASSISTANT)], 0)
    return best, _least_audit(initials, faults, best, done[0], done[1] | ends)


def _least_audit(initials: str, faults: str, best: int, forward: dict, reverse: dict) -> str:
    """The first of all cheapest ways in ASCII order, joined at the crossings of both searches."""
    # Forward nodes from which a crossing of least cost can be reached, found from the crossings backwards.
    open_nodes = [node for node, cost in forward.items() if reverse.get(node, best + 1) + cost == best or any(
        cost + step + reverse.get(after, best + 1) == best for _, step, after in _edges(node, initials, faults))]
    leads = set(open_nodes)
    while open_nodes:
        node = open_nodes.pop()
        for step, before in _edges_into(node, initials, faults):
            if before not in leads and forward.get(before, best + 1) + step == forward[node]:
                leads.add(before)
                open_nodes.append(before)
    audit: list[str] = []
    node, spent = (0, _NONE), 0
    while spent < best or node[0] < len(initials) or node[1] not in (_NONE, _ASSISTANT):
        for edit, step, after in _edges(node, initials, faults):
            ahead = spent + step
            if (after in leads and forward[after] == ahead) or reverse.get(after, best + 1) + ahead == best:
                audit.append(edit)
                node, spent = after, ahead
                break
        else:
            raise AssertionError("the searches have not met")
    return "".join(audit)


def with_faults(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, turn, role, text, fault) of rows (conv_id, turn, role, text).

    ``place`` numbers a conversation's rows by turn, nulls first; rows with equal turns
    follow each other by role and text.  ``fault`` is the first that holds: 'blank' (no
    character but spaces), 'duplicate' (role and text seen earlier) or 'truncated' (the
    last character, spaces aside, is none of . ! ?), else null.  A null role or text is
    one space.
    """
    rows = conversations.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    placed = rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    seen = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\f\r"))
    return placed.select("conv_id", "place", "turn", "role", "text", F.when(seen == "", F.lit("blank")).when(
        earlier, F.lit("duplicate")).when(~F.right(seen, F.lit(1)).isin(".", "!", "?"), F.lit("truncated")).alias("fault"))


_REPAIRED = "conv_id {id}, step int, edit string, cost int, turn {turn}, fault string, role string, text string, new_role string, new_text string"
_BATCH_ROWS = 2_000


def repair(conversations: DataFrame) -> DataFrame:
    """One row per edit of every conversation, with the repaired turns.

    (conv_id, step, edit, cost, turn, fault, role, text, new_role, new_text): ``edit`` is K, R,
    D or I, ``role`` and ``text`` are as found (null for an inserted turn) and ``new_role`` and
    ``new_text`` as repaired (null for a deleted one).  The rows of a conversation lie in order of
    ``step`` in one partition.  Rows with a null conv_id form one conversation; an empty table
    gives no rows, and other columns of ``conversations`` are ignored.
    """
    ship_package(conversations.sparkSession)
    rows = with_faults(conversations)
    # The facts of a conversation's rows come first (pass 0), its texts after them (pass 1).
    facts = rows.select("conv_id", F.lit(0).alias("pass"), "place", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"),
                        F.left("role", F.lit(1)).alias("role"), F.lit(None).cast("string").alias("text"), "fault")
    both = facts.unionByName(rows.withColumn("pass", F.lit(1)))
    sorted_rows = both.repartition("conv_id").sortWithinPartitions("conv_id", "pass", "place")
    types = [rows.schema[c].dataType.simpleString() for c in ("conv_id", "turn")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initials: list[str] = []
        faults: list[str] = []
        out: list[tuple] = []
        audit, at, state, last_pass = "", 0, _NONE, 1
        names = [part.split()[0] for part in _REPAIRED.split(", ")]

        def written() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True))
            kinds = [id_kind, pa.int32(), pa.string(), pa.int32(), turn_kind, *[pa.string()] * 5]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        def inserted(conv: object) -> None:
            """The turns that are inserted before the next row, or at the end."""
            nonlocal at, state
            while at < len(audit) and audit[at] == "I":
                state, at = _NEXT[state], at + 1
                out.append((conv, at, "I", INSERT, None, None, None, None, _NAMES[state], ""))

        for batch in batches:
            id_kind, turn_kind = batch.schema.field("conv_id").type, batch.schema.field("turn").type
            table = batch.to_pydict()
            for conv, number, turn, role, text, fault in zip(*(table[c] for c in ("conv_id", "pass", "turn", "role", "text", "fault")), strict=True):
                if number == 0:
                    if last_pass == 1:
                        initials, faults = [], []
                    # A row without a role has an initial that fits nowhere.
                    initials.append(role or " ")
                    faults.append(fault[0] if fault else "-")
                    last_pass = 0
                    continue
                if last_pass == 0:
                    _, audit = cheapest_edits("".join(initials), "".join(faults))
                    at, state, last_pass, left = 0, _NONE, 1, len(initials)
                inserted(conv)
                edit, own = audit[at], TRUNCATED if fault == "truncated" else 0
                at, left = at + 1, left - 1
                if edit == "D":
                    out.append((conv, at, edit, DELETE, turn, fault, role, text, None, None))
                else:
                    state = _kept_state(state, role[:1]) if edit == "K" else _NEXT[state]
                    out.append((conv, at, edit, own + (KEEP if edit == "K" else REROLE), turn, fault, role, text,
                                role if edit == "K" else _NAMES[state], text))
                if not left:
                    inserted(conv)
                if len(out) >= _BATCH_ROWS:
                    yield written()
                    out.clear()
        if out:
            yield written()

    return sorted_rows.mapInArrow(run, _REPAIRED.format(id=types[0], turn=types[1]))


_DESCRIBED = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
              "repaired_sha256 string")


def describe_repairs(repaired: DataFrame) -> DataFrame:
    """What ``repair`` found and did, one row per conversation.

    ``gaps`` counts the turn numbers missing between the first and the last one, ``illegal``
    the neighbouring rows whose roles may not follow each other; ``repaired_sha256`` is the
    digest of the repaired turns as ``role:text``, joined by line feeds.  ``repaired`` must come
    straight from ``repair``: its rows are read in their order and none are held.
    """
    types = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in _DESCRIBED.split(", ")]
        out: list[tuple] = []
        now: dict = {}

        def close() -> None:
            turns = now["turns"]
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            out.append((now["conv"], gaps, *(now[f] for f in _FAULTS), now["illegal"], now["cost"], "".join(now["audit"]), now["digest"].hexdigest()))

        def written() -> pa.RecordBatch:
            kinds = [id_kind, *[pa.int64()] * 6, pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names)

        for batch in batches:
            id_kind = batch.schema.field("conv_id").type
            table = batch.to_pydict()
            for conv, step, edit, cost, turn, fault, role, new_role, new_text in zip(
                    *(table[c] for c in ("conv_id", "step", "edit", "cost", "turn", "fault", "role", "new_role", "new_text")), strict=True):
                if step == 1:
                    if now:
                        close()
                    now = {"conv": conv, "turns": None, "before": None, "illegal": 0, "cost": 0, "audit": [], "digest": hashlib.sha256(),
                           "first": True, **dict.fromkeys(_FAULTS, 0)}
                now["cost"] += cost
                now["audit"].append(edit)
                if edit != "I":
                    if fault:
                        now[fault] += 1
                    if now["before"] is not None and now["before"] + role[:1] not in LEGAL:
                        now["illegal"] += 1
                    now["before"] = role[:1]
                    if turn is not None:
                        least, most, different = now["turns"] or (turn, None, 0)
                        now["turns"] = (least, turn, different + (turn != most))
                if edit != "D":
                    now["digest"].update((("" if now["first"] else "\n") + f"{new_role}:{new_text}").encode())
                    now["first"] = False
            if len(out) >= _BATCH_ROWS:
                yield written()
                out.clear()
        if now:
            close()
        if out:
            yield written()

    return repaired.mapInArrow(run, _DESCRIBED.format(id=types))


def describe_all(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """``describe_repairs`` with a row for every id of ``conv_ids`` (conv_id); one without rows has zeros and empty texts."""
    found = describe_repairs(repair(conversations))
    ids = conv_ids.select(F.col("conv_id").alias("_id")).distinct()
    joined = ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return joined.select(F.col("_id").alias("conv_id"), *(F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in found.columns[1:]))
