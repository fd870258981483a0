"""Repairing conversations whose messages were lost, emptied, repeated, cut short or given the wrong role.

A conversation is whole if an optional system message is followed by pairs of user and assistant. Edits lead there at a cost: keep a
message (K), give it another role (R), delete it (D), insert an empty one (I). The edits of a conversation are a
path through a lattice, whose nodes say how many messages are done and whose turn it is. The cheapest path is
searched from both ends at once.

Messages are numbered over the whole table and worked on in blocks of consecutive ones. A conversation that
runs over several blocks is solved in each for every way to enter and leave it, and these solutions are then chained.
"""

from __future__ import annotations

from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roadflow.llm.ordering import number_rows

#: Messages worked on together: 2^BITS.
BITS = 10
BLOCK = 1 << BITS
SPACE = " \t\n\x0b\x0c\r"
RETYPE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
#: Who spoke last (^: nobody yet), and who must be next.
NEXT = {"^": "u", "s": "u", "a": "u", "u": "a"}
STATES = tuple(NEXT)
NAMES = {"u": "user", "a": "assistant"}
WHOLE = ("^", "a")  # a conversation may end after these

COUNTS = ["blank", "duplicate", "truncated", "illegal"]
FOUND = T.StructType().add("c", "string").add("block", "long").add("runs_on", "boolean")
for _name in ("first_turn", "last_turn", "turns", *COUNTS):
    FOUND = FOUND.add(_name, "long")
#: A way through a block: who spoke last before and after it ("": it ends there), and the edits' place among those of all ways.
FOUND = FOUND.add("enter", "string").add("leave", "string").add("cost", "long").add("audit", "string").add("place", "long")


def after(state: str, edit: str, role: str) -> str | None:
    """Who spoke last once a message of ``role`` (its initial) has had this edit; None if the edit isn't allowed there."""
    if edit == "D":
        return state
    if edit == "K":
        return role if role == NEXT[state] or (role, state) == ("s", "^") else None
    return NEXT[state]


def cheapest_edits(messages: list[tuple[str, str]], enter: str = "^", leave: tuple[str, ...] = WHOLE, ends: bool = True) -> tuple[int, str] | None:
    """The least cost to lead from ``enter`` to one of ``leave``, and its edits (of equal ones the first in ASCII order).

    ``messages`` are pairs of a role's initial and a fault ("": none). Nothing is inserted after the last one unless the conversation ``ends``.
    Two searches, from the start and from the end, settle nodes by cost. They meet where an edit joins nodes that both have
    settled, and go on until no further crossing can be as cheap as the best.
    """
    n = len(messages)

    def edits(i: int):
        """The edits that message ``i`` allows, with their costs."""
        fault = messages[i][1]
        if fault in ("blank", "duplicate"):
            return (("D", DELETE),)
        more = CUT_SHORT if fault == "truncated" else 0
        return ("K", more), ("R", RETYPE + more), ("D", DELETE)

    def forward(i: int, state: str):
        if i < n or ends:
            yield i, NEXT[state], INSERT, "I"
        if i < n:
            for edit, cost in edits(i):
                if to := after(state, edit, messages[i][0]):
                    yield i + 1, to, cost, edit

    def backward(i: int, state: str):
        if i < n or ends:
            yield from ((i, s, INSERT, "I") for s in STATES if NEXT[s] == state)
        if i:
            for edit, cost in edits(i - 1):
                yield from ((i - 1, s, cost, edit) for s in STATES if after(s, edit, messages[i - 1][0]) == state)

    # Heaps of (cost, messages done, edits, node). A free edit always does a message, so equal costs settle in the right order.
    heaps = [[(0, 0, "", (0, enter))], sorted((0, 0, "", (n, s)) for s in leave)]
    settled: tuple[dict, dict] = {}, {}
    best = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = heaps[1][0][0] < heaps[0][0][0]  # the search that has come less far: 0 from the start, 1 from the end
        cost, done, audit, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = cost, audit
        met = [(cost, "", settled[not side][node])] if node in settled[not side] else []
        for i, state, more, edit in (backward if side else forward)(*node):
            joined = edit + audit if side else audit + edit
            if (i, state) not in settled[side]:
                heappush(heaps[side], (cost + more, n - i if side else i, joined, (i, state)))
            if (i, state) in settled[not side]:
                met.append((cost + more, edit, settled[not side][i, state]))
        for so_far, edit, (rest, other) in met:
            whole = so_far + rest, other + edit + audit if side else audit + edit + other
            best = min(best or whole, whole)
    return best


def _solve(rows: pa.Table) -> pa.Table:
    """The conversations of a block: counts, and the cheapest edits for each way to enter and leave the block (just one if it lies in it whole)."""
    rows = rows.sort_by("at")
    block, out = rows["block"][0].as_py(), []
    for _, run in groupby(zip(*(rows[c].to_pylist() for c in ("at", "c", "turn", "initial", "fault"))), key=lambda m: m[1]):
        run = list(run)
        own = [m for m in run if m[0] // BLOCK == block]  # the others are the neighbours from the blocks beside this one
        if not own:
            continue
        begins, ends = run[0] is own[0], run[-1] is own[-1]
        turns, faults = [m[2] for m in own if m[2] is not None], [m[4] for m in own]
        seen = run if ends else run[:-1]
        illegal = sum(a[3] + b[3] not in ("su", "ua", "au") for a, b in zip(seen, seen[1:]))
        new_turns = len(set(turns)) - (not begins and run[0][2] in turns)
        counts = min(turns, default=None), max(turns, default=None), new_turns, *map(faults.count, COUNTS[:3]), illegal
        ways = [(a, b) for a in (STATES if not begins else "^") for b in ([(s,) for s in STATES] if not ends else [WHOLE])]
        solved = [(a, b, found) for a, b in ways if (found := cheapest_edits([m[3:] for m in own], a, b, ends))]
        order = sorted({found[1] for *_, found in solved})
        out += [(own[0][1], block, not (begins and ends), *counts, a, "" if ends else b[0], *found, order.index(found[1])) for a, b, found in solved]
    return pa.table([pa.array(column, t) for column, t in zip(zip(*out) if out else [[]] * len(FOUND), to_arrow_schema(FOUND).types)], names=FOUND.names)


def _chain(ways: pa.Table) -> pa.Table:
    """Of a conversation over several blocks: the ways through each that are cheapest together, with the first edits of equal ones."""
    blocks = {block: list(ways) for block, ways in groupby(sorted(ways.to_pylist(), key=lambda w: w["block"]), key=lambda w: w["block"])}
    to_go, least = {}, {"": 0}  # by who spoke last, the cost of all that follows a block
    for block in reversed(blocks):
        to_go[block], least = least, {}
        for way in blocks[block]:
            if way["leave"] in to_go[block]:
                cost = way["cost"] + to_go[block][way["leave"]]
                least[way["enter"]] = min(cost, least.get(way["enter"], cost))
    state, chosen = "^", []
    for block, ways_here in blocks.items():
        possible = [w for w in ways_here if w["enter"] == state and w["leave"] in to_go[block]]
        chosen.append(min(possible, key=lambda w: (w["cost"] + to_go[block][w["leave"]], w["place"])))
        state = chosen[-1]["leave"]
    return pa.table({c: [w[c] for w in chosen] for c in ("c", "block", "enter", "leave")})


def number_messages(messages: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The messages in the order of conversation, turn (null first), role and text, with their number ``at``.

    A null role or text becomes an empty one, and messages with a null conversation form one of their own. Other columns are left out.
    """
    c = F.coalesce(F.concat(F.lit("="), F.col(conversation).cast("string")), F.lit(""))
    whole = [F.coalesce(name, F.lit("")).alias(to) for name, to in ((role, "role"), (text, "text"))]
    rows = messages.select(c.alias("c"), F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), *whole)
    return number_rows(rows, ["c", "turn", "role", "text"], "at", 0).withColumn("block", F.shiftright("at", BITS)).checkpoint()


def find_repairs(numbered: DataFrame) -> DataFrame:
    """The cheapest edits (``audit``, at ``cost``) of each conversation ``c``, block by block, with what is wrong there.

    The first fault of a message counts: ``blank`` (white space only), ``duplicate`` (its role and text came earlier in the conversation),
    ``truncated`` (no ``.``, ``!`` or ``?`` at its end). ``illegal`` counts neighbours whose roles may not follow each other, and
    ``turns`` the different turns from ``first_turn`` to ``last_turn`` that did not occur in the block before.
    """
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)).alias("end")
    first = numbered.groupBy("c", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("end") == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated").otherwise("")
    narrow = numbered.select("at", "c", "turn", F.left("role", F.lit(1)).alias("initial"), end).join(first, "at", "left")
    # The first and last message of a block also go to the block beside it, which sees from them whether a conversation runs on.
    blocks = F.explode(F.array_distinct(F.array(*[F.shiftright(F.col("at") + d, BITS) for d in (-1, 0, 1)])))
    ways = narrow.select("at", "c", "turn", "initial", fault.alias("fault"), blocks.alias("block")).groupBy("block").applyInArrow(_solve, FOUND).checkpoint()
    long = ways.where("runs_on")
    chosen = long.select("c", "block", "enter", "leave", "cost", "place").groupBy("c").applyInArrow(_chain, "c string, block long, enter string, leave string")
    return ways.where("not runs_on").unionByName(long.join(chosen, ["c", "block", "enter", "leave"], "left_semi").select(ways.columns)).drop("runs_on", "leave", "place")


def apply_repairs(numbered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The messages with their ``edit``, in the order of ``position``: inserted ones (I) added, deleted ones (D) still listed, roles as repaired."""
    out = T.StructType([numbered.schema["conversation"]]).add("position", "long").add("turn", "long").add("edit", "string").add("role", "string").add("text", "string")

    def edit(rows: pa.Table, repairs: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        audits = {r["c"]: r for r in repairs.to_pylist()}
        done, at = [], 0  # row, its text's row (none if inserted), edit, role
        roles, names = rows["role"].to_pylist(), rows["c"].to_pylist()
        while at < len(names):
            start, state = at, audits[names[at]]["enter"]
            for step in audits[names[at]]["audit"]:
                if step == "I":
                    state = NEXT[state]
                    done.append((start, None, step, NAMES[state]))
                    continue
                state = after(state, step, roles[at][:1])
                done.append((at, at, step, NAMES[state] if step == "R" else roles[at]))
                at += 1
        near, own, edits, roles = map(list, zip(*done))
        own, first = pa.array(own, pa.int64()), rows["block"][0].as_py() << 32
        columns = [rows["conversation"].take(pa.array(near)), pa.array(range(first, first + len(near))), rows["turn"].take(own), pa.array(edits), pa.array(roles)]
        return pa.table([*columns, rows["text"].take(own).fill_null("")], names=out.names)

    return numbered.groupBy("block").cogroup(repairs.select("block", "c", "enter", "audit").groupBy("block")).applyInArrow(edit, out)


def summarise(repairs: DataFrame) -> DataFrame:
    """One row for each conversation ``c``: ``gaps`` (turns missing between the first and the last), all counts, ``cost`` and ``audit``."""
    total = [F.sum(c).alias(c) for c in (*COUNTS, "cost")]
    gaps = F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns"), F.lit(0)).alias("gaps")
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "audit"))), lambda a: a["audit"]), "").alias("audit")
    return repairs.groupBy("c").agg(gaps, *total, audit)
