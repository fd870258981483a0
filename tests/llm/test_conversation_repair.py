"""Cheapest repairs against an exhaustive table of all edits, on conversations made up for the test."""

import random
import re

from roadflow.llm.conversation_repair import BLOCK, WHOLE, apply_repairs, cheapest_edits, find_repairs, number_messages, summarise

TURN_AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}


def all_edits(messages):
    """For every state after the last message the least (cost, edits), tried message by message."""
    best = {"": (0, "")}
    for i in range(len(messages) + 1):
        for _ in range(4):  # inserts
            for state, (cost, audit) in list(best.items()):
                new = cost + 5, audit + "I"
                best[TURN_AFTER[state]] = min(best.get(TURN_AFTER[state], new), new)
        if i == len(messages):
            return min(found for state, found in best.items() if state in ("", "a"))
        role, fault = messages[i]
        step = {}
        for state, (cost, audit) in best.items():
            ways = [(state, 2, "D")]
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                ways.append((TURN_AFTER[state], 1 + more, "R"))
                if role == TURN_AFTER[state] or (role == "s" and state == ""):
                    ways.append((role, more, "K"))
            for to, price, edit in ways:
                new = cost + price, audit + edit
                step[to] = min(step.get(to, new), new)
        best = step


def test_searching_from_both_ends_finds_the_first_of_the_cheapest():
    rng = random.Random(5)
    for _ in range(3000):
        messages = [(rng.choice("suuaat"), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 9))]
        assert cheapest_edits(messages) == all_edits(messages), messages


def test_parts_chain_to_the_whole():
    rng = random.Random(6)
    for _ in range(300):
        messages = [(rng.choice("sua"), rng.choice(["", "", "truncated"])) for _ in range(8)]
        joined = []
        for middle in ("^", "s", "u", "a"):
            a, b = cheapest_edits(messages[:4], "^", (middle,), False), cheapest_edits(messages[4:], middle, WHOLE)
            if a and b:
                joined.append((a[0] + b[0], a[1] + b[1]))
        assert min(joined) == all_edits(messages)


def expected(rows):
    """Summary and repaired messages of one conversation."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, m[1].encode(), m[2].encode()))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit = all_edits(list(zip(initials, faults)))
    left, repaired, state = iter(rows), [], ""
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit != "D":
            state = role[0] if edit == "K" else TURN_AFTER[state]
            repaired.append((role if edit == "K" else {"u": "user", "a": "assistant"}[state], text))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit), repaired


def conversations():
    rng, out = random.Random(7), {}
    for c in range(40):
        said = [rng.choice(["Hello.", "Why?", "So it is", "", " \n", None, "x" * 50_000 + "!"]) for _ in range(rng.randint(1, 12))]
        out[c] = [(rng.choice([None, i, i, i + 1]), rng.choice(["user", "assistant", "system", "tool", None, ""]), text) for i, text in enumerate(said)]
    out[None] = [(1, "user", "No id."), (2, "assistant", "None either.")]
    # One conversation holds most messages and runs over several blocks.
    out[41] = [(i // 2, rng.choice(["user", "assistant"]), rng.choice([f"Turn {i}.", f"Turn {i}", "Again.", ""])) for i in range(2 * BLOCK + 300)]
    return out


def test_conversations_are_repaired(spark):
    made = conversations()
    rows = [(c, *m, 1) for c, ms in made.items() for m in ms]
    random.Random(8).shuffle(rows)
    df = spark.createDataFrame(rows, "conv long, turn long, role string, text string, at long").repartition(3)
    numbered = number_messages(df, "conv", "turn", "role", "text")
    repairs = find_repairs(numbered)
    found = {r.c: r for r in summarise(repairs).collect()}
    repaired = {}
    for r in apply_repairs(numbered, repairs).orderBy("position").collect():
        repaired.setdefault(r.conversation, []).append(r)
    assert len(found) == len(made) == len(repaired)
    for c, messages in made.items():
        summary, kept = expected(messages)
        r = found["" if c is None else f"={c}"]
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == summary, c
        assert [(m.role, m.text) for m in repaired[c] if m.edit != "D"] == kept
        assert "".join(m.edit for m in repaired[c]) == r.audit
        assert re.fullmatch("(s?(ua)+)?", "".join(m.role[0] for m in repaired[c] if m.edit != "D"))


def test_no_messages(spark):
    numbered = number_messages(spark.createDataFrame([], "conv long, turn long, role string, text string"), "conv", "turn", "role", "text")
    repairs = find_repairs(numbered)
    assert summarise(repairs).count() == apply_repairs(numbered, repairs).count() == 0
