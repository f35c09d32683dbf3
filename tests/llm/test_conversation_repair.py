"""Repairs of conversations against a search through all edit lists.

All messages here are made up for the test, faults included.
"""

from __future__ import annotations

import hashlib
import random
import re

from paddock.llm import conversation_repair
from paddock.llm.conversation_repair import Node, Repair, precedes, repair_report, repaired_messages


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        shown = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        found.append("blank" if not shown else "duplicate" if (role, text) in seen
                     else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def plain_repair(rows):
    """The cheapest edit list by trying all of them, with whole strings and message lists."""
    best = {"": (0, "", ())}  # initials so far, cut to what matters -> cost, audit, messages
    flaws = faults(rows)

    def offer(to, state, entry):
        if state not in to or entry < to[state]:
            to[state] = entry

    def follow(state):
        return "a" if state == "u" else "u"

    def inserted(states):
        states = dict(states)
        for _ in range(3):
            for state, (cost, audit, done) in list(states.items()):
                role = {"u": "user", "a": "assistant"}[follow(state)]
                offer(states, follow(state), (cost + 5, audit + "I", (*done, f"{role}:")))
        return states

    for (role, text), flaw in zip(rows, flaws, strict=True):
        after = {}
        for state, (cost, audit, done) in inserted(best).items():
            offer(after, state, (cost + 2, audit + "D", done))
            if flaw in ("blank", "duplicate"):
                continue
            cost += 5 * (flaw == "truncated")
            name = {"u": "user", "a": "assistant"}[follow(state)]
            offer(after, follow(state), (cost + 1, audit + "R", (*done, f"{name}:{text}")))
            if role[:1] == follow(state) or (state == "" and role[:1] == "s"):
                offer(after, role[:1], (cost, audit + "K", (*done, f"{role}:{text}")))
        best = after
    return min(x for state, x in inserted(best).items() if state in ("", "a"))


def invented(rng, size):
    texts = ["One.", "Two!", "Three?", "cut off", " \n", "", "Four. ", "Five."]
    return [(rng.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]),
             rng.choice(texts)) for _ in range(size)]


def repaired(rows):
    edits, lines = [], []

    def emit(edit, role, text):
        edits.append(edit)
        if role is not None:
            lines.append(f"{role}:{text}")

    repair = Repair(emit)
    for role, text in rows:
        repair.add(role, text)
    return repair.finish(), "".join(edits), tuple(lines)


def test_repairs_equal_a_search_through_all(monkeypatch):
    rng = random.Random(3)
    cases = [invented(rng, rng.randrange(12)) for _ in range(1500)]
    for rows in cases:
        assert repaired(rows) == plain_repair(rows), rows
    monkeypatch.setattr(conversation_repair, "HELD", 3)  # edits are handed out early
    for rows in cases + [invented(rng, 300) for _ in range(5)]:
        assert repaired(rows) == plain_repair(rows), rows


def test_colliding_hashes_do_not_mislead():
    rng = random.Random(4)
    nodes = {"": Node()}
    for _ in range(400):
        text = rng.choice(list(nodes))
        edit = rng.choice("DIKR")
        if text + edit not in nodes:
            nodes[text + edit] = Node(edit, nodes[text], modulus=3)
    for _ in range(20_000):
        x, y = rng.choice(list(nodes)), rng.choice(list(nodes))
        assert precedes(nodes[x], nodes[y]) == (x < y), (x, y)


def test_long_conversation_keeps_few_texts():
    most, repair = 0, Repair(lambda edit, role, text: None)
    for k in range(5000):
        repair.add(("user", "assistant")[k % 2], f"Message {k}.")
        most = max(most, len(repair.held))
    assert repair.finish() == 0 and most <= conversation_repair.HELD


def test_report_and_messages_of_a_table(spark):
    rows = [(1, 0, "user", "Hello."), (1, 2, "assistant", "Good day."), (1, 2, "assistant", "Good day."),
            (2, None, None, None), (2, 4, "system", "Be brief."), (2, 5, "user", "Why?"),
            (3, 1, "assistant", "")]
    table = spark.createDataFrame([(*x, "x") for x in rows],
                                  "conv_id long, turn long, role string, text string, cost string")
    found = {r.conv_id: r for r in repair_report(table).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1])[1:] == (1, 0, 1, 0, 1, 2, "KKD", sha("user:Hello.\nassistant:Good day."))
    assert tuple(found[2])[1:8] == (0, 1, 0, 0, 1, 4, "DRR")
    assert tuple(found[3])[1:] == (0, 1, 0, 0, 0, 2, "D", sha(""))
    messages = repaired_messages(table).where("conv_id = 1").orderBy("position").collect()
    assert [tuple(r) for r in messages] == [(1, 0, "user", "Hello.", "K"),
                                            (1, 1, "assistant", "Good day.", "K")]
    assert repair_report(table.where("false")).collect() == []
