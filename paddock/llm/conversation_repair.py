"""Repair of conversations: the cheapest edits that give a well-formed exchange, with an audit.

A well-formed conversation is empty or an optional system message followed by pairs of a user's
and an assistant's message. A pass over the messages keeps, for each way the repaired part can end,
the cheapest edits so far. Edit lists share their beginnings as linked nodes, so no list is ever
copied; of equally cheap lists the one that comes first in ASCII order counts, which a search for
their longest common beginning decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits; a message that ends in the middle of a sentence costs more to keep.
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Messages to hold before those whose edit is certain are let go.
HELD = 256
BLANKS = " \t\n\v\f\r"
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state that a user's or assistant's message leads to, and how it is then named.
_NEXT = {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER, _USER: _ASSISTANT}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_MODULUS, _BASE = (1 << 61) - 1, 0x1F3D5B79A2C4E681


class Node:
    """The last edit of a list, with links to the edits 1, 2, 4, ... places before it and a rolling
    hash of the whole list."""

    __slots__ = ("edit", "depth", "hash", "up")

    def __init__(self, edit: str = "", parent: Node | None = None, modulus: int = _MODULUS) -> None:
        self.edit, self.up = edit, ()
        self.depth, self.hash = 0, 0
        if parent is not None:
            self.depth = parent.depth + 1
            self.hash = (parent.hash * _BASE + ord(edit)) % modulus
            up = [parent]
            while len(up[-1].up) >= len(up):
                up.append(up[-1].up[len(up) - 1])
            self.up = tuple(up)


def _ancestor(node: Node, depth: int) -> Node:
    while node.depth > depth:
        node = node.up[(node.depth - depth).bit_length() - 1]
    return node


def precedes(x: Node, y: Node) -> bool:
    """Whether the edit list that ends in ``x`` comes before that of ``y`` in ASCII order."""
    depth = min(x.depth, y.depth)
    a, b, differ = _ancestor(x, depth), _ancestor(y, depth), None
    if a.hash != b.hash:
        for k in range(len(a.up) - 1, -1, -1):
            if k < min(len(a.up), len(b.up)) and a.up[k].hash != b.up[k].hash:
                a, b = a.up[k], b.up[k]
        differ, a, b = (a, b), a.up[0], b.up[0]
    # Equal lists are the same node. Different nodes with one hash are a collision: walk back to
    # where the lists really part.
    while a is not b:
        if a.edit != b.edit:
            differ = a, b
        a, b = a.up[0], b.up[0]
    return x.depth < y.depth if differ is None else differ[0].edit < differ[1].edit


def _common(nodes: list[Node]) -> Node:
    """The last edit that all lists share."""
    first = nodes[0]
    for other in nodes[1:]:
        depth = min(first.depth, other.depth)
        first, other = _ancestor(first, depth), _ancestor(other, depth)
        while first is not other:
            step = next((k for k in range(min(len(first.up), len(other.up)) - 1, -1, -1)
                         if first.up[k] is not other.up[k]), 0)
            first, other = first.up[step], other.up[step]
    return first


class Repair:
    """Repairs one conversation, given message by message.

    ``emit(edit, role, text)`` receives every edit in order with the message that it leaves (a
    deleted one has the role None) as soon as no later message can change it. Until then the texts
    are held; of older messages only a digest stays, to recognise repeated ones.
    """

    def __init__(self, emit: Callable[[str, str | None, str], None]) -> None:
        self.emit = emit
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.root = Node()
        self.best: dict[int, tuple[int, Node]] = {_START: (0, self.root)}
        self.state, self.held = _START, []
        self.seen: set[tuple[str, bytes]] = set()
        self.before: str | None = None

    def _offer(self, best: dict, state: int, cost: int, edit: str, parent: Node) -> None:
        if state not in best or cost <= best[state][0]:
            node = Node(edit, parent)
            if state not in best or cost < best[state][0] or precedes(node, best[state][1]):
                best[state] = cost, node

    def _insert(self) -> None:
        for state in (_START, _SYSTEM, _ASSISTANT, _USER):
            if state in self.best:
                cost, node = self.best[state]
                self._offer(self.best, _NEXT[state], cost + INSERT, "I", node)

    def add(self, role: str | None, text: str | None) -> None:
        """The next message; a null role is an unknown one, a null text is blank."""
        role, text = role or "", text or ""
        shown = text.rstrip(BLANKS)
        key = role, hashlib.blake2b(text.encode(), digest_size=16).digest()
        blank, duplicate = not shown, key in self.seen
        truncated = not blank and not duplicate and shown[-1] not in ".!?"
        self.seen.add(key)
        self.blank += blank
        self.duplicate += duplicate and not blank
        self.truncated += truncated
        if self.before is not None:
            self.illegal += self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        self._insert()
        best: dict[int, tuple[int, Node]] = {}
        for state, (cost, node) in self.best.items():
            self._offer(best, state, cost + DELETE, "D", node)
            if blank or duplicate:
                continue
            cost += TRUNCATED * truncated
            following = _NEXT[state]
            self._offer(best, following, cost + RELABEL, "R", node)
            if role[:1] == _ROLES[following][0]:
                self._offer(best, following, cost, "K", node)
            elif role[:1] == "s" and state == _START:
                self._offer(best, _SYSTEM, cost, "K", node)
        # From any end, two inserted messages and a deleted one lead to where any other can go.
        most = min(cost for cost, _ in best.values()) + 2 * INSERT + DELETE
        self.best = {state: x for state, x in best.items() if x[0] <= most}
        self.held.append((role, text))
        if len(self.held) % HELD == 0:
            self._settle(_common([node for _, node in best.values()]))

    def _settle(self, last: Node) -> None:
        """Hands out the edits up to ``last``, which becomes the beginning of all lists."""
        if last is self.root:
            return
        edits, node = [], last
        while node is not self.root:
            edits.append(node.edit)
            node = node.up[0]
        used = 0
        for edit in reversed(edits):
            role, text = ("", "") if edit == "I" else self.held[used]
            used += edit != "I"
            if edit == "D":
                self.emit(edit, None, text)
                continue
            system = edit == "K" and self.state == _START and role[:1] == "s"
            self.state = _SYSTEM if system else _NEXT[self.state]
            self.emit(edit, role if edit == "K" else _ROLES[self.state], text)
        self.held = self.held[used:]
        # Links past the new beginning would keep all older edits in memory.
        for _, node in self.best.values():
            while node is not last and node.depth > last.depth:
                node.up = tuple(x for x in node.up if x.depth >= last.depth)
                node = node.up[0]
        last.up, self.root = (), last

    def finish(self) -> int:
        """Ends the conversation; returns the cost of the edits."""
        self._insert()
        ends = [self.best[x] for x in (_START, _ASSISTANT) if x in self.best]
        cost, node = ends[0]
        for other, last in ends[1:]:
            if other < cost or other == cost and precedes(last, node):
                cost, node = other, last
        self.best = {}
        self._settle(node)
        return cost


def _in_order(messages: DataFrame) -> DataFrame:
    """Whole conversations side by side, each by turn (nulls first), then role and text."""
    rows = messages.select(F.col("conv_id").cast("long").alias("conv_id"),
                           F.col("turn").cast("long").alias("turn"),
                           F.col("role").cast("string").alias("role"),
                           F.col("text").cast("string").alias("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for part in (batch.slice(k, 1024) for k in range(0, len(batch), 1024)):
            yield from zip(*(x.to_pylist() for x in part.columns), strict=True)


def repaired_messages(messages: DataFrame) -> DataFrame:
    """The messages of repaired conversations.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    Returns ``conv_id``, ``position`` (from 0), ``role``, ``text`` and ``edit``: K kept, R another
    role, I inserted without text. Conversations of which nothing is left have no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, repair, now, position = [], None, None, 0

        def emit(edit: str, role: str | None, text: str) -> None:
            nonlocal position
            if role is not None:
                done.append((now, position, role, text, edit))
                position += 1

        for conv_id, _, role, text in _rows(batches):
            if repair is None or conv_id != now:
                if repair is not None:
                    repair.finish()
                repair, now, position = Repair(emit), conv_id, 0
            repair.add(role, text)
            if len(done) >= 1000:
                yield _batch(done, names, types)
                done.clear()
        if repair is not None:
            repair.finish()
        yield _batch(done, names, types)

    names = ["conv_id", "position", "role", "text", "edit"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    return _in_order(messages).mapInArrow(
        scan, "conv_id long, position long, role string, text string, edit string")


def repair_report(messages: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it is repaired, one row per ``conv_id``.

    Returns ``gaps`` (turns missing between the first and the last), the messages that are ``blank``,
    else ``duplicate`` (role and text seen before), else ``truncated`` (no sentence end), the
    ``illegal`` neighbours by role, the ``cost`` of the edits, ``audit`` (their initials: Keep,
    Rerole, Delete, Insert) and ``repaired_sha256`` (of the repaired lines ``role:text``).
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
             "repaired_sha256"]
    types = [pa.int64(), *[pa.int64()] * 6, pa.string(), pa.string()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, repair, now, turns = [], None, None, []
        audit, digest, lines = [], hashlib.sha256(), 0

        def emit(edit: str, role: str | None, text: str) -> None:
            nonlocal lines
            audit.append(edit)
            if role is not None:
                digest.update(("\n" * (lines > 0) + f"{role}:{text}").encode())
                lines += 1

        def report() -> tuple:
            cost = repair.finish()
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            return (now, gaps, repair.blank, repair.duplicate, repair.truncated, repair.illegal,
                    cost, "".join(audit), digest.hexdigest())

        for conv_id, turn, role, text in _rows(batches):
            if repair is None or conv_id != now:
                if repair is not None:
                    done.append(report())
                repair, now, turns = Repair(emit), conv_id, []
                audit, digest, lines = [], hashlib.sha256(), 0
            if turn is not None:  # the first, the last and the number of different turns so far
                turns = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
            repair.add(role, text)
            if len(done) >= 1000:
                yield _batch(done, names, types)
                done.clear()
        if repair is not None:
            done.append(report())
        yield _batch(done, names, types)

    return _in_order(messages).mapInArrow(
        scan, "conv_id long, gaps long, blank long, duplicate long, truncated long, "
              "illegal long, cost long, audit string, repaired_sha256 string")


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(x), t) for x, t in zip(columns, types, strict=True)], names=names)
