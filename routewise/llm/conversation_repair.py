"""Repair of chat conversations whose turns are blank, repeated, cut off or out of order.

A good conversation is an optional system turn, then user and assistant in turn. The cheapest
edits that lead there are found by the Viterbi algorithm over what the repaired part ends
with. Each state keeps one survivor, a leaf of a tree of edits that point back; nodes count who
still needs them. Once all survivors descend from one edit, everything up to it is final and is
handed out, so only edits that a later turn may still change are kept. Of paths that cost the
same, the one whose edits come first in the alphabet wins. No path begins with a whole other one,
as each edit of a turn ends its part, so survivors keep their order and a tie is settled by it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space: the blank and the controls 9 to 13. A complete text ends with one of ``ENDS``.
SPACE = " \t\n\x0b\x0c\r"
ENDS = (".", "!", "?")

#: Costs of the edits, and of keeping a text that is cut off.
RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

#: What the repaired part ends with: nothing yet, a system turn, a user turn or an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)

#: Most that it can cost more to go on from the second state as planned for the first. A survivor
#: that costs more than another one and this together is on no cheapest path.
DETOUR = {
    EMPTY: {ASSISTANT: DELETE, USER: INSERT + DELETE, SYSTEM: 2 * INSERT},
    SYSTEM: {EMPTY: 0, ASSISTANT: 0, USER: INSERT},
    USER: {EMPTY: INSERT, SYSTEM: INSERT, ASSISTANT: INSERT},
    ASSISTANT: {EMPTY: 0, USER: INSERT, SYSTEM: 2 * INSERT},
}

_AFTER = {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
_ROLES = {USER: "user", ASSISTANT: "assistant"}


def _inserts(state: int) -> list[tuple[int, str]]:
    """States reached by inserting turns, with the edits: no insert, one or two."""
    once, twice = _AFTER[state], _AFTER[_AFTER[state]]
    return [(state, ""), (once, "I")] + ([(twice, "II")] if twice != state else [])


def _moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """Ways over a turn: (state before, state after, cost, edits)."""
    found = []
    for start in (EMPTY, SYSTEM, USER, ASSISTANT):
        for state, edits in _inserts(start):
            cost = INSERT * len(edits)
            found.append((start, state, cost + DELETE, edits + "D"))
            if fault in ("blank", "duplicate"):
                continue
            cost += CUT_OFF * (fault == "truncated")
            found.append((start, _AFTER[state], cost + RENAME, edits + "R"))
            if state == EMPTY and initial == "s":
                found.append((start, SYSTEM, cost, edits + "K"))
            elif initial == _ROLES[_AFTER[state]][0]:
                found.append((start, _AFTER[state], cost, edits + "K"))
    return found


class Edit:
    """A node of the tree of edits: what was done to which turn, and who still needs it."""

    __slots__ = ("before", "letter", "role", "turn", "next", "held")

    def __init__(self, before: Edit | None, letter: str = "", role: str | None = None, turn: tuple | None = None):
        self.before, self.letter, self.role, self.turn = before, letter, role, turn
        self.next: list[Edit] = []
        self.held = 0
        if before:
            before.next.append(self)


class Repair:
    """The cheapest edits of one conversation, handed out as soon as no later turn can change them."""

    _known: dict[tuple[str, str | None], list[tuple[int, int, int, str]]] = {}

    def __init__(self) -> None:
        self.root = Edit(None)
        self.root.held = 1
        self.survivors = {EMPTY: (0, 0, self.root)}  # cost, place in the order of paths, last edit

    def add(self, role: str | None, fault: str | None, turn: tuple) -> Iterator[Edit]:
        """Take the next turn; returns the edits that are final now."""
        initial = (role or "")[:1]
        initial = initial if initial in ("s", "u", "a") else ""
        moves = self._known.get((initial, fault)) or self._known.setdefault((initial, fault), _moves(initial, fault))
        return self._advance(moves, role, turn)

    def finish(self) -> Iterator[Edit]:
        """Complete the last exchange; returns the edits that are left."""
        ends = [(EMPTY, EMPTY, 0, ""), (ASSISTANT, EMPTY, 0, ""), (USER, EMPTY, INSERT, "I"), (SYSTEM, EMPTY, 2 * INSERT, "II")]
        return self._advance(ends, None, None)

    def _advance(self, moves: list[tuple[int, int, int, str]], role: str | None, turn: tuple | None) -> Iterator[Edit]:
        best: dict[int, tuple[int, int, str, int]] = {}
        for start, state, cost, edits in moves:
            if start in self.survivors:
                before, place, _ = self.survivors[start]
                path = (before + cost, place, edits, start)
                if state not in best or path < best[state]:
                    best[state] = path
        best = {s: v for s, v in best.items() if all(v[0] <= best[o][0] + more for o, more in DETOUR[s].items() if o in best)}
        survivors = {}
        for place, (state, (cost, _, edits, start)) in enumerate(sorted(best.items(), key=lambda x: x[1][1:3])):
            node, at = self.survivors[start][2], start
            for letter in edits:
                if letter in "IR":
                    at = _AFTER[at]
                    node = Edit(node, letter, _ROLES[at], turn if letter == "R" else None)
                else:
                    node = Edit(node, letter, role, turn)
            node.held += 1
            survivors[state] = (cost, place, node)
        for *_, node in self.survivors.values():
            node.held -= 1
            while node is not self.root and not node.held and not node.next:
                node.before.next.remove(node)
                node = node.before
        self.survivors = survivors
        return self._final()

    def _final(self) -> Iterator[Edit]:
        while not self.root.held and len(self.root.next) == 1:
            self.root = self.root.next[0]
            self.root.before = None
            yield self.root


def _fault(seen: Column) -> Column:
    """The first fault of a turn; null if it has none."""
    end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    return (
        F.when(end == "", "blank")
        .when(seen, "duplicate")
        .when(~F.right(end, F.lit(1)).isin(*ENDS), "truncated")
    )


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, names = None, ("turn", "old_role", "fault", "edit", "role", "text")
    rows: list[tuple] = []
    now, repair = None, None

    def keep(edits: Iterator[Edit]) -> None:
        for e in edits:
            turn, old_role, fault, text = e.turn or (None, None, None, "")
            rows.append((now[0], turn, old_role, fault, e.letter, e.role, text))

    def full() -> pa.RecordBatch:
        kinds = [schema.field("conv_id").type, schema.field("turn").type, *[pa.string()] * 5]
        out = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names=["conv_id", *names])
        rows.clear()
        return out

    for batch in batches:
        schema = batch.schema
        for conv, turn, role, text, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")), strict=True):
            if now != (conv,):
                if repair:
                    keep(repair.finish())
                now, repair = (conv,), Repair()
            keep(repair.add(role, fault, (turn, role, fault, text)))
            if len(rows) >= 4096:
                yield full()
    if repair:
        keep(repair.finish())
    if rows:
        yield full()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, one row for each, in order.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are passed over. Turns are
    taken by number, missing numbers first, then by role and text. Returned are ``conv_id``, ``turn``,
    ``old_role``, ``fault`` (``blank``, ``duplicate``, ``truncated`` or null), ``edit`` (Keep, Rename, Delete,
    Insert by initial), ``role`` and ``text``; the repaired conversation is all rows but those of ``D``. A
    row of ``I`` is new and has an empty text. A null text is blank, a null role has to be renamed, rows
    without ``conv_id`` are one conversation, and a repeated row is a duplicate.

    The rows of a conversation follow each other in one partition, where :func:`conversation_digests`
    needs them. Repeats are found by text, so they are looked for in many tasks however long a
    conversation is.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    by_text = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    judged = turns.withColumn("seen", F.row_number().over(by_text) > 1).withColumn("fault", _fault(F.col("seen")))
    order = [F.asc_nulls_first(c) for c in ("conv_id", "turn", "role", "text", "seen")]
    kinds = dict(turns.dtypes)
    schema = f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, old_role string, fault string, edit string, role string, text string"
    return judged.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_repair, schema)


class _Digest:
    """What one conversation amounts to, gathered edit by edit."""

    LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}

    def __init__(self) -> None:
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.turns: list = []
        self.n_turns = 0
        self.last_role: str | None = None
        self.edits: list[str] = []
        self.text = hashlib.sha256()
        self.started = False

    def add(self, turn, old_role: str | None, fault: str | None, edit: str, role: str | None, text: str | None) -> None:
        self.edits.append(edit)
        self.counts["cost"] += {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            initial = (old_role or "")[:1]
            if self.last_role is not None:
                self.counts["illegal"] += (self.last_role, initial) not in self.LEGAL
            self.last_role = initial
            if fault:
                self.counts[fault] += 1
            if fault == "truncated" and edit != "D":
                self.counts["cost"] += CUT_OFF
            if turn is not None and (not self.turns or turn != self.turns[1]):
                self.turns = [self.turns[0] if self.turns else turn, turn]
                self.n_turns += 1
        if edit != "D":
            self.text.update(("\n" * self.started + f"{role}:{text}").encode())
            self.started = True

    def row(self) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.n_turns if self.turns else 0
        return (gaps, *self.counts.values(), "".join(self.edits), self.text.hexdigest())


_DIGEST = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", *[field.split()[0] for field in _DIGEST.split(", ")]]
    now, digest, kind = None, None, None
    for batch in batches:
        rows = []
        kind = batch.schema.field("conv_id").type
        columns = ("conv_id", "turn", "old_role", "fault", "edit", "role", "text")
        for conv, *edit in zip(*(batch.column(c).to_pylist() for c in columns), strict=True):
            if now != (conv,):
                if digest:
                    rows.append((now[0], *digest.row()))
                now, digest = (conv,), _Digest()
            digest.add(*edit)
        if rows:
            yield _digest_batch(rows, kind, names)
    if digest:
        yield _digest_batch([(now[0], *digest.row())], kind, names)


def _digest_batch(rows: list[tuple], kind: pa.DataType, names: list[str]) -> pa.RecordBatch:
    kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names=names)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`, taken as it returns them.

    ``gaps`` are missing turn numbers between the first and the last; ``blank``, ``duplicate`` and ``truncated``
    count faults, ``illegal`` neighbouring turns whose roles may not follow each other; ``cost`` and ``audit``
    are those of the edits, ``repaired_sha256`` digests the lines ``role:text`` of the repaired conversation.
    """
    return repaired.mapInArrow(_digest, f"conv_id {dict(repaired.dtypes)['conv_id']}, {_DIGEST}")
