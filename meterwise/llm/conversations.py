"""Repair of conversations whose turns don't alternate, repeat each other, are empty or break off.

A sound conversation has at most one system turn, first, and then user and assistant turns in pairs; it may also be empty.
A turn can be kept, given the other speaker's role or deleted, and empty turns can be inserted. The cheapest edits are found
turn by turn: for each role that may come last, the best edits so far survive. The survivors' edits form a tree that grows at
its tips. A branch without survivors is cut off, and as soon as all survivors share an edit, that edit is certain and leaves
the tree with its turn. So memory holds only the turns that are still open, however long a conversation is.

Of equally cheap edits those that read first in alphabetical order win. That compares complete histories, but no history has to
be read again: two different ones never begin alike to the end of either, so the order of the survivors decides for all
that follows from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: An unfinished turn that stays costs this much more.
UNFINISHED_COST = 3
#: With two inserted turns and a deleted one, any survivor can follow any other's lead, so one that costs more than this
#: above the cheapest can't win.
SLACK = 2 * COSTS[INSERT] + COSTS[DELETE]
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Who may speak after whom, by the role's first letter.
KEPT = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The speaker whose turn it is when an empty turn is inserted or a role changed.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Empty turns that complete a conversation which ends after this speaker.
MISSING = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
SPACE = r"\x20\x09-\x0D"


@dataclass(eq=False)
class _Step:
    """What was done with one turn (and an inserted one before it), as a node of the tree of survivors."""
    before: _Step | None
    edits: str = ""
    last: int = NOTHING
    turn: tuple | None = None
    after: list[_Step] = field(default_factory=list)


class Repair:
    """The cheapest edits of one conversation, given turn by turn.

    ``add`` takes a turn as a tuple that begins with its role and its fault, and both ``add`` and ``finish`` return the edits that
    have become certain: (edit, new role or None, turn or None for an inserted one).
    """

    def __init__(self) -> None:
        self._root = _Step(None)
        self._survivors: list[tuple[int, _Step]] = [(0, self._root)]  # costs, in alphabetical order of their edits
        self.cost = 0

    def add(self, turn: tuple) -> list[tuple]:
        best: dict[int, tuple] = {}
        role, fault = turn[0], turn[1]
        stays = UNFINISHED_COST if fault == TRUNCATED else 0
        for rank, (cost, step) in enumerate(self._survivors):
            options = [(step.last, DELETE, COSTS[DELETE])]
            if fault not in (BLANK, DUPLICATE):
                for inserted, last in (("", step.last), (INSERT, NEXT[step.last])):
                    extra = stays + (COSTS[INSERT] if inserted else 0)
                    options.append((NEXT[last], inserted + REROLE, extra + COSTS[REROLE]))
                    if role[:1] in KEPT[last]:
                        options.append((KEPT[last][role[:1]], inserted + KEEP, extra + COSTS[KEEP]))
            for last, edits, more in options:
                option = (cost + more, rank, edits, step)
                if last not in best or option[:3] < best[last][:3]:
                    best[last] = option
        old = [step for _, step in self._survivors]
        least = min(option[0] for option in best.values())
        ranked = sorted(((last, option) for last, option in best.items() if option[0] <= least + SLACK), key=lambda item: item[1][1:3])
        self._survivors = []
        for last, (cost, _, edits, step) in ranked:
            new = _Step(step, edits, last, turn)
            step.after.append(new)
            self._survivors.append((cost, new))
        for step in old:
            self._cut(step)
        return self._certain()

    def _cut(self, step: _Step) -> None:
        """Remove a branch that leads to no survivor."""
        while not step.after and step is not self._root:
            step.before.after.remove(step)
            step = step.before

    def _certain(self) -> list[tuple]:
        """Take the steps that all survivors share off the tree."""
        edits: list[tuple] = []
        while len(self._root.after) == 1:
            last, self._root = self._root.last, self._root.after[0]
            self._root.before = None
            edits += self._edits(last, self._root)
        return edits

    @staticmethod
    def _edits(last: int, step: _Step) -> Iterator[tuple]:
        for edit in step.edits:
            if edit == INSERT:
                last = NEXT[last]
                yield INSERT, ROLES[last], None
            else:
                yield edit, {KEEP: step.turn[0], DELETE: None, REROLE: ROLES[NEXT[last]]}[edit], step.turn

    def finish(self) -> Iterator[tuple]:
        """The edits left when no turn follows; ``cost`` then has the cost of all."""
        ends = [(cost + COSTS[INSERT] * MISSING[step.last], rank, step) for rank, (cost, step) in enumerate(self._survivors)]
        self.cost, _, step = min(ends, key=lambda end: end[:2])
        path, at = [], step
        while at is not self._root:
            path.append(at)
            at = at.before
        for open_step in reversed(path):
            yield from self._edits(open_step.before.last, open_step)
        last = step.last
        for _ in range(MISSING[last]):
            last = NEXT[last]
            yield INSERT, ROLES[last], None


def find_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``fault``: blank, duplicate, truncated or null, the first that applies.

    A blank text has only white space, a duplicate repeats role and text of an earlier turn of its conversation, a truncated
    one doesn't end in a full stop, question or exclamation mark. A null role or text counts as one blank.
    """
    turns = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ends = F.col("text").rlike(rf"[.!?][{SPACE}]*\z")
    return (turns.withColumn("_copy", F.row_number().over(same))
            .withColumn("fault", F.when(~F.col("text").rlike(rf"[^{SPACE}]"), BLANK).when(F.col("_copy") > 1, DUPLICATE)
                        .when(~ends, TRUNCATED)))


EDIT_FIELDS = [("edit", pa.string()), ("new_role", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
               ("fault", pa.string()), ("cost", pa.int64())]


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of conversations whose turns (conv_id, role, fault, turn, text) follow each other."""
    repair, current, id_type = None, None, None

    def rows_of(edits: Iterable[tuple]) -> list[tuple]:
        rows = []
        for edit, new_role, turn in edits:
            role, fault, number, text = turn or (None, None, None, "")
            rows.append((current, edit, new_role, number, role, text, fault, None))
        return rows

    def finished() -> list[tuple]:
        return [*rows_of(repair.finish()), (current, *[None] * 6, repair.cost)] if repair else []

    for turns in batches:
        id_type = turns.schema.field(0).type
        rows = []
        for conv_id, *turn in zip(*[c.to_pylist() for c in turns.columns], strict=True):
            if repair is None or conv_id != current:
                rows += finished()
                repair, current = Repair(), conv_id
            rows += rows_of(repair.add(tuple(turn)))
        yield _batch(rows, [("conv_id", id_type), *EDIT_FIELDS])
    if repair:
        yield _batch(finished(), [("conv_id", id_type), *EDIT_FIELDS])


def _batch(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation sound, one row for each edit.

    Takes conv_id, turn, role and text; turns are ordered by ``turn`` (null first), equal numbers by role and text. Returns conv_id,
    edit (K keep, R change the role, D delete, I insert an empty turn), new_role (null if deleted), and the turn with its role,
    text and fault (see `find_faults`; text is empty and the others null if inserted). The rows of a conversation follow each other
    in order, in one partition; its last row has no edit but the total ``cost``. A null conv_id is one conversation. Repeated rows are
    duplicates of the first. Other columns are not read; an empty table gives no rows.

    Each conversation passes through one task as a stream, whatever its length, as each edit depends on all before it.
    """
    # Dealt by conversation once, the turns also lie together for the search for duplicates.
    ordered = find_faults(turns.repartition("conv_id")).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "_copy")
    return (ordered.select("conv_id", "role", "fault", F.col("turn").cast("long"), "text")
            .mapInArrow(_repair, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, edit string, new_role string, turn long, "
                                 "role string, text string, fault string, cost long"))


class _Summary:
    """Figures of one conversation, taken from its edits in order."""

    def __init__(self, conv_id: object):
        self.conv_id = conv_id
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.first = self.latest = self.role = None
        self.numbers = self.illegal = self.kept = 0
        self.audit: list[str] = []
        self.digest = hashlib.sha256()

    def add(self, edit: str, new_role: str | None, turn: int | None, role: str | None, text: str, fault: str | None) -> None:
        self.audit.append(edit)
        if new_role is not None:
            self.digest.update(("\n" * (self.kept > 0) + f"{new_role}:{text}").encode())
            self.kept += 1
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.latest = turn
            self.numbers += 1
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role

    def row(self, cost: int) -> tuple:
        gaps = self.latest - self.first + 1 - self.numbers if self.numbers else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, cost, "".join(self.audit), self.digest.hexdigest()


SUMMARY_COUNTS = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summary = None
    for edits in batches:
        rows = []
        for conv_id, edit, *rest, cost in zip(*[c.to_pylist() for c in edits.columns], strict=True):
            summary = summary or _Summary(conv_id)
            if edit is None:
                rows.append(summary.row(cost))
                summary = None
            else:
                summary.add(edit, *rest)
        yield _batch(rows, [("conv_id", edits.schema.field(0).type), *[(c, pa.int64()) for c in SUMMARY_COUNTS],
                            ("audit", pa.string()), ("repaired_sha256", pa.string())])


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of `repair_conversations`, whose rows must come as it returns them.

    gaps (missing turn numbers), blank, duplicate and truncated turns, illegal (neighbours whose roles don't follow each other),
    cost, audit (the edits in order) and a digest of the repaired conversation's lines ``role:text``.
    """
    return edits.mapInArrow(_summarise, f"conv_id {edits.schema['conv_id'].dataType.simpleString()}, "
                            + ", ".join(f"{c} long" for c in SUMMARY_COUNTS) + ", audit string, repaired_sha256 string")
