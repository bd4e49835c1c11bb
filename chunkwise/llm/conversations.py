"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or an optional system row followed by pairs of
a user and an assistant row, without blank, repeated or truncated rows.
Edits keep a row, give it another role, delete it, or insert an empty one.

The cheapest edits are found by the Viterbi algorithm while the rows pass in
order.  There are four states, by what may come next, and each keeps one
survivor: the cheapest way to get there, of equals the one whose edits come
first in ASCII order.  Survivors are tips of one tree of edits, in which every
edit counts those that continue it.  An edit without any is dropped.  Once the
oldest edit has a single continuation, all survivors share it; it is final,
and leaves memory.  So memory follows the stretch that is undecided, not the
length of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.llm.text import written

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SOUND_PAIRS = ("su", "ua", "au")
# What a conversation has so far: nothing, a system row, a user row to answer, or whole pairs.
START, OPENED, ASKED, ANSWERED = range(4)
AFTER = {(START, "s"): OPENED, (START, "u"): ASKED, (OPENED, "u"): ASKED, (ANSWERED, "u"): ASKED, (ASKED, "a"): ANSWERED}
NEXT_ROLE = {START: "user", OPENED: "user", ANSWERED: "user", ASKED: "assistant"}
WHITE = "\x20\x09\x0A\x0B\x0C\x0D"


@dataclass(eq=False, slots=True)
class Edit:
    """An edit in the tree; ``row`` is the row as it stands after it, None if deleted."""

    kind: str
    row: tuple | None
    before: Edit | None
    after: set[Edit] = field(default_factory=set)


@dataclass(slots=True)
class Survivor:
    """The best way to a state.

    Edits of two survivors compare like their ``place`` and ``rest``: equal
    places stand for equal edits up to there, and others differ before.
    """

    cost: int
    place: int
    rest: str
    tip: Edit

    def order(self) -> tuple[int, int, str]:
        return self.cost, self.place, self.rest


class Repair:
    """Finds the cheapest edits of one conversation and passes each on as soon as it is final."""

    def __init__(self, emit: Callable[[str, tuple | None], None]):
        self.emit = emit
        self.root = Edit("", None, None)
        self.states = {START: Survivor(0, 0, "", self.root)}
        self.undecided = 0
        self._insert()
        self._rank()

    def add(self, role: str, text: str, fault: str | None, *more) -> None:
        """Take the next row, with the first fault it has."""
        ways: dict[int, list[tuple]] = {}
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, s in self.states.items():
            ways.setdefault(state, []).append((s, DELETE, None, DELETE_COST))
            if fault in (BLANK, DUPLICATE):
                continue
            if (kept := AFTER.get((state, role[:1]))) is not None:
                ways.setdefault(kept, []).append((s, KEEP, (role, text, *more), extra))
            other = NEXT_ROLE[state]
            ways.setdefault(AFTER[state, other[0]], []).append((s, REROLE, (other, text, *more), REROLE_COST + extra))
        self._survive(ways)

    def _survive(self, ways: dict[int, list[tuple]]) -> None:
        old = [s.tip for s in self.states.values()]
        self.states = {}
        for state, found in ways.items():
            s, kind, row, cost = min(found, key=lambda w: (w[0].cost + w[3], w[0].place, w[0].rest + w[1]))
            self.states[state] = self._grown(s, kind, row, cost)
        self._insert()
        old += self._outdone()
        for tip in old:
            self._drop(tip)
        self._rank()
        self._settle()

    def _grown(self, s: Survivor, kind: str, row: tuple | None, cost: int) -> Survivor:
        tip = Edit(kind, row, s.tip)
        s.tip.after.add(tip)
        self.undecided += 1
        return Survivor(s.cost + cost, s.place, s.rest + kind, tip)

    def _insert(self) -> None:
        """Reach states by inserted rows where that is better: first those after a user row, then whole pairs."""
        for target, sources in ((ASKED, (START, OPENED, ANSWERED)), (ANSWERED, (ASKED,))):
            for source in sources:
                if (s := self.states.get(source)) is None:
                    continue
                now = self.states.get(target)
                if now is None or (s.cost + INSERT_COST, s.place, s.rest + INSERT) < now.order():
                    self.states[target] = self._grown(s, INSERT, (NEXT_ROLE[source], ""), INSERT_COST)
                    if now is not None:
                        self._drop(now.tip)

    def _outdone(self) -> list[Edit]:
        """Give up states that can no longer win, and return their tips.

        Whole pairs can go on like a system row, and like nothing at all once
        they are cheaper by more than the deletion of a system row.
        """
        if (whole := self.states.get(ANSWERED)) is None:
            return []
        return [self.states.pop(state).tip for state, ahead in ((START, DELETE_COST), (OPENED, 0))
                if state in self.states and self.states[state].cost > whole.cost + ahead]

    def _drop(self, tip: Edit) -> None:
        """Forget an edit that no survivor needs, and those before it that only it needed."""
        living = {s.tip for s in self.states.values()}
        while tip.before is not None and not tip.after and tip not in living:
            tip.before.after.discard(tip)
            self.undecided -= 1
            tip = tip.before

    def _rank(self) -> None:
        """Shorten what has to be compared: survivors get places in order of their edits."""
        place, lead = -1, None
        for s in sorted(self.states.values(), key=lambda s: (s.place, s.rest)):
            if lead is None or s.place != lead[0] or not s.rest.startswith(lead[1]):
                place, lead = place + 1, (s.place, s.rest)
            s.place, s.rest = place, s.rest[len(lead[1]):]

    def _settle(self) -> None:
        """Pass on the edits that all survivors share."""
        living = {s.tip for s in self.states.values()}
        while len(self.root.after) == 1 and self.root not in living:
            self.root = self.root.after.pop()
            self.root.before = None
            self.undecided -= 1
            self.emit(self.root.kind, self.root.row)

    def finish(self) -> int:
        """Pass on the remaining edits and return the cost of all."""
        best = min((self.states[k] for k in (START, ANSWERED) if k in self.states), key=Survivor.order)
        self.states = {ANSWERED: best}
        path = []
        tip = best.tip
        while tip is not self.root:
            path.append(tip)
            tip = tip.before
        for edit in reversed(path):
            self.emit(edit.kind, edit.row)
        return best.cost


def first_fault(text: str, seen: bool) -> str | None:
    """The first fault of a row: blank, seen before, or ending without a full stop, exclamation or question mark."""
    said = text.rstrip(WHITE)
    if not said:
        return BLANK
    if seen:
        return DUPLICATE
    return None if said[-1] in ".!?" else TRUNCATED


class _Conversation:
    """One conversation while its rows pass: its repair, and counts of what was wrong."""

    def __init__(self, conv_id, emit: Callable[[str, tuple | None], None]):
        self.conv_id = conv_id
        self.emit = emit
        self.repair = Repair(emit)
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.illegal = self.turns = 0
        self.first_turn = self.last_turn = self.last_row = None

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        row = (turn, role, text)
        fault = first_fault(text, seen or row == self.last_row)
        if fault:
            self.faults[fault] += 1
        if self.last_row is not None and self.last_row[1][:1] + role[:1] not in SOUND_PAIRS:
            self.illegal += 1
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        self.last_row = row
        self.repair.add(role, text, fault, turn)

    def gaps(self) -> int:
        return self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0


class _Digest:
    """The edits of a conversation as one text, and a hash of what they leave."""

    def __init__(self):
        self.audit: list[str] = []
        self.sha256 = hashlib.sha256()
        self.between = ""

    def __call__(self, edit: str, row: tuple | None) -> None:
        self.audit.append(edit)
        if row is not None:
            self.sha256.update(f"{self.between}{row[0]}:{row[1]}".encode())
            self.between = "\n"


def _sorted_rows(conversations: DataFrame) -> DataFrame:
    """Rows in order within each conversation, with ``seen`` if an earlier turn has the same role and text."""
    turn = F.struct(F.col("turn").isNotNull().alias("given"), "turn")
    content = F.sha2(F.concat_ws("|", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.col("conv_id").isNull().cast("string"),
                                 F.length("role").cast("string"), "role", "text"), 256)
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    repeated = written(rows.select(content.alias("content"), turn.alias("t")).groupBy("content")
                       .agg(F.min("t").alias("first"), F.max("t").alias("last")).where("first < last")
                       .select("content", "first"), "repeated-rows")
    return (rows.withColumn("content", content).join(repeated, "content", "left")
            .select("conv_id", "turn", "role", "text", F.coalesce(F.col("first") < turn, F.lit(False)).alias("seen"))
            .repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))


def _in_turn(parts: Iterator[pa.RecordBatch], begin: Callable[[object], _Conversation],
             end: Callable[[_Conversation], None]) -> Iterator[pa.DataType]:
    """Feed sorted rows to one conversation after the other; yields the type of their ids after each batch."""
    now = kind = None
    for part in parts:
        kind = part.schema.field("conv_id").type
        for conv_id, *row in zip(*(part.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "seen"))):
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    end(now)
                now = begin(conv_id)
            now.add(*row)
        yield kind
    if now is not None:
        end(now)
        yield kind


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [()] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.values())], list(columns))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation (``conv_id``, ``turn``, ``role``, ``text``), one row each.

    Columns are ``conv_id``, ``place`` (from 0), ``edit`` (K, R, D or I), and
    ``turn``, ``role`` and ``text`` of the row after the edit, null where it
    was deleted; inserted rows have no turn.  Rows stand by turn, nulls first,
    then by role and text.  A null role or text counts as a space, and rows
    without a conversation id form one conversation.
    """
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []

        def begin(conv_id) -> _Conversation:
            places = count()

            def emit(edit: str, row: tuple | None) -> None:
                role, text, *turn = row or (None, None)
                out.append((conv_id, next(places), edit, turn[0] if turn else None, role, text))
            return _Conversation(conv_id, emit)

        for kind in _in_turn(parts, begin, lambda c: c.repair.finish()):
            yield _batch(out, {"conv_id": kind, "place": pa.int64(), "edit": pa.string(), "turn": pa.int64(),
                               "role": pa.string(), "text": pa.string()})
            out.clear()

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return _sorted_rows(conversations).mapInArrow(
        run, f"conv_id {kind}, place long, edit string, turn long, role string, text string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it is repaired, one row each.

    ``gaps`` counts turns missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` count rows by their first fault;
    ``illegal`` counts neighbours whose roles may not follow each other;
    ``cost`` is that of the cheapest edits and ``audit`` lists them, one
    letter each.  ``repaired_sha256`` is taken over the repaired rows as
    ``role:text``, joined by line feeds.  Rows are ordered and nulls read as
    in :func:`repair_conversations`.
    """
    counts = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []

        def end(c: _Conversation) -> None:
            cost = c.repair.finish()
            out.append((c.conv_id, c.gaps(), *c.faults.values(), c.illegal, cost, "".join(c.emit.audit),
                        c.emit.sha256.hexdigest()))

        for kind in _in_turn(parts, lambda conv_id: _Conversation(conv_id, _Digest()), end):
            yield _batch(out, {"conv_id": kind, **dict.fromkeys(counts, pa.int64()), "audit": pa.string(),
                               "repaired_sha256": pa.string()})
            out.clear()

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return _sorted_rows(conversations).mapInArrow(
        run, f"conv_id {kind}, {', '.join(f'{n} long' for n in counts)}, audit string, repaired_sha256 string")
