"""Cheapest repair of conversations whose turns were lost, repeated, cut or mislabelled.

A repaired conversation has an optional system turn and then pairs of a user
and an assistant turn, or no turn at all. Four edits lead there: keep a turn,
change its role, delete it, or insert an empty one. Of the cheapest edits, those
whose initials come first in ASCII order are taken.

Turns stream through a Viterbi search. Its backpointers form a tree with
reference counts: an edit is emitted as soon as the best path of every state
runs through it, so only the undecided end of a conversation is held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_COST = 3
# States name the turn that came last; in "s" and "u" a conversation can't end.
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
LEGAL_PAIRS = ("su", "ua", "au")

SPACE = " \t\n\x0b\x0c\r"
EDITS = ("conv_id bigint, step bigint, edit string, cost int, turn bigint, given_role string, "
         "role string, text string, fault string")
REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
          "cost bigint, audit string, repaired_sha256 string")
ROWS_AT_ONCE = 2000


class Step:
    """One edit on a path, with the number of later steps and survivors that build on it."""

    __slots__ = ("edit", "cost", "role", "turn", "before", "refs")

    def __init__(self, edit: str = "", cost: int = 0, role: str | None = None, turn: tuple | None = None,
                 before: Step | None = None):
        self.edit, self.cost, self.role, self.turn, self.before, self.refs = edit, cost, role, turn, before, 1
        if before:
            before.refs += 1


class TurnRepairer:
    """Viterbi search over one conversation; a turn is (number, role, text, fault)."""

    def __init__(self):
        self.root = Step()
        self.survivors: dict[str, tuple[int, Step]] = {START: (0, self.root)}

    def _release(self, step: Step) -> None:
        step.refs -= 1
        while not step.refs and step is not self.root:
            step = step.before
            step.refs -= 1

    def _undecided(self, step: Step) -> str:
        edits = []
        while step is not self.root:
            edits.append(step.edit)
            step = step.before
        return "".join(reversed(edits))

    def _offer(self, found: dict, state: str, source: tuple[int, Step], edit: str, role: str | None,
               turn: tuple | None = None, more: int = 0) -> None:
        """Take the path ``source`` plus one edit as the best one to ``state``, if it is."""
        cost = source[0] + COSTS[edit] + more
        if state in found:
            best = found[state]
            if cost > best[0] or cost == best[0] and self._undecided(source[1]) + edit >= self._undecided(best[1]):
                return
        step = Step(edit, COSTS[edit] + more, role, turn, source[1])
        if state in found:
            self._release(found[state][1])
        found[state] = cost, step

    def _insert(self) -> None:
        for state in (START, SYSTEM, ASSISTANT, USER):
            if state in self.survivors:
                role = NEXT_ROLE[state]
                self._offer(self.survivors, role[0], self.survivors[state], INSERT, role)

    def _drop_hopeless(self) -> None:
        """Forget states from which no end can be as cheap as from behind an assistant turn.

        What may follow a system turn may follow an assistant turn as well, and
        at the start only a system turn has to be deleted for that.
        """
        for state, lead in ((START, COSTS[DELETE]), (SYSTEM, 0)):
            if state in self.survivors and ASSISTANT in self.survivors:
                if self.survivors[state][0] > self.survivors[ASSISTANT][0] + lead:
                    self._release(self.survivors.pop(state)[1])

    def take(self, turn: tuple) -> list[Step]:
        """Go on by one turn; return the steps that are decided now."""
        _, role, _, fault = turn
        more = CUT_COST if fault == "truncated" else 0
        self._insert()
        self._drop_hopeless()
        found: dict[str, tuple[int, Step]] = {}
        for state, source in self.survivors.items():
            self._offer(found, state, source, DELETE, None, turn)
            if fault in ("blank", "duplicate"):
                continue
            following = NEXT_ROLE[state]
            self._offer(found, following[0], source, REROLE, following, turn, more)
            if role[:1] == following[0] or state == START and role[:1] == SYSTEM:
                self._offer(found, role[0], source, KEEP, role, turn, more)
        for _, step in self.survivors.values():
            self._release(step)
        self.survivors = found
        return self._decided()

    def finish(self) -> list[Step]:
        """The remaining steps of the best complete repair."""
        self._insert()
        ends = [self.survivors[state] for state in (START, ASSISTANT) if state in self.survivors]
        best = min(ends, key=lambda end: (end[0], self._undecided(end[1])))
        for survivor in self.survivors.values():
            if survivor is not best:
                self._release(survivor[1])
        self.survivors = {ASSISTANT: best}
        return self._decided()

    def _decided(self) -> list[Step]:
        if self.root.refs > 1:
            return []
        path, decided = [], []
        _, step = next(iter(self.survivors.values()))
        while step is not self.root:
            path.append(step)
            step = step.before
        while path and self.root.refs == 1:
            self.root = path.pop()
            self.root.before = None
            decided.append(self.root)
        return decided


def faulty_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and each turn's first ``fault``, one conversation after another.

    A turn is blank without any character but white space, a duplicate if an
    earlier one has its role and text, and truncated if it doesn't end in a
    full stop, exclamation or question mark. Turns come by number, NULL first,
    then by role and text. NULL roles and texts count as empty.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    content = F.rtrim("text", F.lit(SPACE))
    alike = Window.partitionBy("conv_id", F.xxhash64("role", "text"), "role", "text").orderBy("turn")
    fault = (F.when(content == "", "blank").when(F.row_number().over(alike) > 1, "duplicate")
             .when(~F.substring(content, -1, 1).isin(".", "!", "?"), "truncated"))
    # Both the window and the search below find a conversation in one place, so turns are shuffled once.
    return (turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
            .withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text"))


def repair_edits(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation, in order; ``turns`` has conv_id, turn, role and text.

    A row is a kept, changed, deleted or inserted turn: ``role`` and ``text`` are
    what the repaired conversation has there, ``given_role`` what was found.
    ``role`` is NULL for a deleted turn, ``turn`` and ``given_role`` for an
    inserted one. Rows of a conversation lie together in order of ``step``.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("cost", pa.int32()),
                            ("turn", pa.int64()), ("given_role", pa.string()), ("role", pa.string()),
                            ("text", pa.string()), ("fault", pa.string())])
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)
            held.clear()
            return batch

        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch.column(name).to_pylist() for name in ("conv_id", "turn", "role", "text", "fault")))

        for conv_id, own in groupby(rows(), key=lambda row: row[0]):
            repairer, step = TurnRepairer(), 0

            def emit(decided: list[Step]) -> None:
                nonlocal step
                for done in decided:
                    turn, given, text, fault = done.turn or (None, None, "", None)
                    held.append((conv_id, step, done.edit, done.cost, turn, given, done.role, text, fault))
                    step += 1

            for row in own:
                emit(repairer.take(row[1:]))
                if len(held) >= ROWS_AT_ONCE:
                    yield flush()
            emit(repairer.finish())
        if held:
            yield flush()

    return faulty_turns(turns).mapInArrow(run, EDITS)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every ``conv_id`` of ``conversations``: its faults, and what the repair did and cost.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` neighbours whose roles don't follow each other, ``audit`` has
    the initials of all edits, and ``repaired_sha256`` covers the repaired turns
    as lines of role, colon and text. A conversation without turns has zeros.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.string() if name in ("audit", "repaired_sha256") else pa.int64())
                            for name in (part.split()[0] for part in REPORT.split(", "))])

        def edits() -> Iterator[dict]:
            for batch in batches:
                yield from batch.to_pylist()

        done = []
        for conv_id, own in groupby(edits(), key=lambda edit: edit["conv_id"]):
            row = dict.fromkeys(schema.names, 0) | {"conv_id": conv_id}
            audit, digest, lines, first, last, distinct, before = [], hashlib.sha256(), 0, None, None, 0, None
            for edit in own:
                audit.append(edit["edit"])
                row["cost"] += edit["cost"]
                if edit["fault"]:
                    row[edit["fault"]] += 1
                if edit["edit"] != INSERT:
                    initial = edit["given_role"][:1]
                    row["illegal"] += before is not None and before + initial not in LEGAL_PAIRS
                    before = initial
                    if edit["turn"] is not None and edit["turn"] != last:
                        first, last, distinct = edit["turn"] if first is None else first, edit["turn"], distinct + 1
                if edit["edit"] != DELETE:
                    digest.update(f"{chr(10) if lines else ''}{edit['role']}:{edit['text']}".encode())
                    lines += 1
            row |= {"gaps": last - first + 1 - distinct if distinct else 0, "audit": "".join(audit),
                    "repaired_sha256": digest.hexdigest()}
            done.append(row)
            if len(done) >= ROWS_AT_ONCE:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    found = repair_edits(turns).mapInArrow(run, REPORT).withColumnRenamed("conv_id", "found_id")
    empty = {name: F.lit(0) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")} | {
        "audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return (conversations.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left")
            .select("conv_id", *[F.coalesce(name, value).alias(name) for name, value in empty.items()]))
