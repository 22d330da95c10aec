"""Training text from conversations: a state machine over roles and a declarative template.

The template wraps every turn in control strings. A text that holds such a
string itself is escaped, so the original turns can always be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """What surrounds the turns of each role, and which role's text is learnt from.

    ``next_roles`` is the state machine: the roles that may follow each role,
    with "" for the start. A role without its own marks uses those of "other",
    where ``{role}`` stands for its escaped name.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
        "other": ("[ROLE]{role}[TEXT]", "[/ROLE]"),
    })
    learnt_role: str = "assistant"
    next_roles: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    escape: str = "\\"

    def control(self) -> re.Pattern:
        """The escape sign, and the first sign of every control string."""
        strings = [part for pair in self.marks.values() for mark in pair for part in mark.split("{role}")]
        return re.compile("[" + re.escape("".join(sorted({s[0] for s in strings if s} | {self.escape}))) + "]")


SEGMENTS = "segment int, content string, in_loss boolean"
DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
           "formatted_chars bigint, valid boolean")


def format_turns(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Three segments a turn (opening mark, text, closing mark), each with its loss flag.

    Turns are ordered by ``turn``, then role and text, so repeated rows are
    repeated turns; NULL turn numbers come first. NULL texts and roles count as
    empty. ``valid_order`` tells whether the role may follow the one before it.
    Every conversation is formatted, whatever its order. All of it is column
    expressions, so one long conversation is only sorted in one place.
    """
    sign = template.control().pattern
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn"), role, text)
    escaped = lambda c: F.regexp_replace(c, f"({sign})", f"\\{template.escape}$1")
    known = [name for name in template.marks if name != "other"]

    def mark(end: int) -> F.Column:
        parts = template.marks["other"][end].split("{role}")
        found = F.concat(F.lit(parts[0]), *[x for part in parts[1:] for x in (escaped(role), F.lit(part))])
        for name in known:
            found = F.when(role == name, F.lit(template.marks[name][end])).otherwise(found)
        return found

    before = F.lag(role, 1, "").over(order)
    allowed = F.lit(False)
    for state, following in template.next_roles.items():
        allowed = allowed | ((before == state) & role.isin(*following))
    is_learnt = role == template.learnt_role
    segment = lambda content, loss: F.struct(content.alias("content"), loss.alias("in_loss"))
    return (turns.select("conv_id", F.row_number().over(order).alias("position"), allowed.alias("valid_order"),
                         F.array(segment(mark(0), F.lit(False)), segment(escaped(text), is_learnt),
                                 segment(mark(1), F.lit(False))).alias("segments"))
            .select("conv_id", "position", "valid_order", F.posexplode("segments").alias("segment", "parts"))
            .select("conv_id", "position", "segment", "parts.content", "parts.in_loss", "valid_order"))


class ChatReader:
    """Finds the turns of formatted text by their marks alone, one turn at a time."""

    def __init__(self, template: ChatTemplate):
        self.escape = template.escape
        self.unescape = re.compile(re.escape(template.escape) + "(.)", re.DOTALL)
        # Text without a control sign, but for escaped ones.
        body = f"((?:[^{template.control().pattern[1:-1]}]++|{re.escape(template.escape)}.)*+)"
        pattern = lambda mark: body.join(map(re.escape, mark.split("{role}")))
        self.turns = [(role, opening.count("{role}"), re.compile(pattern(opening) + body + pattern(closing), re.DOTALL))
                      for role, (opening, closing) in template.marks.items()]

    def plain(self, text: str) -> str:
        return self.unescape.sub(r"\1", text) if self.escape in text else text

    def first_turn(self, formatted: str) -> tuple[str, str, str] | None:
        """Role and text of the turn at the start, and what follows it; None if no whole turn is there yet."""
        for role, names, pattern in self.turns:
            if found := pattern.match(formatted):
                return self.plain(found[1]) if names else role, self.plain(found[names + 1]), formatted[found.end():]
        return None


def conversation_digests(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation, computed from its formatted text and loss mask alone.

    The text is read as one stream, in which only the marks tell where a turn
    begins and ends. Hashes cover the turns (role, newline, text, newline) and
    the text under the loss mask. A hash runs over a conversation in order, so
    its text streams through one task, which holds a single turn at a time.
    Text behind the last whole turn, which no template with working escapes
    leaves, raises a ValueError.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, current, done, unread = ChatReader(template), None, [], ""
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                            ("formatted_chars", pa.int64()), ("valid", pa.bool_())])

        def finish() -> None:
            if unread:
                raise ValueError(f"conversation {current['conv_id']} ends in text that is no turn")
            done.append({**current, "turns_sha256": current["turns_sha256"].hexdigest(),
                         "loss_sha256": current["loss_sha256"].hexdigest()})

        for batch in batches:
            for conv_id, content, in_loss, valid in zip(*(
                    batch.column(c).to_pylist() for c in ("conv_id", "content", "in_loss", "valid_order"))):
                if current is None or current["conv_id"] != conv_id:
                    if current:
                        finish()
                    current = {"conv_id": conv_id, "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                               "loss_sha256": hashlib.sha256(), "formatted_chars": 0, "valid": True}
                current["formatted_chars"] += len(content)
                current["valid"] &= valid
                if in_loss:
                    learnt = reader.plain(content)
                    current["loss_chars"] += len(learnt)
                    current["loss_sha256"].update(learnt.encode())
                unread += content
                while turn := reader.first_turn(unread):
                    role, text, unread = turn
                    current["n_turns"] += 1
                    current["turns_sha256"].update(f"{role}\n{text}\n".encode())
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if current:
            finish()
            yield pa.RecordBatch.from_pylist(done, schema)

    return (segments.repartition("conv_id").sortWithinPartitions("conv_id", "position", "segment")
            .mapInArrow(run, DIGESTS))
