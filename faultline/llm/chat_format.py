"""Write conversations in a chat template, with a flag that says which text a model learns from.

A template is data: the marks around a turn, the roles that may follow each role, and the roles whose
text counts for the loss. A finite-state machine over the roles checks the order of turns while
segments are written one by one, so the length of a conversation doesn't matter.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks of a turn; each must contain ``<|``, which texts never do once they are escaped."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    learnt: frozenset[str] = frozenset({"assistant"})
    #: Roles that may follow a role; those under "" may come first.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


CHATML = Template()
_LINE_END = "<|line|>"


def escape(text: str) -> str:
    r"""Keep control strings out of a text: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``, and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text) if "|" in text else text


_SEGMENTS = "conv_id long, segment long, text string, loss boolean, in_order boolean"


def format_turns(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """Segments of every conversation: ``conv_id``, ``segment`` (from 0), ``text``, ``loss``, ``in_order``.

    A conversation's text is its segments put together. Turns come by ``turn`` (null first), ties by role
    and text; repeated rows are turns of their own. A null text or role is written as an empty one.
    ``in_order`` is false from the first turn on whose role may not follow the one before; such
    conversations are written all the same. Other columns are ignored; no rows give no rows.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started, conversation, number, state, in_order = False, None, 0, "", True
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if not started or conv_id != conversation:
                    started, conversation, number, state, in_order = True, conv_id, 0, "", True
                role = role or ""
                in_order = in_order and role in template.follows.get(state, ())
                state = role
                head = template.opening + escape(role).replace("\n", _LINE_END) + "\n"
                for part, loss in ((head, False), (escape(text or ""), role in template.learnt), (template.closing, False)):
                    rows.append((conv_id, number, part, loss, in_order))
                    number += 1
            yield _batch(rows, ("conv_id", "segment", "text", "loss", "in_order"),
                         (pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()))
    ordered = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(segments, _SEGMENTS)


class _Reader:
    """Reads one formatted conversation back, segment by segment, and keeps digests only."""

    def __init__(self, template: Template):
        self.template, self.rest = template, ""
        self.turns, self.chars, self.loss_chars = 0, 0, 0
        self.all_turns, self.learnt = hashlib.sha256(), hashlib.sha256()

    def feed(self, text: str, loss: bool) -> None:
        self.chars += len(text)
        if loss:
            plain = unescape(text)
            self.loss_chars += len(plain)
            self.learnt.update(plain.encode("utf-8", "surrogatepass"))
        self.rest += text
        while self.template.closing in self.rest:
            turn, self.rest = self.rest.split(self.template.closing, 1)
            role, _, said = turn.removeprefix(self.template.opening).partition("\n")
            self.turns += 1
            self.all_turns.update(f"{unescape(role.replace(_LINE_END, chr(10)))}\n{unescape(said)}\n"
                                  .encode("utf-8", "surrogatepass"))

    def row(self, conv_id: int | None) -> tuple:
        return (conv_id, self.turns, self.all_turns.hexdigest(), self.loss_chars, self.learnt.hexdigest(), self.chars)


def read_back(segments: DataFrame, template: Template = CHATML) -> DataFrame:
    """Parse formatted conversations into turns again, and return their sizes and digests.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn; ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text under the loss flag.
    """
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, conversation = None, None
        for batch in batches:
            rows = []
            for conv_id, text, loss in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "loss"))):
                if reader is None or conv_id != conversation:
                    if reader is not None:
                        rows.append(reader.row(conversation))
                    reader, conversation = _Reader(template), conv_id
                reader.feed(text, loss)
            yield _batch(rows, names, kinds)
        if reader is not None:
            yield _batch([reader.row(conversation)], names, kinds)
    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    return ordered.mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                       "loss_sha256 string, formatted_chars long")


def _batch(rows: list[tuple], names: tuple[str, ...], kinds: tuple[pa.DataType, ...]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], list(names))
