"""Formats conversations as training texts and finds where each turn lies in them.

The template is a black box: a function from a list of turns to a text. To find
the turns, each conversation is rendered again and again with one turn more.
What an output adds to the one before is the new turn's span. If an output does
not begin with the one before, the template rewrites history (as some do when
they drop earlier reasoning or move the system text), and the conversation is
marked. Within a turn, its text is found by rendering the turn with another text
and seeing where the outputs part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from os.path import commonprefix

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that tokenizers or templates may read as control signs.
CONTROLS = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LOSS_ROLES = ("assistant",)

# A backslash after the first sign breaks a control string; one more is added to those that stand there already.
_rest = "|".join(regex.escape(c[1:]) for c in CONTROLS)
_escape = regex.compile(rf"([<\[])(?=\\*(?:{_rest}))").sub
#: The same place with at least one backslash, in a form that Spark's regular expressions read too.
ESCAPED = r"([<\[])\\(?=\\*(?:" + "|".join(regex.sub(r"([|\[\]])", r"\\\1", c[1:]) for c in CONTROLS) + "))"

OUTPUT = (
    "formatted string, rewrites_history boolean, "
    "turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int, loss: boolean>>"
)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: every turn between start and end marks, after its role, control strings escaped."""
    return "".join(f"{START}{escape(role)}\n{escape(text)}{END}\n" for role, text in turns)


def escape(text: str) -> str:
    return _escape(r"\1\\", text)


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, ESCAPED, "$1")


def format_conversations(rows: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text).

    Turns are taken in order of turn, then role and text; repeated rows stay
    repeated turns; null roles and texts count as empty. Returns conv_id,
    formatted, rewrites_history and turns: role, span of the turn, span of its
    text and whether the text is under the loss mask, as offsets in characters.
    Where the template rewrites history, ``turns`` is empty.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    conversations = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            for conv_id, turns in zip(batch.column("conv_id"), batch.column("turns"), strict=True):
                schema = schema or pa.schema([("conv_id", batch.column("conv_id").type), *_OUTPUT_TYPES])
                formatted, spans = locate([(t["role"], t["text"]) for t in turns.as_py()], template)
                row = {"conv_id": conv_id.as_py(), "formatted": formatted, "rewrites_history": spans is None}
                yield pa.RecordBatch.from_pylist([row | {"turns": spans or []}], schema=schema)

    kind = rows.schema["conv_id"].dataType.simpleString()
    return conversations.mapInArrow(render, f"conv_id {kind}, {OUTPUT}")


_SPAN = [("role", pa.string()), *((n, pa.int32()) for n in ("start", "end", "text_start", "text_end"))]
_OUTPUT_TYPES = [
    ("formatted", pa.string()),
    ("rewrites_history", pa.bool_()),
    ("turns", pa.list_(pa.struct([*_SPAN, ("loss", pa.bool_())]))),
]


def locate(turns: list[Turn], template: Template) -> tuple[str, list[dict] | None]:
    """The rendered conversation and the span of each turn, or None if the template rewrites history."""
    before, spans = template([]), []
    for n, (role, text) in enumerate(turns):
        after = template(turns[: n + 1])
        if not after.startswith(before):
            return template(turns), None
        # A sign that neither begins nor ends the text, so that the outputs part at its edges.
        probe = next(c for c in "\ue000\ue001\ue002" if c not in (text[:1], text[-1:]))
        other = template([*turns[:n], (role, probe)])
        start = len(before)
        text_start = start + len(commonprefix([after[start:], other[start:]]))
        text_end = len(after) - (len(other) - text_start - 1)
        spans.append({
            "role": role, "start": start, "end": len(after),
            "text_start": text_start, "text_end": text_end, "loss": role in LOSS_ROLES,
        })
        before = after
    return before, spans
