"""Conversations as training text, with the spans that a model should learn.

Turns are framed by control strings. The same strings inside a text are escaped with
a backslash, so formatted text can always be read back into its turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeolus.llm.templates import compile_template

TURN_START, ROLE_END, TURN_END = "### ", ": ", " </turn>\n"
CHAT_TEMPLATE = (
    "{% for turn in turns %}### {{ turn.role | escape }}: "
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif %}"
    " </turn>\n{% endfor %}"
)
_CONTROL = re.compile(r"\\|###|</turn>|:")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
_TURN = re.compile(r"### ((?:\\\\|\\###|\\</turn>|\\:|[^\\:])*): ((?:\\\\|\\###|\\</turn>|\\:|[^\\<]|<(?!/turn>))*) </turn>\n")


def escape(text: str) -> str:
    """Put a backslash before every control string and backslash."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of text that ``CHAT_TEMPLATE`` made."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn at {at}")
        turns.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    return turns


def format_conversations(rows: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` from ``(conv_id, turn, role, text)``.

    Rows of a conversation are ordered by turn (null first), then role and text, and
    repeated rows are kept. Null texts and roles count as empty. ``loss_spans`` holds
    the start and end of each generation block in code points.
    """
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        write = compile_template(template, {"escape": escape})
        for batch in batches:
            done = [write(turns=[t if isinstance(t, dict) else t.asDict() for t in conversation]) for conversation in batch["turns"]]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "formatted": [d.text for d in done], "loss_spans": [[{"start": a, "end": b} for a, b in d.spans] for d in done]})

    key = rows.schema["conv_id"].dataType.simpleString()
    return turns.mapInPandas(render, f"conv_id {key}, formatted string, loss_spans array<struct<start: int, end: int>>")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, read each back from its text, and return digests of what was found."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for batch in batches:
            turns = [read_turns(text) for text in batch["formatted"]]
            loss = ["".join(unescape(text[s["start"] : s["end"]]) for s in spans) for text, spans in zip(batch["formatted"], batch["loss_spans"], strict=True)]
            yield pd.DataFrame(
                {
                    "conv_id": batch["conv_id"],
                    "n_turns": [len(t) for t in turns],
                    "turns_sha256": [sha("".join(f"{role}\n{text}\n" for role, text in t)) for t in turns],
                    "loss_chars": [len(x) for x in loss],
                    "loss_sha256": [sha(x) for x in loss],
                    "formatted_chars": batch["formatted"].map(len),
                }
            )

    key = rows.schema["conv_id"].dataType.simpleString()
    return format_conversations(rows).mapInPandas(digest, f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
