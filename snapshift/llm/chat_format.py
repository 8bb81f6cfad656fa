"""Conversations rendered as training text that parses back to the same turns."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_MARK = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_PARTS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

Turn = tuple[str, str]


def escape(text: str) -> str:
    """``text`` with one more backslash inside every ``<|``, so that it holds no marker."""
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """The inverse of ``escape``; other text is unchanged."""
    return _ESCAPED.sub(r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """The turns of a formatted conversation: role, text, and where the text lies in it.

    The grammar is ``(TURN role TEXT text END)*``.  Text that does not follow
    it raises ValueError.
    """
    turns, at = [], 0
    for part in _PARTS.finditer(formatted):
        if part.start() != at:
            break
        turns.append((unescape(part[1]), unescape(part[2]), part.start(2), part.end(2)))
        at = part.end()
    if at != len(formatted):
        raise ValueError(f"no turn at character {at}")
    return turns


def render(turns: list[Turn]) -> str:
    """``turns`` as one text that ``parse`` turns back into them.

    Each turn is written as it is, parsed and compared.  A turn that
    does not come back identical has content that conflicts with the grammar
    and is written escaped.
    """

    def written(role: str, text: str) -> str:
        return f"{TURN}{role}{TEXT}{text}{END}"

    def comes_back(turn: Turn, as_text: str) -> bool:
        try:
            return [t[:2] for t in parse(as_text)] == [turn]
        except ValueError:
            return False

    out = []
    for turn in turns:
        plain = written(*turn)
        out.append(plain if comes_back(turn, plain) else written(*map(escape, turn)))
    formatted = "".join(out)
    if [t[:2] for t in parse(formatted)] != turns:
        raise ValueError("a conversation does not parse back to its turns")
    return formatted


def format_conversations(
    rows: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """One formatted text per conversation, with the spans that count for the loss.

    Columns: ``conv_id``; ``formatted``; ``loss`` (start and end of every text
    of ``trained_role``, in code points of ``formatted``).  Turns are in
    the order of ``turn_col``, null first, then by role and text; repeated
    turns stay.  Null roles and texts are empty.  Rows with a null conversation
    form one of their own.  An empty table gives no rows.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    grouped = rows.groupBy(F.col(conv_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def formatted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [render([(t["role"], t["text"]) for t in turns]) for turns in frame["turns"]]
            loss = [[{"start": a, "end": b} for role, _, a, b in parse(t) if role == trained_role] for t in texts]
            yield pd.DataFrame({"conv_id": frame["conv_id"], "formatted": texts, "loss": loss})

    conv_type = grouped.schema["conv_id"].dataType.simpleString()
    return grouped.mapInPandas(formatted, f"conv_id {conv_type}, formatted string, loss array<struct<start:bigint,end:bigint>>")
