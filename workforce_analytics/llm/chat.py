r"""Conversations as training text that reads back exactly.

The text of a conversation follows a grammar without ambiguity::

    conversation = { turn }
    turn = "[INST] " text " [/INST]"                      a user's turn
         | " " text " </s>"                               an assistant's turn
         | "<<SYS>> " text " <</SYS>>"                    a system prompt
         | "[ROLE] " role " [TEXT] " text " [/ROLE]"      any other role

Content may hold such marks itself. Every turn is therefore parsed again right after
it is written and compared with its source. Where they differ, the content is escaped
until they are the same: a backslash after the first character parts a mark
(``[\INST]``), and a mark that has backslashes already gets one more. Each turn ends
with the only mark that can end it, so turns that read back one by one also do so
when joined.

The loss mask covers what assistants said, without the marks around it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORMS = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", " </s>"), "system": ("<<SYS>> ", " <</SYS>>")}
OTHER = ("[ROLE] ", " [TEXT] ", " [/ROLE]")
# What follows the first character of a mark.
_REST = r"(?:/?(?:INST|ROLE)\]|TEXT\]|/?s>|</?SYS>>)"
_MARK = re.compile(r"[\[<]" + _REST)
_PLAIN = re.compile(r"([\[<])(\\*" + _REST + ")")
_ESCAPED = re.compile(r"([\[<])\\(\\*" + _REST + ")")
# Longer conversations are written in parts of whole turns.
TURNS = 4096
PART_CHARS = 1 << 24
PARTS = "key string, block long, part int, text string, loss array<struct<start: int, stop: int>>"


def escape(text: str) -> str:
    """Content without marks; ``unescape`` restores it."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Content as it was before ``escape``."""
    return _ESCAPED.sub(r"\1\2", text)


def _field(text: str, start: int, closing: str) -> int:
    """Where the content from ``start`` ends: ``closing`` must hold the first mark after it."""
    mark = _MARK.search(text, start)
    end = mark.start() - 1 if mark else -1
    if end < start or not text.startswith(closing, end):
        raise ValueError(f"no {closing.strip()} follows position {start}")
    return end


def parse(text: str) -> Iterator[tuple[str, int, int]]:
    """Role, start and end of the content of each turn; ValueError if the text breaks the grammar."""
    at = 0
    while at < len(text):
        role = next((r for r, (opening, _) in FORMS.items() if text.startswith(opening, at)), None)
        if role is None:
            if not text.startswith(OTHER[0], at):
                raise ValueError(f"no turn begins at position {at}")
            start = at + len(OTHER[0])
            end = _field(text, start, OTHER[1])
            role, start, closing = unescape(text[start:end]), end + len(OTHER[1]), OTHER[2]
        else:
            opening, closing = FORMS[role]
            start = at + len(opening)
        end = _field(text, start, closing)
        yield role, start, end
        at = end + len(closing)


def turns(text: str) -> list[tuple[str, str]]:
    """Role and content of each turn of a formatted text."""
    return [(role, unescape(text[start:end])) for role, start, end in parse(text)]


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as written, and where its content starts and ends in it."""
    for name, content in ((role, text), (role, escape(text)), (escape(role), escape(text))):
        opening, closing = FORMS.get(role) or (OTHER[0] + name + OTHER[1], OTHER[2])
        written = opening + content + closing
        try:
            if turns(written) == [(role, text)]:
                return written, len(opening), len(opening) + len(content)
        except ValueError:
            pass  # the content holds marks
    raise ValueError(f"a turn of {role!r} can't be written so that it reads back")


def format_conversations(
    df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Format each conversation, its rows ordered by turn, then role and text.

    Returns the id, ``block``, ``part``, ``text`` and ``loss``, the spans of ``text`` to
    learn from. A conversation is one row unless it has very many turns or a very long
    text; it is then the texts in order of ``block`` and ``part``. Turn numbers are whole;
    rows without one come first. A null role or text counts as empty, repeated rows are
    repeated turns, and rows without an id form a conversation of their own.
    """
    first = -(1 << 52)
    rows = df.select(
        F.col(id_col).cast("string").alias("key"),
        F.coalesce(F.floor(F.col(turn_col) / TURNS), F.lit(first)).cast("long").alias("block"),
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, part, written, loss, size = None, 0, [], [], 0

        def finished() -> tuple:
            return (*now, part, "".join(written), loss)

        for batch in batches:
            out = []
            for key, block, role, text in batch.itertuples(index=False):
                if now != (key, block) or size > PART_CHARS:
                    if written:
                        out.append(finished())
                    part = part + 1 if now == (key, block) else 0
                    now, written, loss, size = (key, block), [], [], 0
                turn, start, stop = write_turn(role, text)
                if role == "assistant":
                    loss.append({"start": size + start, "stop": size + stop})
                written.append(turn)
                size += len(turn)
            yield pd.DataFrame(out, columns=["key", "block", "part", "text", "loss"])
        if written:
            yield pd.DataFrame([finished()], columns=["key", "block", "part", "text", "loss"])

    # Blocks of turns are the unit of work, so a huge conversation is written by many tasks.
    ordered = rows.repartition("key", "block").sortWithinPartitions("key", "block", "turn", "role", "text")
    parts = ordered.select("key", "block", "role", "text").mapInPandas(write, PARTS)
    return parts.withColumn("key", F.col("key").cast(df.schema[id_col].dataType)).withColumnRenamed("key", id_col)


def conversation_figures(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Read formatted conversations back and sum up each in a row.

    Returns the id, ``n_turns``, ``turns_sha256`` (over role, line break, content, line
    break of each turn), ``loss_chars`` and ``loss_sha256`` (over the content under the loss
    mask) and ``formatted_chars``. Parts are read one after the other, never together.
    """
    columns = ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, begun = None, False
        for batch in batches:
            out = []
            for key, text, loss in batch.itertuples(index=False):
                if not begun or key != now:
                    if begun:
                        out.append((now, n, said.hexdigest(), chars, learnt.hexdigest(), size))
                    now, begun = key, True
                    n, chars, size, said, learnt = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                for role, content in turns(text):
                    n += 1
                    said.update(f"{role}\n{content}\n".encode())
                for span in loss:
                    content = unescape(text[span["start"]:span["stop"]])
                    chars += len(content)
                    learnt.update(content.encode())
                size += len(text)
            yield pd.DataFrame(out, columns=columns)
        if begun:
            yield pd.DataFrame([(now, n, said.hexdigest(), chars, learnt.hexdigest(), size)], columns=columns)

    kind = formatted.schema[id_col].dataType
    ordered = (
        formatted.withColumn("key", F.col(id_col).cast("string"))
        .repartition("key").sortWithinPartitions("key", "block", "part")
    )
    figures = ordered.select("key", "text", "loss").mapInPandas(
        read, "key string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return figures.withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", id_col)
