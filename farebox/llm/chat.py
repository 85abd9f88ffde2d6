"""Chat formatting: turns become template text with a loss flag on every segment.

A template says how a turn is marked, which roles may follow each other, and
which roles' words the model learns to write.  The table of allowed steps is a
finite-state machine whose state is the role of the turn before.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import work_dir


@dataclass(frozen=True)
class ChatTemplate:
    """Markers around a turn, allowed steps between roles ("" is the start), and roles under the loss.

    Control strings of the template must begin with ``<|``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    steps: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    learned: tuple[str, ...] = ("assistant",)


CHAT_TEMPLATE = ChatTemplate()


def escape(text: Column) -> Column:
    r"""Keep a text from holding ``<|``: one more backslash goes between the two characters."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: Column) -> Column:
    """Roles stand on one line, so their backslashes and newlines are escaped too."""
    lined = F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    return lined


def unescape_role(role: str) -> str:
    """Undo :func:`escape_role`."""
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


def format_chat(turns: DataFrame, template: ChatTemplate = CHAT_TEMPLATE, conversation: str = "conv_id",
                turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Three segments for every turn: its opening, its words and its closing.

    Returns the conversation column, ``position`` (of the turn, from 1),
    ``segment`` (0 to 2), ``text``, ``loss`` and ``in_order`` (whether the
    template allows the turn where it stands).  A conversation's text is that of
    its segments in order.  A null text or role counts as empty; the empty role
    is never in order.  Turns with equal numbers follow by role and text, so
    repeated rows are repeated turns.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("said"))
    order = Window.partitionBy("conversation").orderBy("turn", "role", "said")
    steps = F.create_map(*[F.lit(v) for k, follow in template.steps.items() for v in (k, list(follow))])
    before = F.coalesce(F.lag("role").over(order), F.lit(""))
    placed = rows.select("*", F.row_number().over(order).alias("position"), before.alias("before"))
    opening = F.concat(F.lit(template.opening), escape_role(F.col("role")), F.lit(template.after_role))
    segment = lambda words, loss: F.struct(words.alias("text"), loss.alias("loss"))
    segments = F.array(segment(opening, F.lit(False)), segment(escape(F.col("said")), F.col("role").isin(*template.learned)),
                       segment(F.lit(template.closing), F.lit(False)))
    allowed = F.coalesce(F.array_contains(F.element_at(steps, F.col("before")), F.col("role")), F.lit(False))
    first_again = (F.col("position") > 1) & (F.col("before") == "")
    return (placed.select(F.col("conversation").alias(conversation), "position", (allowed & ~first_again).alias("in_order"),
                          F.posexplode(segments).alias("segment", "part"))
            .select(conversation, "position", "segment", "part.text", "part.loss", "in_order"))


def conversation_digests(segments: DataFrame, template: ChatTemplate = CHAT_TEMPLATE,
                         conversation: str = "conv_id") -> DataFrame:
    """Read conversations back from their segments, one row each.

    Segments stream past in order, so a conversation of any length needs the
    memory of one turn.  Columns: ``n_turns``, ``turns_sha256`` (of role,
    newline, text and newline of each turn), ``loss_chars`` and ``loss_sha256``
    (of the words under the loss), ``formatted_chars``, and ``in_order``.
    """
    names = [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[list] = []
        state: list | None = None

        def finished() -> list:
            key, n, turns, chars, loss, formatted, in_order = state
            return [key, n, turns.hexdigest(), chars, loss.hexdigest(), formatted, in_order]

        for batch in batches:
            keys, segment, texts, flags, orders = (batch.column(i).to_pylist() for i in range(5))
            for key, k, text, loss, in_order in zip(keys, segment, texts, flags, orders, strict=True):
                if state is None or state[0] != key:
                    if state is not None:
                        done.append(finished())
                    state = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                state[5] += len(text)
                state[6] &= in_order
                if k == 0:
                    state[1] += 1
                    named = text[len(template.opening):len(text) - len(template.after_role)]
                    state[2].update(f"{unescape_role(named)}\n".encode())
                elif k == 1:
                    words = unescape(text)
                    state[2].update(f"{words}\n".encode())
                    if loss:
                        state[3] += len(words)
                        state[4].update(words.encode())
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done], schema)
                done = []
        if state is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, finished(), strict=True))], schema)

    schema = pa.schema([(conversation, pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                        ("in_order", pa.bool_())])
    return (segments.select(F.col(conversation).cast("long").alias(conversation), "segment", "text", "loss", "in_order", "position")
            .repartition(conversation).sortWithinPartitions(conversation, "position", "segment")
            .mapInArrow(run, f"`{conversation}` long, n_turns long, turns_sha256 string, loss_chars long, "
                             "loss_sha256 string, formatted_chars long, in_order boolean"))


def format_and_read_back(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Write conversations as template segments and digest what the files hold."""
    path = f"{work_dir(spark, 'chat')}/segments"
    format_chat(turns).write.parquet(path)
    return conversation_digests(spark.read.parquet(path))
