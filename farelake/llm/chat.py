r"""Formatting conversations as training texts, with DataFrame functions only.

A text looks like this; adjacent turns of one role share a block::

    <|turn|>user
    Hello.<|and|>Are you there?<|end|>
    <|turn|>assistant
    Yes.<|end|>

In roles and texts, ``\`` is written ``\\`` and ``<|`` is written ``<\|``, so no content can be taken
for a mark and the turns can be read back exactly (:func:`read_turns`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, AND, END = "<|turn|>", "<|and|>", "<|end|>\n"

TURNS = "array<struct<role string, text string>>"


def _escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _written_role(role: Column) -> Column:
    """A role ends at the first line break, so one within it is written ``<\\>``."""
    return F.replace(_escaped(role), F.lit("\n"), F.lit("<\\>"))


def _read_role(role: Column) -> Column:
    return unescaped(F.replace(role, F.lit("<\\>"), F.lit("\n")))


def format_conversations(
    turns: DataFrame, conversation: str, turn: str, role: str, text: str, learn: str = "assistant"
) -> DataFrame:
    """``(conversation, formatted, loss_spans)`` for every conversation of ``turns``.

    ``turns`` has one row per turn; they are put in the order of ``turn``, ties by role, then text.
    ``loss_spans`` are the stretches of ``formatted`` to compute the loss on, ``start`` to ``end`` in
    code points, end exclusive: the texts of role ``learn``, without any marks.

    Null roles and texts count as empty. Rows with a null ``turn`` come first; those with a null
    conversation form one. Repeated rows are repeated turns. An empty table gives no rows.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    # Neighbours decide where a block opens, and a running sum where each text lies, so that the work
    # grows with the number of turns and not with its square.
    in_order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    previous = F.lag("role").over(in_order)
    opening = F.concat(F.when(previous.isNotNull(), END).otherwise(""), F.lit(TURN), _written_role(F.col("role")), F.lit("\n"))
    written = rows.select(
        "*", F.row_number().over(in_order).alias("nth"), F.when(previous == F.col("role"), AND).otherwise(opening).alias("before"),
        _escaped(F.col("text")).alias("content"),
    )
    upto = F.sum(F.length("before") + F.length("content")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    span = F.struct((upto - F.length("content")).alias("start"), upto.alias("end"))
    part = written.select(
        "conversation", "nth", F.concat("before", "content").alias("part"), F.when(F.col("role") == learn, span).alias("span")
    )
    gathered = part.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("nth", "part", "span"))).alias("parts"))
    return gathered.select(
        F.col("conversation").alias(conversation),
        F.concat(F.array_join(F.transform("parts", lambda p: p["part"]), ""), F.lit(END)).alias("formatted"),
        F.transform(F.filter("parts", lambda p: p["span"].isNotNull()), lambda p: p["span"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    blocks = F.slice(F.split(formatted, r"<\|turn\|>"), 2, 1 << 30)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        content = F.substring(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END))
        return F.transform(F.split(content, r"<\|and\|>"), lambda t: F.struct(_read_role(role).alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns)).cast(TURNS)


def learnt_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting, one after the other."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
