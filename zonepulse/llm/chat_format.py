"""Conversations as training texts with a loss mask.

A block ``<s>role[INST]text</s>`` holds one or more turns of a role; the texts
of merged turns are kept apart by ``[/INST]``. These control strings get a
backslash behind their first character where they occur inside a text, so
every turn can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<s>", "[INST]", "[/INST]", "</s>"
_REST = r"(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, r"$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``pieces``, the training text in order with its loss mask.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    are ordered by turn, role and text, nulls first; repeated rows stay, and a
    null role or text counts as empty. Adjacent turns of one role form one
    block. Each piece has its ``text`` and whether it counts for the ``loss``:
    exactly the texts of the role ``assistant`` do. One conversation is one
    training text and so must fit into a task.
    """
    texts = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
    sorted_turns = texts.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    role = lambda i: F.get(F.col("turns.role"), i)
    numbers = F.sequence(F.lit(0), F.size("turns") - 1)
    starts = sorted_turns.withColumn("starts", F.filter(numbers, lambda i: (i == 0) | (role(i) != role(i - 1))))
    length = lambda s, k: F.coalesce(F.get("starts", k + 1), F.size("turns")) - s
    blocks = starts.select("conv_id", F.transform("starts", lambda s, k: F.struct(
        role(s).alias("role"), F.slice(F.col("turns.text"), s + 1, length(s, k)).alias("texts"))).alias("blocks"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    mark = lambda text: piece(text, F.lit(False))
    in_block = lambda b: F.concat(
        F.array(mark(F.concat(F.lit(START), escape(b["role"]), F.lit(TEXT)))),
        F.flatten(F.transform(b["texts"], lambda t, i: F.concat(
            F.when(i > 0, F.array(mark(F.lit(NEXT)))).otherwise(F.array().cast("array<struct<text:string,loss:boolean>>")),
            F.array(piece(escape(t), b["role"] == "assistant"))))),
        F.array(mark(F.lit(END))))
    return blocks.select("conv_id", F.flatten(F.transform("blocks", in_block)).alias("pieces"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read back each conversation: ``formatted`` text, ``turns`` (role, text) and ``loss_text``."""
    text = formatted.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), F.array_join(
        F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"])), "").alias("loss_text"))
    blocks = text.withColumn("blocks", F.transform(
        F.filter(F.split("formatted", F.lit(END)), lambda b: b != ""),
        lambda b: F.split(F.substr(b, F.lit(len(START) + 1)), r"\[/?INST\]")))
    turns = F.flatten(F.transform("blocks", lambda b: F.transform(
        F.slice(b, F.lit(2), F.size(b) - 1),
        lambda t: F.struct(unescape(b[0]).alias("role"), unescape(t).alias("text")))))
    return blocks.select("conv_id", "formatted", "loss_text", turns.alias("turns"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report what reading them back gives, by length and digest."""
    back = read_conversations(format_conversations(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(lines).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), digest(F.col("loss_text")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
