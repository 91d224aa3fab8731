"""Conversations as training strings, built and read back with column expressions.

A run of turns of one role becomes one block::

    <|im_start|>role
    text<|im_next|>text<|im_end|>

Inside roles and texts, ``<|`` is written ``<\\|`` and a backslash twice, so no
text can open or close a block, and every string reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, LINE = "<|im_start|>", "<|im_next|>", "<|im_end|>", "<|im_line|>"
LEARNED = "assistant"


def _literally(s: str) -> str:
    """A regular expression for exactly this string."""
    return s.replace("|", r"\|")


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its key, ``formatted`` and ``loss``.

    Turns are sorted by number (null first, ties by role and text) and
    adjacent turns of a role share a block.  ``loss`` marks what a model
    learns from: for each assistant block its number, and the start and
    length in characters of its texts inside the block.  Null roles and
    texts count as empty; rows without a conversation form one; repeated
    rows are repeated turns; an empty table gives no rows.
    """
    rows = turns.select(
        F.col(conversation).alias("__c"), F.col(turn).alias("turn"),
        F.replace(escape(F.coalesce(role, F.lit(""))), F.lit("\n"), F.lit(LINE)).alias("role"),
        escape(F.coalesce(text, F.lit(""))).alias("text"))
    grouped = rows.groupBy("__c").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        same_before = F.get("turns", i - 1).role.eqNullSafe(t.role)
        same_after = F.get("turns", i + 1).role.eqNullSafe(t.role)
        return F.concat(
            F.when(same_before, F.lit(NEXT)).otherwise(F.concat(F.lit(START), t.role, F.lit("\n"))),
            t.text, F.when(same_after, F.lit("")).otherwise(F.lit(END + "\n")))

    made = grouped.select("__c", F.array_join(F.transform("turns", piece), "").alias("formatted"))
    lead = START + LEARNED + "\n"
    loss = F.filter(F.transform(blocks("formatted"), lambda b, i: F.struct(
        i.alias("block"), F.lit(len(lead)).alias("start"),
        F.when(b.startswith(lead), F.length(b) - len(lead)).alias("length"))),
        lambda s: s.length.isNotNull())
    return made.select(F.col("__c").alias(conversation), "formatted", loss.alias("loss"))


def blocks(formatted: str) -> Column:
    """The blocks of a formatted conversation, without their end marks."""
    return F.filter(F.split(formatted, _literally(END) + "\n"), lambda b: b != "")


def read_turns(formatted: str) -> Column:
    """The turns of a formatted conversation, as an array of roles and texts."""
    def turns(block: Column) -> Column:
        line = F.instr(block, "\n")
        name = F.substring(block, len(START) + 1, F.lit(1 << 30))
        role = unescape(F.replace(F.substring_index(name, "\n", 1), F.lit(LINE), F.lit("\n")))
        texts = F.split(F.substring(block, line + 1, F.lit(1 << 30)), _literally(NEXT))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks(formatted), turns))


def read_loss(cut: str, loss: str) -> Column:
    """All text under the loss mask, from the blocks: in order, with nothing between."""
    parts = F.transform(loss, lambda s: unescape(F.replace(
        F.substring(F.get(F.col(cut), s.block), s.start + 1, s.length),
        F.lit(NEXT), F.lit(""))))
    return F.array_join(parts, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return digests of turns and learned text."""
    made = format_conversations(turns)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text,
                                                                F.lit("\n"))), "")
    back = made.select("conv_id", "formatted", "loss", read_turns("formatted").alias("turns"),
                       blocks("formatted").alias("cut"))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256)
        .alias("turns_sha256"), read_loss("cut", "loss").alias("learned"), "formatted").select(
        "conv_id", "n_turns", "turns_sha256",
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
