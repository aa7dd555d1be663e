"""Conversations as one marked-up text each, and back, in Spark expressions only.

A conversation's turns are collected, sorted, and neighbours of the same role
merged into one block, in which a mark keeps the turns apart::

    <|im_start|>user
    first text<|im_next|>second text<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

A mark begins with ``<|``. Wherever a text has ``<``, any number of ``~`` and
``|`` in a row, it gets one more ``~``, so no text can hold a mark; reading
takes the ``~`` away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchup.llm.sequences import let, running, substrings

START, NEXT, END, LINE = "<|im_start|>", "<|im_next|>", "<|im_end|>", "<|line|>"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", r"<$1~|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)~\|", r"<$1|")


def format_chats(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """(conv_id, formatted, loss), one row per conversation.

    ``loss`` lists the stretches of ``formatted`` (start, length; characters
    from 0) that a model learns to write: the assistant's texts without any
    marks. Turns go by their number, then role, then text; a null number comes
    first. A null role or text is empty, and rows without a conversation
    id are one conversation. Repeated rows are turns of their own.
    """
    line = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = turns.select(F.col(conv_id).alias("conv_id"), line.alias("line")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("line")).alias("lines"))
    piece = "array<struct<text: string, learnt: boolean>>"

    def marked(x: Column, i: Column) -> Column:
        """What a turn adds: marks around it by the roles next to it, and its text."""
        head = F.concat(F.lit(START), F.replace(escape(x["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
        opening = F.when(F.get("lines", i - 1)["role"] == x["role"], F.lit(NEXT)).otherwise(head)
        closing = F.when(F.get("lines", i + 1)["role"] == x["role"], F.lit("")).otherwise(F.lit(END + "\n"))
        return F.array(F.struct(opening.alias("text"), F.lit(False).alias("learnt")),
                       F.struct(escape(x["text"]).alias("text"), (x["role"] == LEARNT_ROLE).alias("learnt")),
                       F.struct(closing.alias("text"), F.lit(False).alias("learnt"))).cast(piece)

    found = found.select("conv_id", F.flatten(F.transform("lines", marked)).alias("pieces"))
    lengths = F.transform("pieces", lambda x: F.length(x["text"]).cast("long"))
    loss = let(running(lengths, Column.__add__), lambda at: F.filter(F.transform("pieces", lambda x, i: F.when(
        x["learnt"], F.struct(at[i].alias("start"), (at[i + 1] - at[i]).alias("length")))), lambda x: x.isNotNull()))
    return found.select("conv_id", F.array_join(F.transform("pieces", lambda x: x["text"]), "").alias("formatted"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda x, i: i > 0)

    def turns(block: Column) -> Column:
        role = unescape(F.replace(F.substring_index(block, "\n", 1), F.lit(LINE), F.lit("\n")))
        body = F.substring(block, F.instr(block, F.lit("\n")) + 1, F.length(block))
        texts = F.split(F.regexp_replace(body, r"<\|im_end\|>\n\z", ""), r"<\|im_next\|>", -1)
        return F.transform(texts, lambda x: F.struct(role.alias("role"), unescape(x).alias("text")))
    return F.flatten(F.transform(blocks, turns))


def learnt_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, without escapes."""
    return F.array_join(F.transform(substrings(formatted, loss), unescape), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: number and digest of its turns and of what is learnt."""
    found = format_chats(turns)
    back = read_turns(F.col("formatted"))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return (found.select("conv_id", "formatted", back.alias("turns"), learnt_text(F.col("formatted"), F.col("loss")).alias("learnt"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
