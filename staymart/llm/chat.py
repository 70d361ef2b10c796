"""Conversations as training text, with a mask of what a model should learn to say.

Control strings start with ``<|``. Inside roles and texts a backslash is doubled
and ``<|`` becomes ``<\\|``, so texts can hold anything and are read back exactly::

    <|start|>user<|text|>Hello<|next|>Are you there?<|end|><|start|>assistant<|text|>Yes.<|end|>

Adjacent turns of one role share a block; ``<|next|>`` stands between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
LEARNT_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def split_at(text: Column, control: str) -> Column:
    return F.split(text, control.replace("|", "\\|"), -1)


def segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def block_segments(turns: Column) -> Column:
    """Segments of adjacent turns of one role."""
    role = turns[0]["role"]
    learnt, plain = role == LEARNT_ROLE, F.lit(False)
    head = segment(F.concat(F.lit(START), escaped(role), F.lit(TEXT)), plain)
    said = F.transform(turns, lambda turn, i: F.array(segment(F.when(i > 0, F.lit(NEXT)).otherwise(F.lit("")), plain),
                                                      segment(escaped(turn["text"]), learnt)))
    return F.concat(F.array(head), F.flatten(said), F.array(segment(F.lit(END), plain)))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id with its segments, an array of (text, loss).

    The formatted conversation is the texts of the segments in a row; a model
    learns from those with ``loss``, which are the assistant's texts. Turns are
    ordered by number, then role, then text, so repeated rows stay. Null texts
    and roles count as empty; turns without conv_id form one conversation. An
    empty table gives no rows.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    changes = F.filter(F.sequence(F.lit(0), F.size("turns") - 1),
                       lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    whole = whole.withColumn("starts", changes)
    blocks = F.transform("starts", lambda at, k: F.slice("turns", at + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - at))
    return whole.select("conv_id", blocks.alias("blocks")).select(
        "conv_id", F.flatten(F.transform("blocks", block_segments)).alias("segments"))


def formatted_text(segments: Column | str) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation, one by one."""
    blocks = F.slice(split_at(text, START), F.lit(2), F.size(split_at(text, START)))

    def turns(block: Column) -> Column:
        role, said = split_at(block, TEXT)[0], F.replace(split_at(block, TEXT)[1], F.lit(END), F.lit(""))
        return F.transform(split_at(said, NEXT), lambda t: F.struct(unescaped(role).alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def formatted_digest(turns: DataFrame) -> DataFrame:
    """Format conversations and read turns and learnt texts back from the result."""
    read = format_conversations(turns).select("conv_id", "segments", formatted_text("segments").alias("formatted"))
    read = read.withColumn("read", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    sha = lambda text: F.sha2(F.col(text).cast("binary"), 256)
    return (read.withColumns({"said": said, "learnt": learnt})
            .select("conv_id", F.size("read").cast("long").alias("n_turns"), sha("said").alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"), sha("learnt").alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
