"""Conversations as training text with a loss mask, by Spark expressions only.

    <|turn|>user<|text|>Hello<|end|>
    <|turn|>assistant<|text|>Hi.<|next|>How can I help?<|end|>

Neighbouring turns of one role share a block. In roles and texts a backslash is
doubled and ``<|`` becomes ``<\\|``, so control strings never occur in them and
everything can be read back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.quality import let

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """Per conv_id the ``formatted`` text and ``loss_spans``, the places of the texts to
    learn from: ``start`` (from 0) and ``length`` in characters, ``first_byte`` and
    ``bytes`` in its UTF-8 form.

    Takes conv_id, turn, role and text. Turns are in order of turn, and of role
    and text where that repeats; repeated rows stay. Null roles and texts are
    empty. Rows with a null conv_id are one conversation.

    A window joins each turn to the one before and adds up the lengths, so the time
    grows with a conversation's length only."""
    given = turns.select("conv_id", "turn", *(escape(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(name) for name in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.lag("role").over(order)
    opened = F.concat(F.when(before.isNull(), "").otherwise(END), F.lit(TURN), F.col("role"), F.lit(TEXT))
    joined = given.withColumn("head", F.when(before == F.col("role"), NEXT).otherwise(opened)).withColumn("place", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)

    def reached(length: Callable[[str], Column]) -> Column:
        return F.sum(length("head") + length("text")).over(so_far) - length("text")

    sizes = {"start": reached(F.length), "length": F.length("text"), "first_byte": reached(F.octet_length), "bytes": F.octet_length("text")}
    span = F.when(F.col("role") == escape(F.lit(learned)), F.struct(*(size.cast("int").alias(name) for name, size in sizes.items())))
    parts = joined.select("conv_id", F.struct("place", F.concat("head", "text").alias("part"), span.alias("span")).alias("turn"))
    gathered = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return gathered.select(
        "conv_id", F.concat(F.array_join("turns.part", ""), F.lit(END)).alias("formatted"), F.array_compact("turns.span").alias("loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text, as they were before."""

    def block(body: Column) -> Column:
        parts = F.split(body, r"<\|text\|>")
        return F.transform(
            F.split(F.regexp_replace(parts[1], r"<\|end\|>\n$", ""), r"<\|next\|>"),
            lambda text: F.struct(unescape(parts[0]).alias("role"), unescape(text).alias("text")),
        )

    blocks = F.filter(F.split(formatted, r"<\|turn\|>"), lambda _, i: i > 0)
    return F.flatten(F.transform(blocks, block))


def read_learned(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before."""

    def cut(data: Column) -> Column:
        return F.transform(spans, lambda s: unescape(F.decode(F.substring(data, s["first_byte"] + 1, s["bytes"]), "UTF-8")))

    return F.array_join(let(formatted.cast("binary"), cut), "")
