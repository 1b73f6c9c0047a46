"""Formatting preference pairs: one shared prompt and two masked completions.

A pair is a chosen and a rejected conversation. The turns that both begin with
are rendered once as the prompt; what follows becomes the two completions. In a
completion only the assistant's words (and the mark that ends them) are to be
learned: their places are listed as spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
SPANS = "array<struct<start:int,stop:int>>"

LEARNED_ROLE = "assistant"


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit("<|end|>\n"))


def render(turns: Column) -> Column:
    """Turns as text: a line with the role, the words, and an end mark."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def learned_spans(turns: Column) -> Column:
    """Where the assistant's words stand in the rendered turns, in code points, ``stop`` exclusive."""

    def step(at: Column, turn: Column) -> Column:
        start = at["stop"] + F.length(_head(turn))
        stop = start + F.length(_body(turn))
        span = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct(
            stop.alias("stop"),
            F.when(turn["role"] == LEARNED_ROLE, F.concat(at["spans"], span)).otherwise(at["spans"]).alias("spans"),
        )

    zero = F.struct(F.lit(0).alias("stop"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(turns, zero, step, lambda at: at["spans"])


def conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` in order.

    Rows without ``conv_id`` or ``turn`` belong to none. Of repeated turns the
    smallest (by role and text) stays, so a conversation is as long as its
    number of different turns. Null roles and texts count as empty.
    """
    said = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    once = turns.where("conv_id is not null and turn is not null").groupBy("conv_id", "turn").agg(F.min(said).alias("said"))
    ordered = F.array_sort(F.collect_list(F.struct("turn", "said")))
    return once.groupBy("conv_id").agg(F.transform(ordered, lambda t: t["said"]).alias("turns"))


def format_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pairs of conversations with the same ``conv_id``, rendered.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``. Result:
    ``conv_id``, ``prompt_turns``, ``prompt``, and for either side the completion
    and the spans to learn. Where one conversation continues the other, or both
    are equal, a completion is empty. Conversations on one side only are left out.
    """
    pairs = conversations(chosen).withColumnRenamed("turns", "c").join(
        conversations(rejected).withColumnRenamed("turns", "r"), "conv_id"
    )
    same = F.zip_with("c", "r", lambda a, b: a.eqNullSafe(b))  # the shorter side is padded with nulls
    differs = F.array_position(same, False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("c")).cast("int")
    parts = pairs.withColumn("prompt_turns", shared)
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.size(side))
    return parts.withColumns({"c_rest": rest("c"), "r_rest": rest("r")}).select(
        "conv_id",
        "prompt_turns",
        render(F.slice("c", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        render(F.col("c_rest")).alias("chosen"),
        learned_spans(F.col("c_rest")).alias("chosen_spans"),
        render(F.col("r_rest")).alias("rejected"),
        learned_spans(F.col("r_rest")).alias("rejected_spans"),
    )
