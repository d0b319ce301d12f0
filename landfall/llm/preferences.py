"""Preference pairs formatted for training: one prompt and two masked completions.

The turns that the chosen and the rejected conversation begin with alike are rendered once,
as the prompt. What follows becomes two completions in segments, each marked with whether a
model learns from it. Only what the assistant says, with its end marker, is learned. Markers
and text are separate segments, so a marker that a text quotes stays ordinary text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _segments(turns: Column) -> Column:
    """Marker, text and end marker of each turn, with whether they are learned."""
    def of(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit("unknown"))
        learn = role == "assistant"
        return F.array(*(F.struct(text.alias("text"), flag.alias("learn")) for text, flag in (
            (F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)),
            (F.coalesce(turn["text"], F.lit("")), learn),
            (F.lit(END), learn), (F.lit("\n"), F.lit(False)))))

    return F.flatten(F.transform(turns, of))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Replaces ``chosen`` and ``rejected`` (arrays of structs with ``role`` and ``text``) by
    ``shared_turns``, ``prompt`` (text), ``chosen`` and ``rejected`` (arrays of segments with
    ``text`` and ``learn``). Other columns stay.

    Turns are equal if role and text are, nulls included. A null conversation has no turns. If one
    conversation is the beginning of the other, its completion is empty; of equal ones both
    are. A null role is called ``unknown``, a null text is empty.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    turns = {c: F.coalesce(F.transform(c, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))),
                           none) for c in ("chosen", "rejected")}
    both = pairs.withColumns(turns)
    length = F.least(F.size("chosen"), F.size("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, False).cast("int")
    shared = F.when(differs > 0, F.least(differs - 1, length)).otherwise(length)
    rest = {c: _segments(F.slice(c, F.col("shared_turns") + 1, F.size(c))) for c in ("chosen", "rejected")}
    prompt = F.array_join(F.transform(
        _segments(F.slice("chosen", F.lit(1), F.col("shared_turns"))), lambda s: s["text"]), "")
    return both.withColumn("shared_turns", shared).withColumns({"prompt": prompt, **rest})


def conversations_of(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, each conversation's turns in order. Turns with equal numbers
    are ordered by role and text; a missing number comes first."""
    return turns.groupBy("conv_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct(
            F.coalesce("turn", F.lit(-1)).alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text")))),
        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
