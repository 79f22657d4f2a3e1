"""Preference pairs as one shared prompt and two masked completions.

A preference pair holds two conversations, one chosen and one rejected, that usually open with the
same turns.  The longest common run of opening turns is rendered once as the prompt; what follows in
each conversation becomes its completion, with the spans a model should learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def _render(turn: Column) -> Column:
    """``<|role|>``, the text and ``<|end|>``, a line each; marker openings inside texts are broken up."""
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("\n<|end|>\n"))


def _joined(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _render), "")


def _spans(turns: Column) -> Column:
    """Start and end (code points, end exclusive) of each learned text with its end marker."""
    start = F.struct(F.lit(0).cast("long").alias("at"),
                     F.lit([]).cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        end = done["at"] + F.length(_render(turn))
        body = done["at"] + F.length(turn["role"]) + 5
        span = F.array(F.struct(body.cast("long").alias("start"), (end - 1).cast("long").alias("end")))
        return F.struct(end.cast("long").alias("at"),
                        F.when(turn["role"] == LEARNED_ROLE, F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda done: done["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair from rows (pair_id, chosen boolean, turn, role, text).

    Returns pair_id, prompt, prompt_turns, chosen, chosen_spans, rejected, rejected_spans and usable.
    Turns go by turn number; equal numbers by role, then text.  A null text counts as empty, a null
    role as ``user`` and a null ``chosen`` as rejected; rows with a null pair_id form one pair.  ``usable`` is false
    when the two conversations are equal or one of them ends with the prompt, so there is nothing to
    compare.  A pair is one output row, so its conversations must fit in one row.
    """
    clean = turns.select(
        "pair_id", F.coalesce("chosen", F.lit(False)).alias("side"),
        F.struct(F.col("turn").alias("turn"),
                 F.replace(F.coalesce("role", F.lit("user")), F.lit("<|"), F.lit("< |")).alias("role"),
                 F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text")).alias("said"))
    sides = clean.groupBy("pair_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("side"), F.col("said")))).alias("a"),
        F.sort_array(F.collect_list(F.when(~F.col("side"), F.col("said")))).alias("b"))
    same = F.zip_with("a", "b", lambda x, y: F.coalesce(
        (x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    shared = F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same)).cast("int")
    cut = sides.withColumn("n", shared).select(
        "pair_id", "n", F.slice("a", F.lit(1), F.col("n")).alias("p"),
        F.slice("a", F.col("n") + 1, F.greatest(F.size("a") - F.col("n"), F.lit(0))).alias("a"),
        F.slice("b", F.col("n") + 1, F.greatest(F.size("b") - F.col("n"), F.lit(0))).alias("b"))
    return cut.select(
        "pair_id", _joined(F.col("p")).alias("prompt"), F.col("n").alias("prompt_turns"),
        _joined(F.col("a")).alias("chosen"), _spans(F.col("a")).alias("chosen_spans"),
        _joined(F.col("b")).alias("rejected"), _spans(F.col("b")).alias("rejected_spans"),
        ((F.size("a") > 0) & (F.size("b") > 0)).alias("usable"))
