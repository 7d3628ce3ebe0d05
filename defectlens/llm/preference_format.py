"""Training examples from pairs of conversations, one preferred to the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written: its role, its text and an end mark.
TURN = "<|{role}|>\n{text}<|end|>\n"


def _turns(conversations: DataFrame, pair_col: str, name: str) -> DataFrame:
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("user")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return conversations.groupBy(F.col(pair_col).alias("pair_id")).agg(turns.alias(name))


def _rendered(turn: Column) -> Column:
    head, middle, tail = TURN.partition("{role}")[0], TURN.split("{role}")[1].split("{text}")[0], TURN.split("{text}")[1]
    return F.concat(F.lit(head), turn["role"], F.lit(middle), turn["text"], F.lit(tail))


def format_preferences(chosen: DataFrame, rejected: DataFrame, pair_col: str = "conv_id") -> DataFrame:
    """One row per pair: the shared prompt and both completions with their masks.

    ``chosen`` and ``rejected`` hold one row per turn (``turn``, ``role``,
    ``text``) under the same ``pair_col``. Their longest common prefix of turns
    is rendered once, as ``prompt``. Each completion is an array of segments in
    order, with ``text`` and ``learn``: true for what the assistant says, false
    for all other turns, which are context only.

    Returns ``pair_id``, ``prompt``, ``prompt_turns``, ``chosen`` and
    ``rejected``. Null texts are empty and null roles count as the user's. Turns
    are ordered by number, equal numbers by role and text. A pair that lacks a
    side, or whose sides are equal, states no preference and is left out, as are
    rows without a pair id. Other columns are ignored.
    """
    sides = _turns(chosen, pair_col, "_chosen").join(_turns(rejected, pair_col, "_rejected"), "pair_id")
    same = F.zip_with("_chosen", "_rejected", lambda c, r: F.coalesce(c == r, F.lit(False)))
    first_difference = F.array_position(same, False)
    pairs = sides.withColumn("prompt_turns", F.when(first_difference > 0, first_difference - 1).otherwise(F.size("_chosen")).cast("int"))
    pairs = pairs.filter(F.col("_chosen") != F.col("_rejected"))

    def completion(side: str) -> Column:
        rest = F.slice(F.col(side), F.col("prompt_turns") + 1, F.greatest(F.size(side) - F.col("prompt_turns"), F.lit(0)))
        return F.transform(rest, lambda t: F.struct(_rendered(t).alias("text"), (t["role"] == "assistant").alias("learn")))

    prompt = F.concat_ws("", F.transform(F.slice("_chosen", F.lit(1), F.col("prompt_turns")), _rendered))
    return pairs.select("pair_id", prompt.alias("prompt"), "prompt_turns", completion("_chosen").alias("chosen"),
                        completion("_rejected").alias("rejected"))
