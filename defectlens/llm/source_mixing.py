"""Mixing a corpus to target weights by iterative proportional fitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.llm.skew import attach_groups, stored


def text_form(text: Column) -> Column:
    """A coarse topic for collections without one: what form a text has.

    ``table`` (columns set apart by bars), ``note`` (under 500 characters),
    ``long`` (over 5,000) or ``article``.
    """
    bars = F.length(text) - F.length(F.replace(text, F.lit("|"), F.lit("")))
    return (F.when(bars * 40 > F.length(text), "table").when(F.length(text) < 500, "note")
            .when(F.length(text) > 5000, "long").otherwise("article"))


def _tempered(cells: DataFrame, column: str, exponent: float) -> DataFrame:
    """Each value's share of all tokens, raised to ``exponent`` and normalised."""
    shares = cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("_raised"))
    total = shares.agg(F.sum("_raised")).scalar()
    return shares.select(F.col(column).alias("_value"), (F.col("_raised") / total).alias("_target"))


def raked_weights(cells: DataFrame, margins: Sequence[str], exponent: float = 0.7,
                  targets: dict[str, dict[str, float]] | None = None, rounds: int = 8) -> DataFrame:
    """``cells`` (one row per combination, with ``tokens``) with a fitted ``weight``.

    In each round, the weights are scaled so that the totals of one margin after
    the other meet its targets. Weights add up to 1. A margin's targets are
    ``targets[margin]`` (value to share) or else its own shares raised to
    ``exponent``: below 1, small groups gain. Values without a target get none.
    """
    out = cells
    for m in margins:
        if targets and m in targets:
            pairs = [F.lit(x) for value, share in targets[m].items() for x in (value, float(share))]
            out = out.withColumn(f"_goal_{m}", F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(m)), F.lit(0.0)))
        else:
            goal = _tempered(cells, m, exponent).select(F.col("_value"), F.col("_target").alias(f"_goal_{m}"))
            out = out.join(goal, F.col(m) == F.col("_value")).drop("_value")
    out = out.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(rounds):
        for m in margins:
            total = F.sum("weight").over(Window.partitionBy(m))
            out = out.withColumn("weight", F.when(total > 0, F.col("weight") * F.col(f"_goal_{m}") / total).otherwise(0.0))
    return out.drop(*[f"_goal_{m}" for m in margins])


def mixing_plan(docs: DataFrame, margins: dict[str, Column], tokens: Column, id_col: str = "doc_id",
                exponent: float = 0.7, targets: dict[str, dict[str, float]] | None = None,
                keep: float = 0.8, seed: int = 17) -> DataFrame:
    """One row per document with the number of its copies in the mixture.

    ``margins`` names the columns to balance (for instance source, language and
    topic) and how to read them; ``tokens`` is a document's size. Counts run
    over combinations of margins, which stay few however many documents there
    are. A document is expected as often as the fitted weight of its combination
    exceeds the present share, scaled so that the mixture has about ``keep`` times
    the present tokens. Groups that must gain may need more than all their
    documents once, so ``copies`` can exceed 1: it is the whole part of the
    expected number, plus one if a hash of the id falls below the rest. The same
    document is always decided alike. The mixture's token shares meet the targets
    up to the chance of the draws.

    Returns ``id_col``, the margins, ``tokens``, ``weight`` (of the combination),
    ``probability`` (to be in the mixture at all), ``sampled`` (whether it is) and
    ``copies``. Null margin values form a group of their own, shown as an empty
    text. Empty documents count as one token.
    """
    names = list(margins)
    rows = docs.select(F.col(id_col), *[F.coalesce(c.cast("string"), F.lit("")).alias(m) for m, c in margins.items()],
                       F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(1)).cast("long").alias("tokens"))
    cells = stored(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("_documents")), "mixing")
    weighted = stored(raked_weights(cells, names, exponent, targets), "mixing")
    sums = weighted.agg(F.sum("tokens"), F.sum("weight")).first()
    # Targets of values without documents are shared out among the others.
    scale = keep * (sums[0] or 0) / (sums[1] or 1.0)
    chances = weighted.select(F.to_json(F.struct(*names)).alias("_cell"), "_documents", "weight",
                              (F.col("weight") * F.lit(float(scale)) / F.col("tokens")).alias("_expected"))
    found = attach_groups(rows.withColumn("_cell", F.to_json(F.struct(*names))), chances, "_cell", "_documents", docs.count())
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    whole = F.floor("_expected")
    copies = whole + (draw < F.col("_expected") - whole).cast("long")
    return found.select(id_col, *names, "tokens", "weight", F.least(F.lit(1.0), "_expected").alias("probability"),
                        (copies > 0).alias("sampled"), copies.alias("copies"))
