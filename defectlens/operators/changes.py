"""Summaries of change: distinct issues per period, and shifts of a backlog's level."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.functions.dates import as_date_col
from defectlens.operators.enrich import normalize_org
from defectlens.settings import DEFAULT_RULES, ReportRules

#: Size of a summary as a power of two; its estimates are off by 2 % at most, mostly.
SKETCH_SIZE = 12


def daily_change_summaries(versions: DataFrame, org_rules: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per day and organisation, a sketch of the issues that changed.

    A change is any version of an issue but its first. The sketches have a fixed
    size and can be merged, so any period is answered from them alone.
    """
    changes = normalize_org(versions.filter("version > 1"), org_rules, rules)
    return changes.groupBy(F.col("valid_from").alias("day"), "org_display").agg(F.hll_sketch_agg("issue_key", SKETCH_SIZE).alias("issues"))


def distinct_issues_in_period(summaries: DataFrame, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    """Distinct issues that changed in a period, per organisation and overall.

    Both days are included. An issue that changed on several days counts once.
    The row of level ``all`` is always there.
    """
    within = summaries.filter(F.col("day").between(as_date_col(first_day), as_date_col(last_day)))
    by_org = within.groupBy("org_display").agg(F.hll_union_agg("issues").alias("issues")).select(
        F.lit("organisation").alias("level"), "org_display", F.hll_sketch_estimate("issues").alias("issues"))
    overall = within.agg(F.hll_union_agg("issues").alias("issues"), F.count(F.lit(1)).alias("_n")).select(
        F.lit("all").alias("level"), F.lit("").alias("org_display"),
        F.when(F.col("_n") > 0, F.hll_sketch_estimate("issues")).otherwise(0).cast("long").alias("issues"))
    return by_org.union(overall)


#: Values that set a level, the drift that counts as wavering, and the sum that proves a
#: shift; the last two are in units of the level's spread.
BASE_VALUES, SLACK, PROOF = 10, 0.5, 5.0


def level_shifts(values: np.ndarray) -> Iterator[tuple[int, int, str, float, float]]:
    """Where a series moved to a new level: cumulative sums of its deviations.

    Yields the place of the first value of the new level, the place at which the
    shift was proven, its direction, and the means before and after. The search
    starts anew from the first value of the new level.
    """
    base = 0
    while base + BASE_VALUES < len(values):
        level = values[base:base + BASE_VALUES]
        mean, spread = level.mean(), max(1.0, level.std(ddof=1))
        sums, since = {"up": 0.0, "down": 0.0}, {"up": 0, "down": 0}
        shifted = None
        for at in range(base + BASE_VALUES, len(values)):
            for way, sign in (("up", 1), ("down", -1)):
                grown = max(0.0, sums[way] + sign * (values[at] - mean) / spread - SLACK)
                if grown > 0 and sums[way] == 0:
                    since[way] = at
                sums[way] = grown
                if grown > PROOF:
                    shifted = way
            if shifted:
                break
        if not shifted:
            return
        base = since[shifted]
        yield base, at, shifted, float(mean), float(values[base:at + 1].mean())


def backlog_shifts(history: DataFrame) -> DataFrame:
    """Per scope, the days on which its recorded backlog moved to a new level.

    ``history`` has one row per scope and day. A scope is searched in one task;
    it has one value a day at most.
    """
    def found(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("snapshot_date")
        dates = days.snapshot_date.tolist()
        rows = [(days.scope_id.iloc[0], dates[a], dates[b], *rest) for a, b, *rest in level_shifts(days.backlog.to_numpy(float))]
        return pd.DataFrame(rows, columns=["scope_id", "shift_date", "detected_on", "direction", "level_before", "level_after"])

    return history.select("scope_id", "snapshot_date", "backlog").groupBy("scope_id").applyInPandas(
        found, "scope_id long, shift_date date, detected_on date, direction string, level_before double, level_after double")
