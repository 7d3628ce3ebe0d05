"""Backlog history reports: today against yesterday, and day over day.

"Yesterday" is always exactly the previous calendar day: the history is joined
on (scope, day - 1), so a missing day is never bridged by an older one (a
``lag`` over recorded rows would bridge it).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.functions.dates import as_date_col
from defectlens.operators.overview import daily_kpis
from defectlens.settings import DEFAULT_AS_OF, DEFAULT_RULES, ReportRules


def direction(current: Column, previous: Column) -> Column:
    """``up``, ``down`` or ``flat``; ``none`` when there is nothing to compare."""
    return (F.when(previous.isNull() | current.isNull(), F.lit("none"))
            .when(current > previous, F.lit("up"))
            .when(current < previous, F.lit("down"))
            .otherwise(F.lit("flat")))


def verdict(direction_col: Column, up_is_good: Column | bool = False) -> Column:
    """``good`` or ``bad`` by whether the move is wanted; ``neutral`` otherwise."""
    up_good = up_is_good if isinstance(up_is_good, Column) else F.lit(up_is_good)
    return (F.when(direction_col == "up", F.when(up_good, F.lit("good")).otherwise(F.lit("bad")))
            .when(direction_col == "down", F.when(up_good, F.lit("bad")).otherwise(F.lit("good")))
            .otherwise(F.lit("neutral")))


def previous_day(history: DataFrame) -> DataFrame:
    """The history keyed by the day after each snapshot, for an exact-day join."""
    return history.select("scope_id", F.date_add("snapshot_date", 1).alias("snapshot_date"),
                          F.col("backlog").alias("previous_backlog"))


def backlog_day_over_day(history: DataFrame) -> DataFrame:
    """Every recorded (scope, day) against exactly the previous calendar day."""
    joined = history.join(previous_day(history), ["scope_id", "snapshot_date"], "left")
    d = direction(F.col("backlog"), F.col("previous_backlog"))
    return joined.select("scope_id", "snapshot_date", "backlog", "previous_backlog",
                         d.alias("direction"), verdict(d).alias("verdict"))


def backlog_vs_yesterday(backlogs: DataFrame, history: DataFrame,
                         as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Each scope's backlog now beside its recorded backlog of ``as_of - 1``."""
    yesterday = history.filter(F.col("snapshot_date") == F.date_sub(as_date_col(as_of), 1)).select(
        "scope_id", F.col("backlog").alias("previous_backlog"))
    return backlogs.join(yesterday, "scope_id", "left").select("scope_id", "backlog", "previous_backlog")


def kpi_trends(issues: DataFrame, history: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
               scope_id: int = 0, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Direction and verdict for new, resolved and backlog counts.

    New and resolved compare today's new bugs with yesterday's; the backlog
    compares today's with the recorded backlog of the scope for ``as_of - 1``.
    Down is good for new and backlog, up is good for resolved.
    """
    previous = (history.filter((F.col("scope_id") == scope_id)
                               & (F.col("snapshot_date") == F.date_sub(as_date_col(as_of), 1)))
                .select(F.max("backlog")).scalar())
    kpis = daily_kpis(issues, as_of, rules)
    rows = F.array(
        F.struct(F.lit("new").alias("metric"), F.col("new_today").alias("current"),
                 F.col("new_yesterday").alias("previous"), F.lit(False).alias("up_good")),
        F.struct(F.lit("resolved").alias("metric"), F.col("resolved_today").alias("current"),
                 F.col("resolved_yesterday").alias("previous"), F.lit(True).alias("up_good")),
        F.struct(F.lit("backlog").alias("metric"), F.col("backlog_overall").alias("current"),
                 previous.cast("long").alias("previous"), F.lit(False).alias("up_good")))
    long = kpis.select(F.inline(rows))
    d = direction(F.col("current"), F.col("previous"))
    return long.select("metric", "current", "previous", d.alias("direction"),
                       verdict(d, F.col("up_good")).alias("verdict"))


def scope_kpi_trends(scope_kpis: DataFrame, history: DataFrame,
                     as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """``kpi_trends`` for every scope: three rows per scope from its headline
    counts, the backlog against the scope's recorded value of ``as_of - 1``."""
    yesterday = history.filter(F.col("snapshot_date") == F.date_sub(as_date_col(as_of), 1)).select(
        "scope_id", F.col("backlog").alias("_recorded"))
    rows = F.array(
        F.struct(F.lit("new").alias("metric"), F.col("new_today").alias("current"),
                 F.col("new_yesterday").alias("previous"), F.lit(False).alias("up_good")),
        F.struct(F.lit("resolved").alias("metric"), F.col("resolved_today").alias("current"),
                 F.col("resolved_yesterday").alias("previous"), F.lit(True).alias("up_good")),
        F.struct(F.lit("backlog").alias("metric"), F.col("backlog_overall").alias("current"),
                 F.col("_recorded").cast("long").alias("previous"), F.lit(False).alias("up_good")))
    long = scope_kpis.join(yesterday, "scope_id", "left").select("scope_id", F.inline(rows))
    d = direction(F.col("current"), F.col("previous"))
    return long.select("scope_id", "metric", "current", "previous", d.alias("direction"),
                       verdict(d, F.col("up_good")).alias("verdict"))
