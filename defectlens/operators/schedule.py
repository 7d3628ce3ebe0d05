"""The schedule reports: what falls due on the coming business days.

The business calendar is generated from ``spark.range(n)`` with a closed-form
weekday formula, so it has exactly ``n`` rows and is safe to broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from defectlens.functions.dates import as_date_col, nth_business_day, ordinal_label
from defectlens.operators.enrich import days_until
from defectlens.operators.filters import due_bucket_expr, filter_workstreams
from defectlens.settings import DEFAULT_AS_OF, DEFAULT_RULES, ReportRules
from defectlens.sources.tables import literal_table


def business_calendar(spark: SparkSession, as_of: dt.date | str = DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    """The first ``n`` weekdays on or after ``as_of``.

    ``position`` counts from 0; the first day is labelled ``Today`` even when
    ``as_of`` is a weekend. ``date_label`` is ``MMM dd``.
    """
    pos = F.col("id").cast("int")
    bday = nth_business_day(as_date_col(as_of), pos)
    return spark.range(n).select(
        pos.alias("position"), bday.alias("bday"),
        F.when(pos == 0, F.lit("Today")).otherwise(F.date_format(bday, "EEEE")).alias("day_label"),
        F.date_format(bday, "MMM dd").alias("date_label"))


def upcoming_issues(df: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                    workstreams: Sequence[str] | None = None, n: int | None = None,
                    rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Active issues (workstream filter applied) due on one of the next ``n`` business days."""
    n = rules.schedule_days_ahead if n is None else n
    days = F.broadcast(business_calendar(df.sparkSession, as_of, n).select("bday"))
    active = filter_workstreams(df, workstreams, rules)
    return (active.join(days, F.col("planned_completion_date") == F.col("bday"), "left_semi")
                  .select("issue_key", "planned_completion_date", "workstream"))


def due_by_business_day(df: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                        workstreams: Sequence[str] | None = None, n: int | None = None,
                        rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Active issues due on each of the next ``n`` business days, zeros included."""
    n = rules.count_days_ahead if n is None else n
    counts = (upcoming_issues(df, as_of, workstreams, n, rules)
              .groupBy(F.col("planned_completion_date").alias("bday"))
              .agg(F.count(F.lit(1)).alias("issues")))
    calendar = business_calendar(df.sparkSession, as_of, n)
    return (calendar.join(counts, "bday", "left")
            .select("position", "bday", "day_label", "date_label",
                    F.coalesce(F.col("issues"), F.lit(0)).alias("issues")))


def due_date_totals(df: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                    workstreams: Sequence[str] | None = None,
                    rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Active issues per due date over the next business days; empty days left out."""
    counts = (upcoming_issues(df, as_of, workstreams, None, rules)
              .groupBy(F.col("planned_completion_date").alias("due_date"))
              .agg(F.count(F.lit(1)).alias("issues")))
    return counts.select("due_date", F.date_format("due_date", "EEEE").alias("weekday"),
                         ordinal_label(F.col("due_date")).alias("ordinal_label"), "issues")


def due_bucket_rows(spark: SparkSession, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """The due buckets with display order and inclusive day range."""
    return literal_table(
        spark, [(label, i, lo, hi) for i, (label, lo, hi) in enumerate(rules.due_buckets, start=1)],
        "bucket STRING, display_order INT, lo INT, hi INT")


def due_histogram(df: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                  workstreams: Sequence[str] | None = None,
                  rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Active issues per due bucket, every bucket present; past-due and
    too-distant dates count in none."""
    active = filter_workstreams(df, workstreams, rules)
    d = days_until(F.col("planned_completion_date"), as_of)
    counts = (active.select(due_bucket_expr(d, rules).alias("bucket"))
              .filter(F.col("bucket").isNotNull())
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("issues")))
    return (due_bucket_rows(df.sparkSession, rules).join(counts, "bucket", "left")
            .select("bucket", "display_order", "lo", "hi",
                    F.coalesce(F.col("issues"), F.lit(0)).alias("issues")))


def top_workstreams_by_date(df: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                            workstreams: Sequence[str] | None = None, k: int | None = None,
                            rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """For each upcoming business day, the ``k`` whole workstream strings with
    most issues due (ties by workstream, binary order), with the day's total.

    Counts are aggregated per (date, workstream) first, so the ranking window
    sees one row per distinct workstream string, never one per issue.
    """
    k = rules.top_workstreams if k is None else k
    counts = (upcoming_issues(df, as_of, workstreams, None, rules)
              .groupBy(F.col("planned_completion_date").alias("due_date"), "workstream")
              .agg(F.count(F.lit(1)).alias("issues")))
    by_day = Window.partitionBy("due_date")
    ranked = counts.withColumns({
        "rank": F.row_number().over(by_day.orderBy(F.col("issues").desc(), F.col("workstream").asc())),
        "day_total": F.sum("issues").over(by_day),
    })
    return (ranked.filter(F.col("rank") <= k)
            .select("due_date", F.col("rank").cast("int"), "workstream", "issues",
                    F.col("day_total").cast("long")))
