"""How long bugs stay open, judged fairly while many are still open.

The share of bugs still open at an age is a product-limit estimate. A bug counts
as at risk only at ages at which it was watched: from its first observation
(late entry) until it closes or the watch ends (censoring).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.functions.dates import as_date_col
from defectlens.operators.enrich import with_severity_bucket
from defectlens.operators.observations import OBSERVED_COLUMNS, until
from defectlens.session import broadcast_if_small
from defectlens.settings import DEFAULT_AS_OF, DEFAULT_RULES, ReportRules


def _watched_bugs(observations: DataFrame, severity_limits: DataFrame, first_extract: dt.date | str | Column,
                  rules: ReportRules) -> DataFrame:
    """Per bug: its latest state, bucket, and the ages between which it was watched."""
    ended = F.min(F.when(~F.col("is_active"), F.struct("extract_date", "status")))
    bugs = (observations.groupBy("issue_key")
            .agg(F.max(F.struct("extract_date", *OBSERVED_COLUMNS)).alias("_latest"), F.min("extract_date").alias("_first"), ended.alias("_end"))
            .select("issue_key", "_latest.*", "_first", "_end")
            .filter((F.col("issue_type") == rules.bug_type) & F.col("created_date").isNotNull()))
    created = F.col("created_date")
    seen_whole = created > as_date_col(first_extract)
    return with_severity_bucket(bugs, severity_limits, rules).withColumns({
        "entry": F.when(seen_whole, F.lit(-1)).otherwise(F.datediff("_first", created)),
        "end": F.datediff(F.coalesce("_end.extract_date", "extract_date"), created),
        "closes": F.coalesce(F.col("_end.status") == rules.resolved_status, F.lit(False))})


def _closing_curve(bugs: DataFrame) -> DataFrame:
    """The curve per bucket, from counts of bugs that enter, end and close at each age."""
    watched = bugs.filter("entry < end")
    steps = F.array(F.struct(F.col("entry").alias("age_days"), F.lit(1).alias("change"), F.lit(False).alias("closed")),
                    F.struct(F.col("end").alias("age_days"), F.lit(-1).alias("change"), F.col("closes").alias("closed")))
    ages = (watched.select("severity_bucket", F.inline(steps)).groupBy("severity_bucket", "age_days")
            .agg(F.sum("change").alias("change"), F.count_if("closed").alias("closed")))
    # One row per bucket and age from here on, however many bugs there are.
    by_age = Window.partitionBy("severity_bucket").orderBy("age_days")
    at_risk = F.sum("change").over(by_age.rowsBetween(Window.unboundedPreceding, -1))
    still_open = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, 0))
    return (ages.withColumn("at_risk", at_risk).filter("closed > 0")
            .select(F.col("severity_bucket").alias("severity"), "age_days", "at_risk", "closed", still_open.alias("open_share")))


def bug_closing_curve(observations: DataFrame, severity_limits: DataFrame, first_extract: dt.date | str | Column,
                      rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Share of bugs still open at each age at which some bug closed, per severity.

    Bugs created after ``first_extract``, the first day of all extracts, are
    watched from age 0; the others from the age at which they were first seen.
    """
    return _closing_curve(_watched_bugs(observations, severity_limits, first_extract, rules))


def _shares_by_age(curve: DataFrame) -> DataFrame:
    """The curve as one array per severity, with the share at every whole age from 0."""
    last = curve.groupBy("severity").agg(F.max("age_days").alias("last"))
    ages = last.select("severity", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("age_days"))
    level = F.last("open_share", ignorenulls=True).over(Window.partitionBy("severity").orderBy("age_days"))
    filled = ages.join(curve, ["severity", "age_days"], "left").withColumn("share", F.coalesce(level, F.lit(1.0)))
    return filled.groupBy("severity").agg(F.transform(F.array_sort(F.collect_list(F.struct("age_days", "share"))), lambda x: x["share"]).alias("shares"))


def due_date_risk(observations: DataFrame, severity_limits: DataFrame, first_extract: dt.date | str | Column,
                  as_of: dt.date | str = DEFAULT_AS_OF, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """For every open bug due on or after ``as_of``, the chance that it misses its date.

    It is the share of bugs of its severity still open at the age it will have
    on the planned date, over the share at its present age; null where no bug
    stayed open as long as it has. Only what was observed by ``as_of`` counts.
    """
    bugs = _watched_bugs(until(observations, as_of), severity_limits, first_extract, rules)
    shares = broadcast_if_small(_shares_by_age(_closing_curve(bugs)).withColumnRenamed("severity", "_severity"))
    today = as_date_col(as_of)
    due = bugs.filter(F.col("is_active") & (F.col("planned_completion_date") >= today)).join(
        shares, F.col("severity_bucket") == F.col("_severity"), "left")

    def share(day: Column) -> Column:
        age = F.datediff(day, F.col("created_date"))
        known = F.get("shares", F.least(age, F.size("shares") - 1))  # the curve stays level beyond its end
        return F.when(F.col("shares").isNull() | (age < 0), F.lit(1.0)).otherwise(known)

    now = share(today)
    return due.select("issue_key", F.col("severity_bucket").alias("severity"), "planned_completion_date",
                      F.when(now > 0, share(F.col("planned_completion_date")) / now).alias("miss_chance"))
