"""Where issues go from each status, and how long it takes them to end.

The steps between consecutive observations form a Markov chain: the next status
depends only on the present one, and inactive statuses end an issue. Expected
days and chances of all its paths come from squaring the matrix of steps, which
doubles the length of the paths covered each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.session import cut_lineage
from defectlens.settings import DEFAULT_RULES, ReportRules

#: Paths still under way count as finished below this share of all paths.
UNFINISHED_SHARE = 1e-15


def status_steps(observations: DataFrame) -> DataFrame:
    """Number and total days of the steps from each active status to the next observed one."""
    by_date = Window.partitionBy("issue_key").orderBy("extract_date")
    following = F.lead(F.struct("status", "is_active", "extract_date")).over(by_date)
    steps = observations.select("status", "is_active", "extract_date", following.alias("_next")).filter("is_active AND _next IS NOT NULL")
    return steps.groupBy("status", F.col("_next.status").alias("next_status"), (~F.col("_next.is_active")).alias("ends")).agg(
        F.count(F.lit(1)).alias("steps"), F.sum(F.datediff("_next.extract_date", "extract_date")).alias("days"))


def _ending(steps: DataFrame) -> DataFrame:
    """The active statuses from which some chain of steps reaches an end."""
    found = cut_lineage(steps.filter("ends").select("status").distinct())
    size = found.count()
    while True:
        before = steps.join(found.withColumnRenamed("status", "next_status"), "next_status", "left_semi").select("status")
        found = cut_lineage(found.union(before).distinct())
        if (grown := found.count()) == size:
            return found
        size = grown


def _squared(matrix: DataFrame) -> DataFrame:
    """Goes on from every status that the paths of ``matrix`` reach, by those same paths."""
    onward = matrix.select(F.col("status").alias("to"), F.col("to").alias("_to"), F.col("measure").alias("_measure"), F.col("value").alias("_value"))
    longer = matrix.filter("measure IS NULL").join(onward, "to").select(
        "status", F.col("_to").alias("to"), F.col("_measure").alias("measure"), (F.col("value") * F.col("_value")).alias("value"))
    return longer.union(matrix.filter("measure IS NOT NULL")).groupBy("status", "to", "measure").agg(F.sum("value").alias("value"))


def _all_paths(matrix: DataFrame) -> DataFrame:
    """Per status, the sum of each measure over all paths.

    ``matrix`` has a ``value`` per ``status`` and ``to``; ``measure`` is null where
    ``to`` is a status to go on from, and else names what ``value`` counts.
    """
    matrix = cut_lineage(matrix)
    while True:
        left = matrix.filter("measure IS NULL").groupBy("status").agg(F.sum("value").alias("share")).agg(F.max("share")).first()[0]
        if (left or 0.0) < UNFINISHED_SHARE:
            return matrix.filter("measure IS NOT NULL").select("status", "measure", "value")
        matrix = cut_lineage(_squared(_squared(matrix)))


def status_paths(observations: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Expected days until an issue ends, and its chance to end as resolved, per active status.

    ``steps`` counts all steps that leave the status. Steps into an active status
    that no issue was ever seen to leave for an end tell nothing about ends and
    enter no other column; both results are null for such a status itself. No
    observations give no rows.
    """
    steps = cut_lineage(status_steps(observations))
    ending = _ending(steps)
    useful = steps.filter("ends").union(
        steps.filter("NOT ends").join(ending.withColumnRenamed("status", "next_status"), "next_status", "left_semi").select(steps.columns))
    totals = useful.groupBy("status").agg(
        F.sum("steps").alias("_all"), F.sum("days").alias("_days"),
        F.sum(F.when(F.col("ends") & (F.col("next_status") == rules.resolved_status), F.col("steps")).otherwise(0)).alias("_resolved"))
    onward = useful.filter("NOT ends").join(totals, "status").select(
        "status", F.col("next_status").alias("to"), F.lit(None).cast("string").alias("measure"), (F.col("steps") / F.col("_all")).alias("value"))
    measures = totals.select("status", F.lit(None).cast("string").alias("to"), F.explode(F.create_map(
        F.lit("days"), F.col("_days") / F.col("_all"), F.lit("resolved"), F.col("_resolved") / F.col("_all"))).alias("measure", "value"))
    found = _all_paths(onward.union(measures)).groupBy("status").agg(
        F.max(F.when(F.col("measure") == "days", F.col("value"))).alias("days_to_end"),
        F.max(F.when(F.col("measure") == "resolved", F.col("value"))).alias("closed_chance"))
    return (steps.groupBy("status").agg(F.sum("steps").alias("steps")).join(found, "status", "left")
            .select("status", "steps", "days_to_end", "closed_chance"))
