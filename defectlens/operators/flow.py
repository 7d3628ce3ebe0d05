"""Backlog flow between daily extracts.

The tracker fetch carries no resolution date, so "resolved today" can only
mean "created today and now Closed". Daily extracts of the same issues show
more: comparing each issue with its previous observation gives what entered
the backlog, what was resolved and what was reopened on each extract day,
and the day an issue was last resolved.

An observation is an issue key's newest row within one extract (the newest
page fetch, then page, then place in the page). Each key's observations are
ordered by extract date, then extract id; the window per key sees one row
per extract the key appears in, never one per issue row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.operators.ingest import current_state_candidates, extract_dates
from defectlens.settings import DEFAULT_RULES, ReportRules


def issue_observations(pages: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """One row per (issue key, extract) with the key's newest row there and
    the key's previous status (NULL at its first observation)."""
    candidates = current_state_candidates(pages, rules)
    newest = F.max(F.struct("fetched_at", "page_id", "pos", "status", "issue_type", "created_date"))
    obs = (candidates.groupBy("issue_key", "extract_id", "extract_date").agg(newest.alias("_n"))
           .select("issue_key", "extract_id", "extract_date", F.col("_n.status").alias("status"),
                   F.col("_n.issue_type").alias("issue_type"), F.col("_n.created_date").alias("created_date")))
    by_key = Window.partitionBy("issue_key").orderBy("extract_date", "extract_id")
    return obs.withColumn("previous_status", F.lag("status").over(by_key))


def _transitions(rules: ReportRules) -> tuple[F.Column, F.Column]:
    closed = F.col("status") == rules.resolved_status
    was_closed = F.col("previous_status") == rules.resolved_status
    resolved = F.col("previous_status").isNotNull() & ~was_closed & closed
    reopened = was_closed & ~closed
    return resolved, reopened


def backlog_flow_by_extract(pages: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per extract: distinct issues, issues seen for the first time, issues
    resolved (moved into the resolved status since their previous
    observation), reopened (moved out of it), and the bug backlog. An extract
    without keyed issues has zeros."""
    obs = issue_observations(pages, rules)
    resolved, reopened = _transitions(rules)
    bug_open = (F.col("issue_type") == rules.bug_type) & (F.col("status") != rules.resolved_status)
    counts = obs.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count_if(F.col("previous_status").isNull()).alias("new_issues"),
        F.count_if(resolved).alias("resolved"),
        F.count_if(reopened).alias("reopened"),
        F.count_if(bug_open).alias("backlog"))
    return (extract_dates(pages).join(counts, "extract_id", "left")
            .select("extract_id", "extract_date",
                    *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts.columns[1:]]))


def issue_resolution_dates(pages: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per issue key: first and last extract date seen, current status, and
    the extract date it was last resolved (NULL unless it is resolved now and
    was seen unresolved before), with the days from creation to that date.

    One aggregation per key over its observations: a max over a struct led
    by the extract order picks the latest observation.
    """
    obs = issue_observations(pages, rules)
    resolved, _ = _transitions(rules)
    latest = F.max(F.struct("extract_date", "extract_id", "status", "created_date"))
    per_key = obs.groupBy("issue_key").agg(
        F.min("extract_date").alias("first_seen_date"), latest.alias("_last"),
        F.max(F.when(resolved, F.col("extract_date"))).alias("_resolved"))
    is_resolved = F.col("_last.status") == rules.resolved_status
    resolved_date = F.when(is_resolved, F.col("_resolved"))
    return per_key.select(
        "issue_key", F.col("_last.created_date").alias("created_date"), "first_seen_date",
        F.col("_last.extract_date").alias("last_seen_date"), F.col("_last.status").alias("status"),
        resolved_date.alias("resolved_date"),
        F.datediff(resolved_date, F.col("_last.created_date")).alias("days_to_resolve"))
