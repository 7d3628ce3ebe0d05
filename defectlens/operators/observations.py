"""What the daily extracts say about each issue over time.

An *observation* is an issue's state on one extract date: the row that the
current-state merge would choose from that date's extracts. Copies of a page and
repeated rows change nothing, because the newest row is a maximum. An issue has
at most one observation a day, so windows over one issue's observations stay
small however many issues there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.functions.dates import as_date_col
from defectlens.operators.enrich import normalize_org
from defectlens.settings import DEFAULT_AS_OF, DEFAULT_RULES, ReportRules

#: Columns whose change begins a new version of an issue.
VERSIONED_COLUMNS = ("status", "assignee", "severity", "responsible_org", "workstream", "planned_completion_date")

#: What an observation keeps of an issue, and what orders the rows of one day.
OBSERVED_COLUMNS = VERSIONED_COLUMNS + ("issue_type", "created_date", "regions_impacted", "is_active")
ORDER_COLUMNS = ("extract_id", "fetched_at", "page_id", "pos")


def daily_observations(rows: DataFrame) -> DataFrame:
    """One row per issue and extract date, the newest of that date.

    ``rows`` are merge candidates (``ingest.current_state_candidates``) or
    observations themselves, so stored and new ones can be merged in any order.
    """
    newest = F.max(F.struct(*ORDER_COLUMNS, *OBSERVED_COLUMNS)).alias("_newest")
    return (rows.groupBy("issue_key", "extract_date").agg(newest)
            .select("issue_key", "extract_date", "_newest.*"))


def _by_date() -> Window:
    return Window.partitionBy("issue_key").orderBy("extract_date")


def issue_versions(observations: DataFrame) -> DataFrame:
    """One row per stretch of equal observations in the versioned columns.

    Dates on which an issue is missing do not end a version; a value that
    returns later begins a new one. A version holds from its first observation
    until the next version begins.
    """
    values = F.struct(*VERSIONED_COLUMNS)
    begins = (observations.withColumn("_before", F.lag(values).over(_by_date()))
              .filter(~values.eqNullSafe(F.col("_before"))))
    following = F.lead("extract_date").over(_by_date())
    return begins.select(
        "issue_key", F.row_number().over(_by_date()).alias("version"), *VERSIONED_COLUMNS,
        F.col("extract_date").alias("valid_from"), following.alias("valid_to"), following.isNull().alias("is_current"))


def latest_runs(observations: DataFrame) -> DataFrame:
    """Every issue's latest observation, with the unbroken run of its status.

    Adds ``first_seen``, ``run_start`` (first observation of the run that ends
    with the latest one), ``other_status`` (whether an earlier observation had
    another status) and ``first_due`` (the first planned date that isn't null).
    """
    before = F.lag("status").over(_by_date())
    first = F.row_number().over(_by_date()) == 1
    marked = observations.withColumn("_starts", first | ~F.col("status").eqNullSafe(before))
    day, due = F.col("extract_date"), F.col("planned_completion_date")
    runs = marked.groupBy("issue_key").agg(
        F.max(F.struct("extract_date", *OBSERVED_COLUMNS)).alias("_latest"),
        F.min(day).alias("first_seen"), F.max(F.when(F.col("_starts"), day)).alias("run_start"),
        F.min(F.when(due.isNotNull(), F.struct(day, due))).alias("_first_due"))
    return runs.select("issue_key", "_latest.*", "first_seen", "run_start", (F.col("run_start") > F.col("first_seen")).alias("other_status"),
                       F.col("_first_due.planned_completion_date").alias("first_due"))


def until(observations: DataFrame, as_of: dt.date | str | Column) -> DataFrame:
    """The observations dated on or before ``as_of``."""
    return observations.filter(F.col("extract_date") <= as_date_col(as_of))


def status_waiting_times(observations: DataFrame, org_rules: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                         rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """How long active issues have waited in their present status, per organisation and status.

    ``start_unseen`` counts issues that already had the status when first seen
    and may have waited longer. The median is exact; a group is summed up as
    its counts per number of days, never as a list of issues.
    """
    active = normalize_org(latest_runs(until(observations, as_of)).filter("is_active"), org_rules, rules)
    days = F.datediff(as_date_col(as_of), F.col("run_start"))
    return active.withColumn("_days", days).groupBy("org_display", "status").agg(
        F.count(F.lit(1)).alias("issues"), F.percentile("_days", F.lit(0.5)).alias("median_days"),
        F.max("_days").alias("max_days"), F.count_if(~F.col("other_status")).alias("start_unseen"))


def due_date_reliability(observations: DataFrame, org_rules: DataFrame, first_extract: dt.date | str | Column,
                         rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """How reliably each organisation closes issues by their planned date.

    Issues count whose closing was seen: now resolved, and either once seen in
    another status or created after ``first_extract``, the first day of all
    extracts. A reopened issue counts by its last closing.
    """
    resolved = latest_runs(observations).filter(
        (F.col("status") == rules.resolved_status)
        & (F.col("other_status") | F.coalesce(F.col("created_date") > as_date_col(first_extract), F.lit(False))))
    closed, due = F.col("run_start"), F.col("planned_completion_date")
    return normalize_org(resolved, org_rules, rules).groupBy("org_display").agg(
        F.count(F.lit(1)).alias("closed"), F.count_if(closed <= due).alias("on_time"), F.count_if(closed > due).alias("late"),
        F.count_if(due.isNull()).alias("undated"), F.count_if(due > F.col("first_due")).alias("postponed"),
        F.avg(F.when(closed > due, F.datediff(closed, due))).alias("mean_days_late"))
