"""Filters and the issue lists they feed.

Selections are exact and case-sensitive; an empty selection filters nothing.
Multi-value labels match by whole token, so ``MENA`` never matches ``NA``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.functions.labels import has_any_token
from defectlens.functions.text import browse_link, cut
from defectlens.operators.enrich import business_age, days_until
from defectlens.settings import DEFAULT_AS_OF, DEFAULT_RULES, ReportRules


def _clean(values: Sequence[str] | None) -> list[str]:
    return [v for v in (values or []) if v is not None]


def filter_regions(df: DataFrame, regions: Sequence[str] | None,
                   rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Issues with any selected region as a whole token; ``Global`` is no wildcard."""
    selected = _clean(regions)
    if not selected:
        return df
    return df.filter(has_any_token(F.col("regions_impacted"), selected, rules.label_separator))


def filter_orgs(df: DataFrame, orgs: Sequence[str] | None) -> DataFrame:
    """Issues whose ``org_display`` is a selected organisation."""
    selected = _clean(orgs)
    return df.filter(F.col("org_display").isin(*selected)) if selected else df


def filter_statuses(df: DataFrame, statuses: Sequence[str] | None, exclude: bool = False) -> DataFrame:
    """Include, or with ``exclude`` leave out, the selected statuses."""
    selected = _clean(statuses)
    if not selected:
        return df
    hit = F.col("status").isin(*selected)
    return df.filter(~hit if exclude else hit)


def scope_issues(df: DataFrame, project: str | None) -> DataFrame:
    """Issues of one project: keys starting with ``project + '-'``, case-sensitive."""
    if not project:
        raise ValueError("a project is required to scope the issue source")
    return df.filter(F.col("issue_key").startswith(project + "-"))


def active_issues(df: DataFrame) -> DataFrame:
    """Issues of every type whose status is not an inactive one."""
    return df.filter(F.col("is_active"))


def open_bugs(df: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Active issues whose type is exactly the bug type."""
    return df.filter(F.col("is_active") & (F.col("issue_type") == rules.bug_type))


def filter_workstreams(df: DataFrame, workstreams: Sequence[str] | None,
                       rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Active issues carrying any selected workstream token (all when none)."""
    active = active_issues(df)
    selected = _clean(workstreams)
    if not selected:
        return active
    return active.filter(has_any_token(F.col("workstream"), selected, rules.label_separator))


def _listing(df: DataFrame, rules: ReportRules) -> DataFrame:
    return df.select("issue_key", cut(F.col("summary"), rules.list_summary_width).alias("summary"),
                     "workstream", "status", "planned_completion_date")


def undated_issues(df: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Active issues with no usable due date, listed with a short summary."""
    return _listing(df.filter(F.col("is_active") & F.col("planned_completion_date").isNull()), rules)


def overdue_issues(df: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Issues flagged overdue, listed with a short summary."""
    return _listing(df.filter(F.col("is_overdue")), rules)


def change_requests(df: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Issues of any status whose defect type contains the change-request marker."""
    return _listing(df.filter(F.col("defect_type").contains(rules.change_request_marker)), rules)


def status_queue(df: DataFrame, status: str = "Retest", rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Issues of any type waiting in one status, listed with a short summary."""
    return _listing(df.filter(F.col("status") == status), rules)


def severity_backlog(df: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                     severities: Sequence[str] = ("Critical", "High"),
                     rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Open bugs of the given severities with link, full summary, status and age."""
    bugs = open_bugs(df, rules).filter(F.col("severity").isin(*severities))
    return bugs.select(
        "issue_key", browse_link(F.col("issue_key"), rules.link_base).alias("link"),
        "summary", "severity", "status",
        business_age(F.col("created_date"), as_of).alias("bdays_open"))


def due_bucket_expr(days: F.Column, rules: ReportRules = DEFAULT_RULES) -> F.Column:
    """The label of the due bucket holding ``days``, NULL outside every bucket."""
    expr = None
    for label, lo, hi in rules.due_buckets:
        cond = days.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def due_bucket_details(df: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                       rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Active dated issues by due bucket; dates past the last bucket are left out."""
    d = days_until(F.col("planned_completion_date"), as_of)
    active = df.filter(F.col("is_active") & F.col("planned_completion_date").isNotNull())
    bucketed = active.withColumn("bucket", due_bucket_expr(d, rules)).filter(F.col("bucket").isNotNull())
    return bucketed.select("bucket", "issue_key",
                           cut(F.col("summary"), rules.list_summary_width).alias("summary"),
                           "workstream", "status", "planned_completion_date")
