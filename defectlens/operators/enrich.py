"""Derived columns of the issue table: organisation, group, severity, ages, links.

The rule tables (severity limits, process groups, organisation prefixes) are
fixed configuration of a deployment with a handful of rows each, and are joined;
organisations meet their prefix rule through the prefixes of each distinct name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.functions.dates import as_date_col, business_days_between
from defectlens.functions.text import browse_link, cut, link_text
from defectlens.session import broadcast_if_small
from defectlens.settings import DEFAULT_AS_OF, DEFAULT_RULES, ReportRules


def org_names(orgs: DataFrame, org_rules: DataFrame) -> DataFrame:
    """The display name of every organisation in ``orgs`` (column ``org``) that a rule covers.

    Each distinct name is joined to the rules on all of its prefixes in lower
    case; the longest one that is a rule counts. Rules equal but for case count
    as one, the first by prefix.
    """
    prefixes = (org_rules.filter("prefix IS NOT NULL").groupBy(F.lower("prefix").alias("_prefix"))
                .agg(F.min_by("display_name", "prefix").alias("_display")))
    length = F.explode(F.sequence(F.lit(0), F.length(F.lower("org"))))
    return (orgs.distinct().select("org", length.alias("_length"))
            .withColumn("_prefix", F.substring(F.lower("org"), F.lit(1), F.col("_length")))
            .join(prefixes, "_prefix").groupBy("org")
            .agg(F.max_by("_display", "_length").alias("_display")))


def normalize_org(df: DataFrame, org_rules: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Add ``org_display``: organisation names folded by prefix into one name.

    A name that no rule's prefix starts, in any case, stays as it is, without
    trimming; NULL is the missing label first.
    """
    org = F.coalesce(F.col("responsible_org"), F.lit(rules.missing_label))
    names = broadcast_if_small(org_names(df.select(org.alias("org")), org_rules)
                               .select(F.col("org").alias("_org"), "_display"))
    return (df.join(names, org == F.col("_org"), "left")
            .withColumn("org_display", F.coalesce(F.col("_display"), org)).drop("_org", "_display"))


def uncovered_orgs(df: DataFrame, org_rules: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Organisation names that no display rule covers, with their issue rows.

    Names are compared as in ``normalize_org`` and listed exactly as written;
    the empty name and the missing label name no organisation.
    """
    counts = (df.filter(~F.coalesce(F.col("responsible_org"), F.lit("")).isin("", rules.missing_label))
              .groupBy("responsible_org").agg(F.count(F.lit(1)).alias("issues")))
    covered = org_names(counts.select(F.col("responsible_org").alias("org")), org_rules).select(F.col("org").alias("responsible_org"))
    return counts.join(covered, "responsible_org", "left_anti")


def with_process_group(df: DataFrame, process_groups: DataFrame,
                       rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Add ``ws_group`` and ``group_order`` from the business process.

    Exact match on ``business_process_l1``; a miss is the missing label with an
    order one past the largest. The group table is fixed configuration: it is
    broadcast (after a bounded size check), so the issue table is not
    shuffled for this lookup.
    """
    unassigned_order = process_groups.select(F.max("group_order") + 1).scalar()
    groups = broadcast_if_small(process_groups.select(
        F.col("business_process_l1").alias("_bp"), F.col("ws_group").alias("_ws_group"),
        F.col("group_order").alias("_group_order")))
    joined = df.join(groups, F.col("business_process_l1") == F.col("_bp"), "left")
    return joined.withColumns({
        "ws_group": F.coalesce(F.col("_ws_group"), F.lit(rules.missing_label)),
        "group_order": F.coalesce(F.col("_group_order"), unassigned_order).cast("int"),
    }).drop("_bp", "_ws_group", "_group_order")


def with_severity_bucket(df: DataFrame, severity_limits: DataFrame,
                         rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Add ``severity_bucket`` and ``display_order``.

    A severity of the limits table, matched exactly, is its own bucket; any
    other value (``critical``, ``High ``, ``''``, NULL) is the missing label,
    ordered one past the largest display order.
    """
    unassigned_order = severity_limits.select(F.max("display_order") + 1).scalar()
    limits = broadcast_if_small(severity_limits.select(
        F.col("severity").alias("_sev"), F.col("display_order").alias("_order")))
    joined = df.join(limits, F.col("severity") == F.col("_sev"), "left")
    return joined.withColumns({
        "severity_bucket": F.coalesce(F.col("_sev"), F.lit(rules.missing_label)),
        "display_order": F.coalesce(F.col("_order"), unassigned_order).cast("int"),
    }).drop("_sev", "_order")


def with_severity_limit(df: DataFrame, severity_limits: DataFrame) -> DataFrame:
    """Add ``limit_bdays``, the age limit of the row's exact severity; null for unknown ones."""
    limits = broadcast_if_small(severity_limits.select(F.col("severity").alias("_limited"), "limit_bdays"))
    return df.join(limits, F.col("severity") == F.col("_limited"), "left").drop("_limited")


def calendar_age(created: Column, as_of: dt.date | str | Column) -> Column:
    """Calendar days from creation to ``as_of``; 0 when undated."""
    return F.coalesce(F.datediff(as_date_col(as_of), created), F.lit(0)).cast("int")


def business_age(created: Column, as_of: dt.date | str | Column) -> Column:
    """Business days open as of ``as_of`` (Monday to Friday); 0 when undated."""
    return F.coalesce(business_days_between(created, as_date_col(as_of)), F.lit(0)).cast("int")


def with_calendar_age(df: DataFrame, as_of: dt.date | str | Column = DEFAULT_AS_OF) -> DataFrame:
    """Add ``days_open``: calendar days since creation, negative when in the future."""
    return df.withColumn("days_open", calendar_age(F.col("created_date"), as_of))


def with_business_age(df: DataFrame, as_of: dt.date | str | Column = DEFAULT_AS_OF) -> DataFrame:
    """Add ``bdays_open``: weekdays in [created, as_of), signed, 0 when undated."""
    return df.withColumn("bdays_open", business_age(F.col("created_date"), as_of))


def days_until(due: Column, as_of: dt.date | str | Column) -> Column:
    """Calendar days from ``as_of`` until ``due``."""
    return F.datediff(due, as_date_col(as_of)).cast("int")


def days_until_due(df: DataFrame, as_of: dt.date | str | Column = DEFAULT_AS_OF) -> DataFrame:
    """Active dated issues not yet past due, with ``days_until`` (0 when due today)."""
    return (df.filter(F.col("is_active") & F.col("planned_completion_date").isNotNull())
              .withColumn("days_until", days_until(F.col("planned_completion_date"), as_of))
              .filter(F.col("days_until") >= 0))


def issue_details(df: DataFrame, width: int = 60) -> DataFrame:
    """Drill-down projection: key, summary cut to ``width`` code points,
    workstream, status and due date."""
    return df.select("issue_key", cut(F.col("summary"), width).alias("summary"),
                     "workstream", "status", "planned_completion_date")


def with_issue_links(df: DataFrame, base_url: str = DEFAULT_RULES.link_base) -> DataFrame:
    """Add ``link`` (``{base}/browse/{key}``) and ``link_text`` (the key shown)."""
    link = browse_link(F.col("issue_key"), base_url)
    return df.withColumns({"link": link, "link_text": link_text(link)})
