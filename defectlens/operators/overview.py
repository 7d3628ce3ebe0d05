"""The overview reports: headline KPIs, severity, health and aging.

Each report is one aggregation pass over the issue table with conditional
counts (``count_if``), partial per task before the shuffle; zero rows are then
filled in on the small result from the list of required rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.functions.dates import as_date_col
from defectlens.functions.text import browse_link, cut
from defectlens.operators.enrich import business_age, with_severity_bucket, with_severity_limit
from defectlens.operators.filters import open_bugs
from defectlens.operators.ordering import with_position
from defectlens.session import broadcast_if_small
from defectlens.settings import DEFAULT_AS_OF, DEFAULT_RULES, ReportRules

KPI_COLUMNS = ("new_today", "new_yesterday", "resolved_overall", "resolved_today",
               "resolved_yesterday", "backlog_overall", "backlog_today", "backlog_yesterday")


def kpi_conditions(as_of: dt.date | str | Column, rules: ReportRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """The eight headline counts as row conditions over bug rows.

    New: created on the day. Resolved: exactly the resolved status (so
    "resolved today" means created today and now resolved; no resolution date
    exists). Backlog: any other status, inactive ones included.
    """
    today = as_date_col(as_of)
    bug = F.col("issue_type") == rules.bug_type
    created = F.col("created_date")
    on_today = created == today
    on_yesterday = created == F.date_sub(today, 1)
    resolved = F.col("status") == rules.resolved_status
    backlog = F.col("status") != rules.resolved_status
    return [
        ("new_today", bug & on_today),
        ("new_yesterday", bug & on_yesterday),
        ("resolved_overall", bug & resolved),
        ("resolved_today", bug & on_today & resolved),
        ("resolved_yesterday", bug & on_yesterday & resolved),
        ("backlog_overall", bug & backlog),
        ("backlog_today", bug & on_today & backlog),
        ("backlog_yesterday", bug & on_yesterday & backlog),
    ]


def count_ifs(conditions: list[tuple[str, Column]]) -> list[Column]:
    """``count_if`` aggregates for named conditions (NULL counts as false)."""
    return [F.count_if(cond).alias(name) for name, cond in conditions]


def daily_kpis(df: DataFrame, as_of: dt.date | str | Column = DEFAULT_AS_OF,
               rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Exactly one row of the eight headline counts; zeros on empty input."""
    return df.agg(*count_ifs(kpi_conditions(as_of, rules)))


def backlog_condition(rules: ReportRules = DEFAULT_RULES) -> Column:
    """Bug rows not in the resolved status: the recorded backlog."""
    return (F.col("issue_type") == rules.bug_type) & (F.col("status") != rules.resolved_status)


def severity_rows(severity_limits: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """The five severity buckets and display orders, the missing label last."""
    known = severity_limits.select(F.col("severity"), F.col("display_order").cast("int"))
    missing = severity_limits.agg(F.lit(rules.missing_label).alias("severity"),
                                  (F.max("display_order") + 1).cast("int").alias("display_order"))
    return known.unionByName(missing)


def severity_breakdown(df: DataFrame, severity_limits: DataFrame,
                       as_of: dt.date | str = DEFAULT_AS_OF,
                       rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """New today, resolved today and backlog per severity bucket; always five rows."""
    kpis = dict(kpi_conditions(as_of, rules))
    counts = (with_severity_bucket(df, severity_limits, rules)
              .groupBy(F.col("severity_bucket").alias("severity"))
              .agg(F.count_if(kpis["new_today"]).alias("new_today"),
                   F.count_if(kpis["resolved_today"]).alias("resolved_today"),
                   F.count_if(kpis["backlog_overall"]).alias("backlog")))
    rows = severity_rows(severity_limits, rules)
    return (rows.join(counts, "severity", "left")
                .select("severity", "display_order",
                        *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                          for c in ("new_today", "resolved_today", "backlog")]))


def health_conditions(rules: ReportRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """The six overlapping health metrics as row conditions, in display order."""
    conds = {
        "undated": F.col("is_active") & F.col("planned_completion_date").isNull(),
        "overdue": F.col("is_overdue"),
        "change_requests": F.col("defect_type").contains(rules.change_request_marker),
    }
    for metric, status in rules.queue_statuses:
        conds[metric] = F.col("status") == status
    return [(metric, conds[metric]) for metric, _ in rules.health_warnings]


def unpivot_health(counts: DataFrame, keys: list[str], rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """One row per health metric from a row of metric counts."""
    rows = [F.struct(F.lit(metric).alias("metric"), F.lit(i).alias("display_order"),
                     F.col(metric).cast("long").alias("issues"),
                     ((F.col(metric) > 0) & F.lit(warns)).alias("warn"))
            for i, (metric, warns) in enumerate(rules.health_warnings, start=1)]
    return counts.select(*keys, F.inline(F.array(*rows)))


def health_summary(df: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Six overlapping counts over every issue type, with warnings."""
    counts = df.agg(*count_ifs(health_conditions(rules)))
    return unpivot_health(counts, [], rules)


def aging_breaches(df: DataFrame, severity_limits: DataFrame,
                   as_of: dt.date | str = DEFAULT_AS_OF,
                   rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Open bugs whose business age is strictly above their severity's limit.

    The limits table is fixed configuration and is broadcast after a bounded
    size check.
    """
    limits = broadcast_if_small(severity_limits.select("severity", "limit_bdays"))
    bugs = open_bugs(df, rules).withColumn("bdays_open", business_age(F.col("created_date"), as_of))
    return (bugs.join(limits, "severity")
                .filter(F.col("bdays_open") > F.col("limit_bdays"))
                .select("issue_key", "summary", "severity", "status", "bdays_open",
                        F.col("limit_bdays").cast("int")))


def aging_summary(df: DataFrame, severity_limits: DataFrame,
                  as_of: dt.date | str = DEFAULT_AS_OF,
                  rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Breaches per known severity with its limit; one row per severity."""
    counts = (aging_breaches(df, severity_limits, as_of, rules)
              .groupBy("severity").agg(F.count(F.lit(1)).alias("breaches")))
    breaches = F.coalesce(F.col("breaches"), F.lit(0))
    return (severity_limits.join(counts, "severity", "left")
            .select("severity", F.col("display_order").cast("int"),
                    F.col("limit_bdays").cast("int"), breaches.alias("breaches"),
                    (breaches > 0).alias("warn")))


def critical_defects(df: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                     rules: ReportRules = DEFAULT_RULES, severity: str = "Critical") -> DataFrame:
    """Every Critical open bug, oldest first by business age, numbered."""
    bugs = (open_bugs(df, rules).filter(F.col("severity") == severity)
            .select("issue_key", "summary", "status",
                    business_age(F.col("created_date"), as_of).alias("bdays_open")))
    order = [F.col("bdays_open").desc(), F.col("issue_key").asc(), F.col("status").asc(),
             F.col("summary").asc_nulls_first()]
    ranked = with_position(bugs, order)
    return ranked.select(
        F.col("position").cast("int"), "issue_key",
        browse_link(F.col("issue_key"), rules.link_base).alias("link"),
        cut(F.col("summary"), rules.export_summary_width).alias("summary"),
        "status", "bdays_open")


def newest_issues(df: DataFrame) -> DataFrame:
    """All issues newest first (NULL dates last), numbered; ties by key and status."""
    order = [F.col("created_date").desc_nulls_last(), F.col("issue_key").asc(),
             F.col("status").asc(), F.col("summary").asc_nulls_first()]
    ranked = with_position(df.select("issue_key", "created_date", "status", "summary"), order)
    return ranked.select(F.col("position").cast("long"), "issue_key", "created_date", "status", "summary")


def overview_metrics(df: DataFrame, severity_limits: DataFrame,
                     as_of: dt.date | str = DEFAULT_AS_OF,
                     rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """The overview as one long table (section, item, measure, value).

    Headline counts, severity breakdown, health and aging: 33 rows for the
    default rules. All values are conditional counts from one aggregation of the
    issues by severity; the few rows it leaves are unpivoted and summed up, beside
    a zero for every row that the report lists.
    """
    kpis = dict(kpi_conditions(as_of, rules))
    breach = (F.col("is_active") & (F.col("issue_type") == rules.bug_type)
              & (business_age(F.col("created_date"), as_of) > F.col("limit_bdays")))
    severity = F.col("severity")
    cells: list[tuple[str, Column, str, Column]] = [("kpi", F.lit("all"), name, cond) for name, cond in kpis.items()]
    cells += [("severity", severity, measure, kpis[kpi]) for measure, kpi in (
        ("new_today", "new_today"), ("resolved_today", "resolved_today"), ("backlog", "backlog_overall"))]
    cells += [("health", F.lit(metric), "issues", cond) for metric, cond in health_conditions(rules)]
    cells += [("aging", severity, "breaches", breach)]

    issues = with_severity_limit(with_severity_bucket(df, severity_limits, rules), severity_limits)
    counts = issues.groupBy(F.col("severity_bucket").alias("severity")).agg(
        *[F.count_if(cond).alias(f"c{i}") for i, (_, _, _, cond) in enumerate(cells)])
    zeros = severity_rows(severity_limits, rules).select("severity", *[F.lit(0).cast("long").alias(f"c{i}") for i in range(len(cells))])
    rows = [F.struct(F.lit(section).alias("section"), item.alias("item"), F.lit(measure).alias("measure"), F.col(f"c{i}").alias("value"))
            for i, (section, item, measure, _) in enumerate(cells)]
    return (counts.union(zeros).select(F.inline(F.array(*rows)))
            .filter((F.col("section") != "aging") | (F.col("item") != rules.missing_label))
            .groupBy("section", "item", "measure").agg(F.sum("value").alias("value")))
