"""Reports for every saved report scope, or every project, in one pass.

Built on ``scopes.per_scope_counts``: issue rows are first aggregated into
profiles, and profiles meet scopes through equi-joins, so the work grows with
the distinct profiles and the matching (scope, profile) pairs, never with
scopes x issues. Zero rows are filled from the scope list and the fixed rule
rows (severities, buckets, categories), which are small literal lists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.functions.labels import tokens
from defectlens.functions.text import project_of
from defectlens.operators.enrich import business_age, days_until, with_process_group, with_severity_bucket, with_severity_limit
from defectlens.operators.filters import due_bucket_expr
from defectlens.operators.matrices import category_flags
from defectlens.operators.overview import (KPI_COLUMNS, backlog_condition, count_ifs,
                                           health_conditions, kpi_conditions, severity_rows, unpivot_health)
from defectlens.operators.schedule import business_calendar
from defectlens.operators.scopes import per_scope_counts
from defectlens.settings import DEFAULT_AS_OF, DEFAULT_RULES, ReportRules


def _fill(keys: DataFrame, counts: DataFrame, on: list[str], cols: list[str]) -> DataFrame:
    joined = keys.join(counts, on, "left")
    return joined.select(*[c for c in keys.columns],
                         *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def _with_rows(keys: DataFrame, rows: list[tuple], schema: list[tuple[str, str]]) -> DataFrame:
    """Each key row repeated for each fixed rule row (a literal list)."""
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, schema)]) for row in rows]
    return keys.select("*", F.inline(F.array(*structs)))


def _with_table(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Each key row repeated for each row of a rule table, as the report lists them."""
    listed = rules.select(F.collect_list(F.struct("*"))).scalar()
    return keys.withColumn("_listed", listed).select(*keys.columns, F.inline("_listed"))


def _scope_ids(scopes: DataFrame) -> DataFrame:
    return scopes.select("scope_id").distinct()


def scope_daily_kpis(issues: DataFrame, scopes: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                     rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """The eight headline counts for every scope; zeros when a scope has none."""
    counts = per_scope_counts(issues, scopes, [], kpi_conditions(as_of, rules), rules=rules)
    return _fill(_scope_ids(scopes), counts, ["scope_id"], list(KPI_COLUMNS))


def scope_backlogs(issues: DataFrame, scopes: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per scope: bug rows not in the resolved status (0 when none)."""
    counts = per_scope_counts(issues, scopes, [], [("backlog", backlog_condition(rules))], rules=rules)
    return _fill(_scope_ids(scopes), counts, ["scope_id"], ["backlog"])


def scope_severity_breakdown(issues: DataFrame, scopes: DataFrame, severity_limits: DataFrame,
                             as_of: dt.date | str = DEFAULT_AS_OF,
                             rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """A row per severity bucket for every scope: new today, resolved today, backlog."""
    kpis = dict(kpi_conditions(as_of, rules))
    conds = [("new_today", kpis["new_today"]), ("resolved_today", kpis["resolved_today"]),
             ("backlog", kpis["backlog_overall"])]
    counts = per_scope_counts(with_severity_bucket(issues, severity_limits, rules), scopes,
                              ["severity_bucket"], conds, rules=rules)
    keys = _with_table(_scope_ids(scopes), severity_rows(severity_limits, rules))
    counts = counts.withColumnRenamed("severity_bucket", "severity")
    return _fill(keys, counts, ["scope_id", "severity"], [n for n, _ in conds])


def scope_health_summary(issues: DataFrame, scopes: DataFrame,
                         rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Six health rows for every scope, with warnings."""
    conds = health_conditions(rules)
    counts = per_scope_counts(issues, scopes, [], conds, rules=rules)
    filled = _fill(_scope_ids(scopes), counts, ["scope_id"], [n for n, _ in conds])
    return unpivot_health(filled, ["scope_id"], rules).select("scope_id", "metric", "issues", "warn")


def scope_aging_summary(issues: DataFrame, scopes: DataFrame, severity_limits: DataFrame,
                        as_of: dt.date | str = DEFAULT_AS_OF,
                        rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Aging breaches per known severity for every scope."""
    breach = ((F.col("issue_type") == rules.bug_type) & F.col("is_active")
              & (business_age(F.col("created_date"), as_of) > F.col("limit_bdays")))
    counts = per_scope_counts(with_severity_limit(issues, severity_limits).filter("limit_bdays IS NOT NULL"),
                              scopes, ["severity"], [("breaches", breach)], rules=rules)
    keys = _with_table(_scope_ids(scopes), severity_limits.select("severity"))
    filled = _fill(keys, counts, ["scope_id", "severity"], ["breaches"])
    return filled.withColumn("warn", F.col("breaches") > 0)


def scope_category_matrix(issues: DataFrame, scopes: DataFrame, process_groups: DataFrame,
                          rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Open bugs by process group and category for every scope, with a Total
    row per scope (zeros when the scope has no open bug)."""
    total_order = process_groups.select(F.max("group_order") + 2).scalar()
    bugs = with_process_group(
        issues.filter(F.col("is_active") & (F.col("issue_type") == rules.bug_type)), process_groups, rules)
    cats = [(name.lower(), cond) for name, cond in category_flags()]
    names = [n for n, _ in cats]
    counts = per_scope_counts(bugs, scopes, ["ws_group", "group_order"], cats, rules=rules)
    groups = counts.select("scope_id", "ws_group", F.col("group_order").cast("int"), *names)
    totals = counts.groupBy("scope_id").agg(*[F.sum(n).alias(n) for n in names])
    total_rows = _fill(_scope_ids(scopes), totals, ["scope_id"], names).select(
        "scope_id", F.lit(rules.total_label).alias("ws_group"),
        total_order.cast("int").alias("group_order"), *names)
    total = sum((F.col(n) for n in names), F.lit(0))
    return groups.unionByName(total_rows).select(
        "scope_id", "ws_group", "group_order", *[F.col(n).cast("long").alias(n) for n in names],
        total.cast("long").alias("total"))


def scope_due_histogram(issues: DataFrame, scopes: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                        rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Six due buckets for every scope, its workstream selection applied too."""
    bucket = due_bucket_expr(days_until(F.col("planned_completion_date"), as_of), rules)
    active = (issues.filter(F.col("is_active")).withColumn("bucket", bucket)
              .filter(F.col("bucket").isNotNull()))
    counts = per_scope_counts(active, scopes, ["bucket"], [], with_workstreams=True, rules=rules)
    rows = [(label, i) for i, (label, _, _) in enumerate(rules.due_buckets, start=1)]
    keys = _with_rows(_scope_ids(scopes), rows, [("bucket", "string"), ("display_order", "int")])
    return _fill(keys, counts.withColumnRenamed("_rows", "issues"), ["scope_id", "bucket"], ["issues"])


def _upcoming(issues: DataFrame, as_of: dt.date | str, n: int) -> DataFrame:
    """Active issues due on one of the next ``n`` business days (a broadcast
    semi-join with the generated calendar of exactly ``n`` rows)."""
    days = F.broadcast(business_calendar(issues.sparkSession, as_of, n).select("bday"))
    return (issues.filter(F.col("is_active"))
            .join(days, F.col("planned_completion_date") == F.col("bday"), "left_semi"))


def scope_due_by_business_day(issues: DataFrame, scopes: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                              rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """For every scope, active issues due on each of the next business days
    (its workstream selection applied), zeros included."""
    n = rules.count_days_ahead
    counts = per_scope_counts(_upcoming(issues, as_of, n), scopes, ["planned_completion_date"], [],
                              with_workstreams=True, rules=rules)
    calendar = business_calendar(issues.sparkSession, as_of, n).collect()
    rows = [(r.position, r.bday, r.day_label, r.date_label) for r in calendar]
    keys = _with_rows(_scope_ids(scopes), rows, [("position", "int"), ("bday", "date"),
                                                 ("day_label", "string"), ("date_label", "string")])
    counts = counts.select("scope_id", F.col("planned_completion_date").alias("bday"), F.col("_rows").alias("issues"))
    return _fill(keys, counts, ["scope_id", "bday"], ["issues"]).select(
        "scope_id", "position", "bday", "day_label", "date_label", "issues")


def scope_top_workstreams_by_date(issues: DataFrame, scopes: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                                  rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """For every scope and upcoming business day, the whole workstream strings
    with most active issues due (its workstream selection applied), ranked,
    with the day's total. Days without issues are absent."""
    counts = per_scope_counts(_upcoming(issues, as_of, rules.schedule_days_ahead), scopes,
                              ["planned_completion_date", "workstream"], [], with_workstreams=True, rules=rules)
    per_day = Window.partitionBy("scope_id", "due_date")
    ranked = (counts.select("scope_id", F.col("planned_completion_date").alias("due_date"), "workstream",
                            F.col("_rows").alias("issues"))
              .withColumns({
                  "rank": F.row_number().over(per_day.orderBy(F.col("issues").desc(), F.col("workstream").asc())),
                  "day_total": F.sum("issues").over(per_day)}))
    return (ranked.filter(F.col("rank") <= rules.top_workstreams)
            .select("scope_id", "due_date", F.col("rank").cast("int"), "workstream", "issues",
                    F.col("day_total").cast("long")))


def scope_workstream_options(issues: DataFrame, scopes: DataFrame,
                             rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """For every scope, the distinct workstream tokens among its active
    issues, without '' and the missing label."""
    token = F.explode(F.array_distinct(tokens(F.col("workstream"), rules.label_separator)))
    active = (issues.filter(F.col("is_active")).withColumn("_token", token)
              .filter(~F.col("_token").isin("", rules.missing_label)))
    counts = per_scope_counts(active, scopes, ["_token"], [], rules=rules)
    return counts.select("scope_id", F.col("_token").alias("workstream"))


def project_health_summary(issues: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """The six health counts for every project having an issue row."""
    counts = _project(issues).groupBy("project").agg(*count_ifs(health_conditions(rules)))
    return unpivot_health(counts, ["project"], rules).select("project", "metric", "issues", "warn")


def _project(df: DataFrame) -> DataFrame:
    return df.withColumn("project", project_of(F.col("issue_key")))


def project_daily_kpis(issues: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                       rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """The eight headline counts per project having at least one issue row.

    A hot project is no problem: the counts are partial aggregates per task.
    """
    return _project(issues).groupBy("project").agg(*count_ifs(kpi_conditions(as_of, rules)))


def project_aging_summary(issues: DataFrame, severity_limits: DataFrame,
                          as_of: dt.date | str = DEFAULT_AS_OF,
                          rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per project and known severity: aging breaches and open bugs."""
    with_project = _project(issues)
    open_bug: Column = F.col("is_active") & (F.col("issue_type") == rules.bug_type)
    counts = (with_severity_limit(with_project.filter(open_bug), severity_limits).filter("limit_bdays IS NOT NULL")
              .groupBy("project", "severity")
              .agg(F.count_if(business_age(F.col("created_date"), as_of) > F.col("limit_bdays")).alias("breaches"),
                   F.count(F.lit(1)).alias("open_bugs")))
    projects = with_project.select("project").distinct()
    keys = _with_table(projects, severity_limits.select("severity"))
    return _fill(keys, counts, ["project", "severity"], ["breaches", "open_bugs"])
