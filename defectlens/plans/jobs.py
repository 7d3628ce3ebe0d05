"""One job per report or pipeline step, over the landed tables of a folder.

Each job takes ``(spark, data_dir)`` plus the step's parameters with their
defaults, reads only the tables it needs (with declared schemas), and returns
the report as a DataFrame. Steps that must store something write it under a
new folder of the shared folder (``spark.checkpoint.dir``) and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.operators import changes, enrich, field_profile, filters, flow, history, ingest, matrices, observations, options
from defectlens.operators import overview, prepare, schedule, scope_reports, status_paths as paths, survival, timeline
from defectlens.operators.scopes import apply_scope, scope_row
from defectlens.plans.daily import export_report
from defectlens.session import cut_lineage, new_run_dir, path_exists, stream_source_path
from defectlens.settings import DEFAULT_AS_OF, DEFAULT_RULES
from defectlens.sources import tables
from defectlens.sources.issue_history import IssueHistoryStore
from defectlens.sources.pages import INGESTED_COLUMNS, parse_pages, quarantined_pages, read_issue_table
from defectlens.streaming import pages as streams
from defectlens.sources.snapshots import empty_history, last_write_per_day, load_history, seed_history, upsert_days

RULES = DEFAULT_RULES
INGESTED = INGESTED_COLUMNS


# ---------------------------------------------------------------- inputs

def prepared_issues(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The landed flat extract, typed as of ``as_of``."""
    return prepare.prepare_issue_rows(tables.issue_rows(spark, data_dir), as_of, RULES)


def issues_with_org(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Prepared issues with ``org_display``."""
    return enrich.normalize_org(prepared_issues(spark, data_dir, as_of),
                                tables.org_rules(spark, data_dir), RULES)


def scoped_issues(spark: SparkSession, data_dir: str, scope_id: int = 0,
                  as_of: dt.date | str = DEFAULT_AS_OF) -> tuple[DataFrame, dict]:
    """Issues passing one saved scope, and the scope's selections."""
    scope = scope_row(tables.report_scopes(spark, data_dir), scope_id)
    return apply_scope(issues_with_org(spark, data_dir, as_of), scope, RULES), scope


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recorded backlog history: the last write of each scope and day.

    Zero rows when none is recorded yet; a history that cannot be read raises.
    """
    if not path_exists(spark, tables.table_path(data_dir, "backlog_snapshots")):
        return empty_history(spark).drop("source")
    return last_write_per_day(tables.backlog_snapshots(spark, data_dir))


# ---------------------------------------------------------------- filters and lists

def filter_regions(spark: SparkSession, data_dir: str, regions: Sequence[str] = ("NA",),
                   as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Issues impacting any selected region, matched as whole tokens."""
    return filters.filter_regions(prepared_issues(spark, data_dir, as_of), regions, RULES).select(
        "issue_key", "regions_impacted")


def filter_orgs(spark: SparkSession, data_dir: str, orgs: Sequence[str] = ("Kestrel",),
                as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Issues whose display organisation is one of the selected ones."""
    return filters.filter_orgs(issues_with_org(spark, data_dir, as_of), orgs).select(
        "issue_key", "org_display")


def filter_statuses(spark: SparkSession, data_dir: str, statuses: Sequence[str] = ("Open", "Retest"),
                    exclude: bool = False, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Issues in the selected statuses, or with ``exclude`` in none of them."""
    return filters.filter_statuses(prepared_issues(spark, data_dir, as_of), statuses, exclude).select(
        "issue_key", "status")


def filter_workstreams(spark: SparkSession, data_dir: str, workstreams: Sequence[str] = ("Integration",),
                       as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Active issues carrying any selected workstream token."""
    return filters.filter_workstreams(prepared_issues(spark, data_dir, as_of), workstreams, RULES).select(
        "issue_key", "workstream")


def active_issues(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Issues of every type whose status is not an inactive one."""
    return filters.active_issues(prepared_issues(spark, data_dir, as_of)).select(
        "issue_key", "status", "issue_type")


def open_bugs(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Active issues whose type is exactly the bug type."""
    return filters.open_bugs(prepared_issues(spark, data_dir, as_of), RULES).select(
        "issue_key", "status", "severity")


def undated_issues(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Active issues without a usable due date, with a short summary."""
    return filters.undated_issues(prepared_issues(spark, data_dir, as_of), RULES)


def overdue_issues(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Active issues due before the reporting date, with a short summary."""
    return filters.overdue_issues(prepared_issues(spark, data_dir, as_of), RULES)


def change_requests(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Issues of any status whose defect type names a change request."""
    return filters.change_requests(prepared_issues(spark, data_dir, as_of), RULES)


def status_queue(spark: SparkSession, data_dir: str, status: str = "Retest",
                 as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Issues waiting in one status queue (Retest, Pending Information, Deferred)."""
    return filters.status_queue(prepared_issues(spark, data_dir, as_of), status, RULES)


def severity_backlog(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Critical and High open bugs with link, full summary, status and business age."""
    return filters.severity_backlog(prepared_issues(spark, data_dir, as_of), as_of, ("Critical", "High"), RULES)


def due_bucket_details(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Active dated issues listed by due bucket, 0-4 days up to 25+ days ahead."""
    return filters.due_bucket_details(prepared_issues(spark, data_dir, as_of), as_of, RULES)


def scope_issues(spark: SparkSession, data_dir: str, project: str = "HUB",
                 as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Issues of one project, as the tracker's project scope restricts them."""
    return filters.scope_issues(prepared_issues(spark, data_dir, as_of), project).select(
        "issue_key", "summary", "status", "issue_type", "created_date", "severity")


def scoped_issue_view(spark: SparkSession, data_dir: str, scope_id: int = 0,
                      as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Issues passing one saved report scope."""
    issues, _ = scoped_issues(spark, data_dir, scope_id, as_of)
    return issues.select("issue_key", "status", "issue_type", "regions_impacted", "org_display", "workstream")


def newest_issues(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """All issues numbered newest first, the order the tracker lists them in."""
    return overview.newest_issues(prepared_issues(spark, data_dir, as_of))


def critical_defects(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Critical open bugs numbered oldest first by business age, with links."""
    return overview.critical_defects(prepared_issues(spark, data_dir, as_of), as_of, RULES)


# ---------------------------------------------------------------- derived columns

def normalize_org(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Each issue's organisation folded by the configured prefixes."""
    return issues_with_org(spark, data_dir, as_of).select("issue_key", "responsible_org", "org_display")


def calendar_age(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Calendar days each issue has been open."""
    return enrich.with_calendar_age(prepared_issues(spark, data_dir, as_of), as_of).select(
        "issue_key", "created_date", "days_open")


def business_age(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Business days (Monday to Friday) each issue has been open."""
    return enrich.with_business_age(prepared_issues(spark, data_dir, as_of), as_of).select(
        "issue_key", "created_date", "bdays_open")


def days_until_due(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Calendar days until due, for active dated issues not yet past due."""
    return enrich.days_until_due(prepared_issues(spark, data_dir, as_of), as_of).select(
        "issue_key", "planned_completion_date", "days_until")


def severity_bucket(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Each issue's severity bucket and its display order."""
    return enrich.with_severity_bucket(prepared_issues(spark, data_dir, as_of),
                                       tables.severity_limits(spark, data_dir), RULES).select(
        "issue_key", "severity", "severity_bucket", "display_order")


def process_group(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Each issue's reporting group from its business process."""
    return enrich.with_process_group(prepared_issues(spark, data_dir, as_of),
                                     tables.process_groups(spark, data_dir), RULES).select(
        "issue_key", "business_process_l1", "ws_group", "group_order")


def classify_workstream(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Each open bug's overlapping workstream categories."""
    return matrices.classify_workstream(prepared_issues(spark, data_dir, as_of), RULES)


def issue_details(spark: SparkSession, data_dir: str, width: int = 60,
                  as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Drill-down rows with the summary cut to a display width."""
    return enrich.issue_details(prepared_issues(spark, data_dir, as_of), width)


def issue_links(spark: SparkSession, data_dir: str, base_url: str = RULES.link_base,
                as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Each issue's browse link and the key shown for it."""
    return enrich.with_issue_links(prepared_issues(spark, data_dir, as_of), base_url).select(
        "issue_key", "link", "link_text")


def organisation_rule_audit(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The organisation names that no display rule covers, with their issue counts."""
    return enrich.uncovered_orgs(prepared_issues(spark, data_dir, as_of), tables.org_rules(spark, data_dir), RULES)


# ---------------------------------------------------------------- overview

def daily_kpis(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The day's eight headline counts over bugs."""
    return overview.daily_kpis(prepared_issues(spark, data_dir, as_of), as_of, RULES)


def severity_breakdown(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """New, resolved and backlog bugs per severity bucket, five rows."""
    return overview.severity_breakdown(prepared_issues(spark, data_dir, as_of),
                                       tables.severity_limits(spark, data_dir), as_of, RULES)


def health_summary(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Six overlapping health counts with warnings."""
    return overview.health_summary(prepared_issues(spark, data_dir, as_of), RULES)


def aging_breaches(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Open bugs older in business days than their severity allows."""
    return overview.aging_breaches(prepared_issues(spark, data_dir, as_of),
                                   tables.severity_limits(spark, data_dir), as_of, RULES)


def aging_summary(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Aging breaches per known severity, with its limit."""
    return overview.aging_summary(prepared_issues(spark, data_dir, as_of),
                                  tables.severity_limits(spark, data_dir), as_of, RULES)


def overview_metrics(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The overview as one long table of headline, severity, health and aging values."""
    return overview.overview_metrics(prepared_issues(spark, data_dir, as_of),
                                     tables.severity_limits(spark, data_dir), as_of, RULES)


# ---------------------------------------------------------------- schedule

def upcoming_issues(spark: SparkSession, data_dir: str, workstreams: Sequence[str] = (),
                    as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Active issues due on one of the next five business days."""
    return schedule.upcoming_issues(prepared_issues(spark, data_dir, as_of), as_of, workstreams, None, RULES)


def due_by_business_day(spark: SparkSession, data_dir: str, workstreams: Sequence[str] = (),
                        as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Active issues due on each of the next four business days, zeros included."""
    return schedule.due_by_business_day(prepared_issues(spark, data_dir, as_of), as_of, workstreams, None,
                                        RULES)


def due_date_totals(spark: SparkSession, data_dir: str, workstreams: Sequence[str] = (),
                    as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Active issues per upcoming business day that has any, with day labels."""
    return schedule.due_date_totals(prepared_issues(spark, data_dir, as_of), as_of, workstreams, RULES)


def due_histogram(spark: SparkSession, data_dir: str, workstreams: Sequence[str] = (),
                  as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Active issues per due bucket, all six buckets."""
    return schedule.due_histogram(prepared_issues(spark, data_dir, as_of), as_of, workstreams, RULES)


def top_workstreams_by_date(spark: SparkSession, data_dir: str, workstreams: Sequence[str] = (),
                            as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The five busiest workstreams on each upcoming business day."""
    return schedule.top_workstreams_by_date(prepared_issues(spark, data_dir, as_of), as_of, workstreams,
                                            None, RULES)


# ---------------------------------------------------------------- matrices and options

def age_matrix(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per workstream category, open bugs by process group and calendar age."""
    return matrices.age_matrix(prepared_issues(spark, data_dir, as_of),
                               tables.process_groups(spark, data_dir), as_of, RULES)


def category_matrix(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Open bugs by process group and workstream category, with a Total row."""
    return matrices.category_matrix(prepared_issues(spark, data_dir, as_of),
                                    tables.process_groups(spark, data_dir), RULES)


def region_options(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The region tokens users can filter by."""
    return options.region_options(prepared_issues(spark, data_dir, as_of), RULES)


def label_options(spark: SparkSession, data_dir: str, column: str = "org_display",
                  as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The display organisations (or statuses) users can filter by."""
    return options.label_options(issues_with_org(spark, data_dir, as_of), column)


def workstream_options(spark: SparkSession, data_dir: str, scope_id: int = 0,
                       as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The workstream tokens among the active issues of one scope."""
    issues, _ = scoped_issues(spark, data_dir, scope_id, as_of)
    return options.workstream_options(issues, RULES)


# ---------------------------------------------------------------- every scope, every project

def scope_daily_kpis(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The eight headline counts for every saved scope."""
    return scope_reports.scope_daily_kpis(issues_with_org(spark, data_dir, as_of),
                                          tables.report_scopes(spark, data_dir), as_of, RULES)


def scope_severity_breakdown(spark: SparkSession, data_dir: str,
                             as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The severity breakdown for every saved scope."""
    return scope_reports.scope_severity_breakdown(
        issues_with_org(spark, data_dir, as_of), tables.report_scopes(spark, data_dir),
        tables.severity_limits(spark, data_dir), as_of, RULES)


def scope_health_summary(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The six health counts for every saved scope."""
    return scope_reports.scope_health_summary(issues_with_org(spark, data_dir, as_of),
                                              tables.report_scopes(spark, data_dir), RULES)


def scope_aging_summary(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Aging breaches per severity for every saved scope."""
    return scope_reports.scope_aging_summary(
        issues_with_org(spark, data_dir, as_of), tables.report_scopes(spark, data_dir),
        tables.severity_limits(spark, data_dir), as_of, RULES)


def scope_category_matrix(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The category cross-tab for every saved scope."""
    return scope_reports.scope_category_matrix(
        issues_with_org(spark, data_dir, as_of), tables.report_scopes(spark, data_dir),
        tables.process_groups(spark, data_dir), RULES)


def scope_due_histogram(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Due buckets for every saved scope, with its workstream selection."""
    return scope_reports.scope_due_histogram(issues_with_org(spark, data_dir, as_of),
                                             tables.report_scopes(spark, data_dir), as_of, RULES)


def scope_due_by_business_day(spark: SparkSession, data_dir: str,
                              as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Issues due on each of the next four business days, for every saved scope."""
    return scope_reports.scope_due_by_business_day(issues_with_org(spark, data_dir, as_of),
                                                   tables.report_scopes(spark, data_dir), as_of, RULES)


def scope_top_workstreams_by_date(spark: SparkSession, data_dir: str,
                                  as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The busiest workstreams per upcoming business day, for every saved scope."""
    return scope_reports.scope_top_workstreams_by_date(issues_with_org(spark, data_dir, as_of),
                                                       tables.report_scopes(spark, data_dir), as_of, RULES)


def scope_workstream_options(spark: SparkSession, data_dir: str,
                             as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The workstream tokens users of every saved scope can pick."""
    return scope_reports.scope_workstream_options(issues_with_org(spark, data_dir, as_of),
                                                  tables.report_scopes(spark, data_dir), RULES)


def project_health_summary(spark: SparkSession, data_dir: str,
                           as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The six health counts for every project."""
    return scope_reports.project_health_summary(prepared_issues(spark, data_dir, as_of), RULES)


def project_daily_kpis(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The eight headline counts for every project."""
    return scope_reports.project_daily_kpis(prepared_issues(spark, data_dir, as_of), as_of, RULES)


def project_aging_summary(spark: SparkSession, data_dir: str,
                          as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Aging breaches and open bugs per severity for every project."""
    return scope_reports.project_aging_summary(prepared_issues(spark, data_dir, as_of),
                                               tables.severity_limits(spark, data_dir), as_of, RULES)


# ---------------------------------------------------------------- backlog history

def load_backlog_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recorded backlog history, the last write of each scope and day."""
    return snapshot_history(spark, data_dir)


def backlog_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded day's backlog against exactly the previous calendar day."""
    return history.backlog_day_over_day(snapshot_history(spark, data_dir))


def backlog_vs_yesterday(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Each scope's backlog now beside its recorded backlog of yesterday."""
    backlogs = scope_reports.scope_backlogs(issues_with_org(spark, data_dir, as_of),
                                            tables.report_scopes(spark, data_dir), RULES)
    return history.backlog_vs_yesterday(backlogs, snapshot_history(spark, data_dir), as_of)


def kpi_trends(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Direction and verdict of new, resolved and backlog counts against yesterday."""
    return history.kpi_trends(prepared_issues(spark, data_dir, as_of), snapshot_history(spark, data_dir),
                              as_of, 0, RULES)


def scope_kpi_trends(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Direction and verdict of the headline counts for every saved scope."""
    kpis = scope_reports.scope_daily_kpis(issues_with_org(spark, data_dir, as_of),
                                          tables.report_scopes(spark, data_dir), as_of, RULES)
    return history.scope_kpi_trends(kpis, snapshot_history(spark, data_dir), as_of)


def backlog_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which a scope's recorded backlog moved to a new level."""
    return changes.backlog_shifts(snapshot_history(spark, data_dir))


def _new_snapshot_rows(backlogs: DataFrame, as_of: dt.date | str) -> DataFrame:
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return backlogs.select(F.lit(day).alias("snapshot_date"), "scope_id", "backlog",
                           F.current_timestamp().alias("written_at"))


def _seeded_store(spark: SparkSession, data_dir: str, job: str) -> str:
    store = new_run_dir(spark, job) + "/backlog_history"
    seed_history(snapshot_history(spark, data_dir), store)
    return store


def record_backlog_snapshot(spark: SparkSession, data_dir: str, scope_id: int = 0,
                            as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Record one scope's backlog of ``as_of`` into a store seeded with the
    landed history; returns the stored history afterwards."""
    issues, _ = scoped_issues(spark, data_dir, scope_id, as_of)
    backlog = issues.agg(F.count_if(overview.backlog_condition(RULES)).alias("backlog")).select(
        F.lit(scope_id).cast("long").alias("scope_id"), "backlog")
    store = _seeded_store(spark, data_dir, "record_backlog_snapshot")
    upsert_days(spark, store, _new_snapshot_rows(backlog, as_of))
    return load_history(spark, store).select("snapshot_date", "scope_id", "backlog")


def scoped_backlog_snapshots(spark: SparkSession, data_dir: str,
                             as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Record every scope's backlog of ``as_of`` in one write; returns the rows."""
    backlogs = scope_reports.scope_backlogs(issues_with_org(spark, data_dir, as_of),
                                            tables.report_scopes(spark, data_dir), RULES)
    store = _seeded_store(spark, data_dir, "scoped_backlog_snapshots")
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    upsert_days(spark, store, _new_snapshot_rows(backlogs, day))
    return (load_history(spark, store).filter(F.col("snapshot_date") == F.lit(day))
            .join(backlogs.select("scope_id"), "scope_id", "left_semi")
            .select("scope_id", "snapshot_date", "backlog"))


# ---------------------------------------------------------------- landed data

def prepare_issue_rows(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Type the landed flat extract and store it; returns the stored table."""
    out = new_run_dir(spark, "prepare_issue_rows") + "/issues"
    prepared_issues(spark, data_dir, as_of).write.parquet(out)
    return spark.read.parquet(out)


def validate_issue_rows(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Flag problem rows and store them in a quarantine table beside the typed
    issue table; returns the quarantine."""
    run = new_run_dir(spark, "validate_issue_rows")
    prepared_issues(spark, data_dir, as_of).write.parquet(f"{run}/issues")
    prepare.validate_issue_rows(tables.issue_rows(spark, data_dir), as_of, RULES).write.parquet(
        f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def write_ingested(pages: DataFrame, out_dir: str) -> None:
    """Store the typed rows of ``pages`` partitioned by extract (a rerun of an
    extract replaces its partition) and their invalid pages in a quarantine.

    Each body is parsed once: the parsed pages (without their bodies) are
    checkpointed in the shared folder and both tables are written from them.
    Each extract's partition is replaced in one step. Only then are the earlier
    partitions emptied of extracts that have no row for a table any more, so a
    run that dies part-way loses nothing.
    """
    parsed = cut_lineage(parse_pages(pages))
    has_rows = F.col("issues").isNotNull() & (F.size("issues") > 0)
    for name, rows, filled in (("issues", ingest.ingest_parsed(parsed, RULES).select(*INGESTED_COLUMNS), has_rows),
                               ("quarantine", quarantined_pages(parsed), ~F.col("valid"))):
        path = f"{out_dir}/{name}"
        stored = path_exists(pages.sparkSession, path)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("extract_id").parquet(path)
        if stored:
            _empty_partitions(path, parsed.groupBy("extract_id").agg(F.bool_or(filled).alias("filled")).filter("NOT filled"), rows)


def _empty_partitions(path: str, extracts: DataFrame, like: DataFrame) -> None:
    """Replaces the stored partitions of ``extracts`` by empty ones; few extracts have any."""
    spark = extracts.sparkSession
    stored = spark.read.schema("extract_id BIGINT").parquet(path).select("extract_id").distinct()
    empty = like.drop("extract_id").limit(0)
    for r in extracts.join(stored, "extract_id", "left_semi").select("extract_id").toLocalIterator():
        empty.write.mode("overwrite").parquet(f"{path}/extract_id={r.extract_id}")


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_issue_table(spark, f"{out_dir}/issues")


def ingest_issue_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every landed page into a typed table partitioned by extract."""
    out = new_run_dir(spark, "ingest_issue_pages")
    write_ingested(tables.issue_pages(spark, data_dir), out)
    return read_ingested(spark, out)


def page_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed extract: pages, broken pages, issue counts, repeats and completeness."""
    return ingest.page_ingest_audit(tables.issue_pages(spark, data_dir))


def backfill_backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A backlog series rebuilt from the landed extracts, one value per extract."""
    return ingest.backfill_backlog_history(tables.issue_pages(spark, data_dir), RULES)


def extract_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline counts of each landed extract as of its own day."""
    return ingest.extract_daily_kpis(tables.issue_pages(spark, data_dir), RULES)


def merge_current_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every landed extract into a stored current-state table."""
    from defectlens.sources.current_state import CurrentStateStore
    pages = tables.issue_pages(spark, data_dir)
    store = CurrentStateStore(spark, new_run_dir(spark, "merge_current_issues") + "/current")
    store.merge(ingest.current_state_candidates(pages, RULES))
    return store.read().select(*ingest.MERGED_COLUMNS)


def stored_history(spark: SparkSession, data_dir: str, job: str) -> IssueHistoryStore:
    """A new history store with every landed extract merged into it."""
    store = IssueHistoryStore(spark, new_run_dir(spark, job) + "/observations")
    store.merge(ingest.current_state_candidates(tables.issue_pages(spark, data_dir), RULES))
    return store


def first_extract_date(spark: SparkSession, data_dir: str):
    """The earliest extract date of the landed pages, as a scalar subquery."""
    return ingest.extract_dates(tables.issue_pages(spark, data_dir)).select(F.min("extract_date")).scalar()


def issue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every issue's versions across the daily extracts, from the stored history."""
    return stored_history(spark, data_dir, "issue_history").versions()


def distinct_issues_in_period(spark: SparkSession, data_dir: str, first_day: dt.date | str = "2024-03-01",
                              last_day: dt.date | str = "2024-03-14") -> DataFrame:
    """Distinct issues that changed in a period, from stored summaries per day and organisation."""
    path = new_run_dir(spark, "distinct_issues_in_period") + "/summaries"
    versions = stored_history(spark, data_dir, "distinct_issues_in_period").versions()
    (changes.daily_change_summaries(versions, tables.org_rules(spark, data_dir), RULES)
     .write.partitionBy("day").parquet(path))
    summaries = spark.read.schema("org_display STRING, issues BINARY, day DATE").parquet(path)
    return changes.distinct_issues_in_period(summaries, first_day, last_day)


def status_waiting_times(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """How long each organisation's active issues have waited in their present status."""
    observed = stored_history(spark, data_dir, "status_waiting_times").observations()
    return observations.status_waiting_times(observed, tables.org_rules(spark, data_dir), as_of, RULES)


def status_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long issues in each working status will probably still take to end, and how likely they end as resolved."""
    return paths.status_paths(stored_history(spark, data_dir, "status_paths").observations(), RULES)


def tracker_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and when every field that the tracker delivers is filled."""
    return field_profile.tracker_field_profile(tables.issue_pages(spark, data_dir), RULES)


def due_date_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How reliably each organisation closes issues by their planned date."""
    observed = stored_history(spark, data_dir, "due_date_reliability").observations()
    return observations.due_date_reliability(observed, tables.org_rules(spark, data_dir), first_extract_date(spark, data_dir), RULES)


def bug_closing_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of bugs still open at each age, per severity."""
    observed = stored_history(spark, data_dir, "bug_closing_curve").observations()
    return survival.bug_closing_curve(observed, tables.severity_limits(spark, data_dir), first_extract_date(spark, data_dir), RULES)


def due_date_risk(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The chance of every open bug to miss its planned date."""
    observed = stored_history(spark, data_dir, "due_date_risk").observations()
    return survival.due_date_risk(observed, tables.severity_limits(spark, data_dir), first_extract_date(spark, data_dir), as_of, RULES)


def backlog_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved scope's backlog on every day: its size, what entered and what departed."""
    observed = stored_history(spark, data_dir, "backlog_timeline").observations()
    return timeline.backlog_timeline(observed, tables.report_scopes(spark, data_dir), tables.org_rules(spark, data_dir),
                                     ingest.extract_dates(tables.issue_pages(spark, data_dir)), RULES)


def fill_missing_days(spark: SparkSession, data_dir: str, store: str) -> None:
    """Adds to the backlog history at ``store`` every scope's extract days that it lacks.

    Stored days stay as they are, so a second run adds nothing.
    """
    dates = ingest.extract_dates(tables.issue_pages(spark, data_dir)).select(F.col("extract_date").alias("snapshot_date")).distinct()
    rebuilt = (backlog_timeline(spark, data_dir).withColumnRenamed("day", "snapshot_date").join(dates, "snapshot_date", "left_semi")
               .join(load_history(spark, store), ["scope_id", "snapshot_date"], "left_anti"))
    upsert_days(spark, store, rebuilt.select("snapshot_date", "scope_id", "backlog", F.current_timestamp().alias("written_at"),
                                             F.lit("rebuilt").alias("source")))


def repair_backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recorded backlog history with its missing days rebuilt from the extracts."""
    store = _seeded_store(spark, data_dir, "repair_backlog_history")
    fill_missing_days(spark, data_dir, store)
    return load_history(spark, store).select("scope_id", "snapshot_date", "backlog", "source")


def stream_ingest_issue_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed pages as a stream until all have arrived; returns the
    typed table the stream appended to."""
    run = new_run_dir(spark, "stream_ingest_issue_pages")
    source = stream_source_path(spark, tables.table_path(data_dir, "issue_pages"))
    streams.start_page_ingest(spark, source, f"{run}/out", f"{run}/checkpoint", once=True,
                              rules=RULES).awaitTermination()
    return read_issue_table(spark, f"{run}/out/issues")


def stream_backlog_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-extract backlog counts as a stream until all pages have
    arrived; returns the newest counts of each extract."""
    run = new_run_dir(spark, "stream_backlog_by_extract")
    source = stream_source_path(spark, tables.table_path(data_dir, "issue_pages"))
    q = streams.start_backlog_by_extract(spark, source,
                                         f"{run}/out", f"{run}/checkpoint", once=True, rules=RULES)
    q.awaitTermination()
    return streams.read_backlog_by_extract(spark, f"{run}/out")


def backlog_flow_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: new, resolved and reopened issues against each issue's
    previous observation, and the bug backlog."""
    return flow.backlog_flow_by_extract(tables.issue_pages(spark, data_dir), RULES)


def issue_resolution_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per issue: when it was first and last seen and when it was last resolved."""
    return flow.issue_resolution_dates(tables.issue_pages(spark, data_dir), RULES)


# ---------------------------------------------------------------- daily publication

def export_daily_report(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                        scope_id: int = 0) -> DataFrame:
    """Publish the eight report tables of one day and scope."""
    issues, _ = scoped_issues(spark, data_dir, scope_id, as_of)
    out = new_run_dir(spark, "export_daily_report")
    return export_report(spark, issues, tables.severity_limits(spark, data_dir),
                         tables.process_groups(spark, data_dir), out, as_of, scope_id, RULES)


def choose_extract(pages: DataFrame, as_of: dt.date | str) -> int:
    """The complete extract with the latest extract date not after ``as_of``
    (ties to the larger id); no such extract is an error.

    Only the page ids, extract ids and landing times are read to order the
    candidates; page bodies are parsed for the newest few candidates at a
    time (the batch doubling when none is complete), so a daily run audits
    about one extract, not the whole landed history.
    """
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    ordered = (ingest.extract_dates(pages).filter(F.col("extract_date") <= F.lit(day))
               .orderBy(F.col("extract_date").desc(), F.col("extract_id").desc()))
    seen, batch = 0, 4
    while True:
        ids = [r[0] for r in ordered.select("extract_id").limit(seen + batch).collect()][seen:]
        if not ids:
            raise ValueError(f"no complete extract on or before {day}")
        audited = ingest.page_ingest_audit(pages.filter(F.col("extract_id").isin(ids))).filter("complete")
        complete = {r[0] for r in audited.select("extract_id").collect()}
        for extract_id in ids:
            if extract_id in complete:
                return int(extract_id)
        seen, batch = seen + len(ids), batch * 2


def run_daily(spark: SparkSession, data_dir: str, out_dir: str,
              as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The daily run into ``out_dir``: ingest the newest complete extract not
    after ``as_of`` (its partition of ``issues``, invalid pages to
    ``quarantine``), record every scope's backlog of the day in
    ``backlog_history`` (seeded from the landed history when first created),
    and publish the eight report tables of scope 0 under ``reports``.

    Every output is keyed by the day (or the extract), so a rerun for the same
    day replaces that day's outputs and leaves other days alone. Returns one
    row per output with its row count and the chosen extract.
    """
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    pages = tables.issue_pages(spark, data_dir)
    extract_id = choose_extract(pages, day)
    write_ingested(pages.filter(F.col("extract_id") == extract_id), out_dir)
    ingested = read_ingested(spark, out_dir).filter(F.col("extract_id") == extract_id)
    issues = ingested.withColumn("is_overdue", prepare.overdue_flag(
        F.col("is_active"), F.col("planned_completion_date"), day))
    issues = enrich.normalize_org(issues, tables.org_rules(spark, data_dir), RULES)
    scopes = tables.report_scopes(spark, data_dir)
    backlogs = scope_reports.scope_backlogs(issues, scopes, RULES)
    store = f"{out_dir}/backlog_history"
    if not path_exists(spark, store):
        seed_history(snapshot_history(spark, data_dir), store)
    upsert_days(spark, store, _new_snapshot_rows(backlogs, day))
    recorded = (load_history(spark, store).filter(F.col("snapshot_date") == F.lit(day))
                .join(backlogs.select("scope_id"), "scope_id", "left_semi")
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit("snapshots").alias("output"), "row_count"))
    scope0 = apply_scope(issues, scope_row(scopes, 0), RULES)
    exported = export_report(spark, scope0, tables.severity_limits(spark, data_dir),
                             tables.process_groups(spark, data_dir), f"{out_dir}/reports", day, 0, RULES)
    outputs = recorded.unionByName(exported.select(F.col("table_name").alias("output"), "row_count"))
    return outputs.select("output", F.lit(day).alias("as_of"), F.lit(extract_id).cast("long").alias("extract_id"),
                          F.col("row_count").cast("long"))


def daily_report_run(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Ingest the newest complete extract, record every scope's backlog and
    publish the day's eight report tables for scope 0, into a new folder."""
    return run_daily(spark, data_dir, new_run_dir(spark, "daily_report_run"), as_of)
