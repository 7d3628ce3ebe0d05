"""DuckDB SQL that states what the SQL-expressible reports return.

Used by the test suite to check each Spark report against an independent
formulation over the same landed tables (registered as views by name), for the
default parameters (reporting date 2024-03-14, scope 0, project HUB). The
business-day age here is counted by listing dates, not by the closed formula
the Spark operators use; scope membership is a plain predicate per
(scope, issue) pair, which is fine for a check on small data.
"""

from __future__ import annotations

# The landed flat extract typed as of the reporting date.
ISSUES_CTE = """
typed AS (
  SELECT issue_key, summary,
    coalesce(assignee, 'Unassigned') AS assignee,
    coalesce(priority, 'Unassigned') AS priority,
    coalesce(status, 'Unassigned') AS status,
    coalesce(issue_type, 'Unassigned') AS issue_type,
    CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(created_date AS DATE) END AS created_date,
    coalesce(workstream, 'Unassigned') AS workstream,
    coalesce(defect_type, 'Unassigned') AS defect_type,
    CASE WHEN regexp_full_match(planned_completion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(planned_completion_date AS DATE) END AS planned_completion_date,
    coalesce(business_process_l1, 'Unassigned') AS business_process_l1,
    coalesce(responsible_org, 'Unassigned') AS responsible_org,
    coalesce(pre_test, 'Unassigned') AS pre_test,
    coalesce(stage_found, 'Unassigned') AS stage_found,
    coalesce(severity, 'Unassigned') AS severity,
    coalesce(regions_impacted, 'Unassigned') AS regions_impacted,
    coalesce(status, 'Unassigned') NOT IN ('Closed', 'Rejected', 'Cancelled', 'Deferred') AS is_active
  FROM issue_rows
),
issues AS (
  SELECT *,
    is_active AND planned_completion_date IS NOT NULL
      AND planned_completion_date < DATE '2024-03-14' AS is_overdue,
    CASE WHEN created_date IS NULL THEN 0
         WHEN created_date <= DATE '2024-03-14' THEN
           (SELECT count(*) FROM generate_series(created_date, DATE '2024-03-14' - 1, INTERVAL 1 DAY) g(d)
            WHERE isodow(d) <= 5)
         ELSE -(SELECT count(*) FROM generate_series(DATE '2024-03-14' + 1, created_date, INTERVAL 1 DAY) g(d)
                WHERE isodow(d) <= 5) END AS bdays_open,
    coalesce(DATE '2024-03-14' - created_date, 0) AS days_open,
    coalesce((SELECT display_name FROM org_rules r
              WHERE starts_with(lower(coalesce(responsible_org, 'Unassigned')), lower(r.prefix))
              ORDER BY length(r.prefix) DESC LIMIT 1), responsible_org) AS org_display
  FROM typed
)"""

# The next five weekdays on or after the reporting date, numbered from 0.
BDAYS_CTE = """
bdays AS (
  SELECT CAST(d AS DATE) AS bday, CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER) AS position
  FROM generate_series(DATE '2024-03-14', DATE '2024-03-14' + 14, INTERVAL 1 DAY) g(d)
  WHERE isodow(d) <= 5 QUALIFY position < 5
)"""

# Workstream categories of each open bug row (overlapping).
CATEGORIES_CTE = """
bugs AS (
  SELECT i.*, coalesce(p.ws_group, 'Unassigned') AS ws_group,
    CAST(coalesce(p.group_order, (SELECT max(group_order) + 1 FROM process_groups)) AS INTEGER) AS group_order,
    contains(workstream, 'SAP Security') AS is_security,
    contains(lower(workstream), 'integration') AS is_integration,
    (lower(workstream) = 'data' OR (starts_with(lower(workstream), 'data -')
        AND NOT contains(lower(workstream), 'data - signavio'))) AS is_data
  FROM issues i LEFT JOIN process_groups p USING (business_process_l1)
  WHERE is_active AND issue_type = 'Bug'
),
cats AS (
  SELECT *, NOT (is_security OR is_integration OR is_data) AS is_functional FROM bugs
)"""

KPI_SELECT = """
  count(*) FILTER (WHERE issue_type = 'Bug' AND created_date = DATE '2024-03-14') AS new_today,
  count(*) FILTER (WHERE issue_type = 'Bug' AND created_date = DATE '2024-03-13') AS new_yesterday,
  count(*) FILTER (WHERE issue_type = 'Bug' AND status = 'Closed') AS resolved_overall,
  count(*) FILTER (WHERE issue_type = 'Bug' AND created_date = DATE '2024-03-14' AND status = 'Closed') AS resolved_today,
  count(*) FILTER (WHERE issue_type = 'Bug' AND created_date = DATE '2024-03-13' AND status = 'Closed') AS resolved_yesterday,
  count(*) FILTER (WHERE issue_type = 'Bug' AND status <> 'Closed') AS backlog_overall,
  count(*) FILTER (WHERE issue_type = 'Bug' AND created_date = DATE '2024-03-14' AND status <> 'Closed') AS backlog_today,
  count(*) FILTER (WHERE issue_type = 'Bug' AND created_date = DATE '2024-03-13' AND status <> 'Closed') AS backlog_yesterday"""

# An issue row belongs to a scope when it passes all of its selections.
SCOPE_MEMBERSHIP_CTE = """
scopes AS (
  SELECT scope_id, project,
    nullif(list_filter(regions, lambda x: x IS NOT NULL), []) AS regions,
    nullif(list_filter(orgs, lambda x: x IS NOT NULL), []) AS orgs,
    nullif(list_filter(statuses, lambda x: x IS NOT NULL), []) AS statuses,
    coalesce(exclude_statuses, false) AS exclude_statuses,
    nullif(list_filter(workstreams, lambda x: x IS NOT NULL), []) AS workstreams
  FROM report_scopes
),
members AS (
  SELECT s.scope_id, s.workstreams AS scope_workstreams, i.*
  FROM scopes s JOIN issues i ON
    (s.project IS NULL OR starts_with(i.issue_key, s.project || '-'))
    AND (s.regions IS NULL OR list_has_any(string_split(i.regions_impacted, ', '), s.regions))
    AND (s.orgs IS NULL OR list_contains(s.orgs, i.org_display))
    AND (s.statuses IS NULL OR (list_contains(s.statuses, i.status) <> s.exclude_statuses))
)"""

HISTORY_CTE = """
history AS (
  SELECT snapshot_date, scope_id, max_by(backlog, (written_at, backlog)) AS backlog,
         max(written_at) AS written_at
  FROM backlog_snapshots GROUP BY scope_id, snapshot_date
)"""

LISTING = ("issue_key, substring(summary, 1, 60) AS summary, workstream, status, "
           "planned_completion_date")

DUE_BUCKETS = """
buckets AS (
  SELECT * FROM (VALUES ('0–4 days', 1, 0, 4), ('5–9 days', 2, 5, 9), ('10–14 days', 3, 10, 14),
                        ('15–19 days', 4, 15, 19), ('20–24 days', 5, 20, 24), ('25+ days', 6, 25, 9999))
    AS b(bucket, display_order, lo, hi)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


# Shared WITH clauses of the statements below.
_BASE = _with(ISSUES_CTE)
_CAT = _with(ISSUES_CTE, CATEGORIES_CTE)
_SCHED = _with(ISSUES_CTE, BDAYS_CTE)
_SCOPED = _with(ISSUES_CTE, SCOPE_MEMBERSHIP_CTE)
_HIST = _with(HISTORY_CTE)

FILTER_REGIONS_SQL = (
    _BASE + "SELECT issue_key, regions_impacted FROM issues "
        "WHERE list_contains(string_split(regions_impacted, ', '), 'NA')"
)

FILTER_ORGS_SQL = (
    _BASE + "SELECT issue_key, org_display FROM issues WHERE org_display = 'Kestrel'"
)

FILTER_STATUSES_SQL = (
    _BASE + "SELECT issue_key, status FROM issues WHERE status IN ('Open', 'Retest')"
)

FILTER_WORKSTREAMS_SQL = (
    _BASE + "SELECT issue_key, workstream FROM issues WHERE is_active "
        "AND list_contains(string_split(workstream, ', '), 'Integration')"
)

ACTIVE_ISSUES_SQL = (
    _BASE + "SELECT issue_key, status, issue_type FROM issues WHERE is_active"
)

OPEN_BUGS_SQL = (
    _BASE + "SELECT issue_key, status, severity FROM issues "
        "WHERE is_active AND issue_type = 'Bug'"
)

UNDATED_ISSUES_SQL = (
    _BASE + f"SELECT {LISTING} FROM issues "
        "WHERE is_active AND planned_completion_date IS NULL"
)

OVERDUE_ISSUES_SQL = (
    _BASE + f"SELECT {LISTING} FROM issues WHERE is_overdue"
)

CHANGE_REQUESTS_SQL = (
    _BASE + f"SELECT {LISTING} FROM issues WHERE contains(defect_type, 'Change Request')"
)

STATUS_QUEUE_SQL = (
    _BASE + f"SELECT {LISTING} FROM issues WHERE status = 'Retest'"
)

SEVERITY_BACKLOG_SQL = (
    _BASE + """
SELECT issue_key, 'https://tracker.example/browse/' || issue_key AS link, summary, severity, status,
       CAST(bdays_open AS INTEGER) AS bdays_open
FROM issues WHERE is_active AND issue_type = 'Bug' AND severity IN ('Critical', 'High')"""
)

DUE_BUCKET_DETAILS_SQL = (
    _with(ISSUES_CTE, DUE_BUCKETS) + """
SELECT b.bucket, issue_key, substring(summary, 1, 60) AS summary, workstream, status, planned_completion_date
FROM issues JOIN buckets b ON planned_completion_date - DATE '2024-03-14' BETWEEN b.lo AND b.hi
WHERE is_active AND planned_completion_date IS NOT NULL"""
)

SCOPE_ISSUES_SQL = (
    _BASE + """
SELECT issue_key, summary, status, issue_type, created_date, severity FROM issues
WHERE starts_with(issue_key, 'HUB-')"""
)

SCOPED_ISSUE_VIEW_SQL = (
    _BASE + """
SELECT issue_key, status, issue_type, regions_impacted, org_display, workstream FROM issues"""
)

NORMALIZE_ORG_SQL = (
    _BASE + "SELECT issue_key, responsible_org, org_display FROM issues"
)

CALENDAR_AGE_SQL = (
    _BASE + "SELECT issue_key, created_date, CAST(days_open AS INTEGER) AS days_open FROM issues"
)

BUSINESS_AGE_SQL = (
    _BASE + "SELECT issue_key, created_date, CAST(bdays_open AS INTEGER) AS bdays_open FROM issues"
)

DAYS_UNTIL_DUE_SQL = (
    _BASE + """
SELECT issue_key, planned_completion_date, CAST(planned_completion_date - DATE '2024-03-14' AS INTEGER) AS days_until
FROM issues WHERE is_active AND planned_completion_date >= DATE '2024-03-14'"""
)

SEVERITY_BUCKET_SQL = (
    _BASE + """
SELECT issue_key, i.severity, coalesce(l.severity, 'Unassigned') AS severity_bucket,
       CAST(coalesce(l.display_order, (SELECT max(display_order) + 1 FROM severity_limits)) AS INTEGER) AS display_order
FROM issues i LEFT JOIN severity_limits l ON i.severity = l.severity"""
)

PROCESS_GROUP_SQL = (
    _BASE + """
SELECT issue_key, i.business_process_l1, coalesce(p.ws_group, 'Unassigned') AS ws_group,
       CAST(coalesce(p.group_order, (SELECT max(group_order) + 1 FROM process_groups)) AS INTEGER) AS group_order
FROM issues i LEFT JOIN process_groups p ON i.business_process_l1 = p.business_process_l1"""
)

CLASSIFY_WORKSTREAM_SQL = (
    _CAT + """
SELECT issue_key, workstream, 'Security' AS category FROM cats WHERE is_security
UNION ALL SELECT issue_key, workstream, 'Integration' FROM cats WHERE is_integration
UNION ALL SELECT issue_key, workstream, 'Data' FROM cats WHERE is_data
UNION ALL SELECT issue_key, workstream, 'Functional' FROM cats WHERE is_functional"""
)

ISSUE_DETAILS_SQL = (
    _BASE + f"SELECT {LISTING} FROM issues"
)

ISSUE_LINKS_SQL = (
    _BASE + """
SELECT issue_key, 'https://tracker.example/browse/' || issue_key AS link,
       coalesce(regexp_extract('https://tracker.example/browse/' || issue_key, '([A-Z]+-[0-9]+)', 1), '') AS link_text
FROM issues"""
)

DAILY_KPIS_SQL = (
    _BASE + f"SELECT {KPI_SELECT} FROM issues"
)

SEVERITY_BREAKDOWN_SQL = (
    _BASE + """
, rows AS (SELECT severity, display_order FROM severity_limits
           UNION ALL SELECT 'Unassigned', (SELECT max(display_order) + 1 FROM severity_limits)),
b AS (SELECT CASE WHEN severity IN (SELECT severity FROM severity_limits) THEN severity ELSE 'Unassigned' END AS bucket,
             * EXCLUDE (severity) FROM issues WHERE issue_type = 'Bug')
SELECT r.severity, CAST(r.display_order AS INTEGER) AS display_order,
  (SELECT count(*) FROM b WHERE b.bucket = r.severity AND created_date = DATE '2024-03-14') AS new_today,
  (SELECT count(*) FROM b WHERE b.bucket = r.severity AND created_date = DATE '2024-03-14' AND status = 'Closed') AS resolved_today,
  (SELECT count(*) FROM b WHERE b.bucket = r.severity AND status <> 'Closed') AS backlog
FROM rows r"""
)

HEALTH_SUMMARY_SQL = (
    _BASE + """
SELECT metric, display_order, issues, issues > 0 AND metric NOT IN ('change_requests', 'retest') AS warn FROM (
  SELECT 'undated' AS metric, 1 AS display_order,
         count(*) FILTER (WHERE is_active AND planned_completion_date IS NULL) AS issues FROM issues
  UNION ALL SELECT 'overdue', 2, count(*) FILTER (WHERE is_overdue) FROM issues
  UNION ALL SELECT 'change_requests', 3, count(*) FILTER (WHERE contains(defect_type, 'Change Request')) FROM issues
  UNION ALL SELECT 'retest', 4, count(*) FILTER (WHERE status = 'Retest') FROM issues
  UNION ALL SELECT 'pending_information', 5, count(*) FILTER (WHERE status = 'Pending Information') FROM issues
  UNION ALL SELECT 'deferred', 6, count(*) FILTER (WHERE status = 'Deferred') FROM issues)"""
)

AGING_BREACHES_SQL = (
    _BASE + """
SELECT issue_key, summary, i.severity, status, CAST(bdays_open AS INTEGER) AS bdays_open,
       CAST(l.limit_bdays AS INTEGER) AS limit_bdays
FROM issues i JOIN severity_limits l ON i.severity = l.severity
WHERE is_active AND issue_type = 'Bug' AND bdays_open > l.limit_bdays"""
)

AGING_SUMMARY_SQL = (
    _BASE + """
SELECT *, breaches > 0 AS warn FROM (
SELECT l.severity, CAST(l.display_order AS INTEGER) AS display_order, CAST(l.limit_bdays AS INTEGER) AS limit_bdays,
  (SELECT count(*) FROM issues i WHERE i.severity = l.severity AND is_active AND issue_type = 'Bug'
     AND bdays_open > l.limit_bdays) AS breaches
FROM severity_limits l)"""
)

CRITICAL_DEFECTS_SQL = (
    _BASE + """
SELECT CAST(row_number() OVER (ORDER BY bdays_open DESC, issue_key, status, summary NULLS FIRST) AS INTEGER) AS position,
  issue_key, 'https://tracker.example/browse/' || issue_key AS link, substring(summary, 1, 80) AS summary, status,
  CAST(bdays_open AS INTEGER) AS bdays_open
FROM issues WHERE is_active AND issue_type = 'Bug' AND severity = 'Critical'"""
)

NEWEST_ISSUES_SQL = (
    _BASE + """
SELECT row_number() OVER (ORDER BY created_date DESC NULLS LAST, issue_key, status, summary NULLS FIRST) AS position,
  issue_key, created_date, status, summary FROM issues"""
)

UPCOMING_ISSUES_SQL = (
    _SCHED + """
SELECT issue_key, planned_completion_date, workstream FROM issues
WHERE is_active AND planned_completion_date IN (SELECT bday FROM bdays)"""
)

DUE_BY_BUSINESS_DAY_SQL = (
    _SCHED + """
SELECT position, bday, CASE WHEN position = 0 THEN 'Today' ELSE strftime(bday, '%A') END AS day_label,
  strftime(bday, '%b %d') AS date_label,
  (SELECT count(*) FROM issues WHERE is_active AND planned_completion_date = bday) AS issues
FROM bdays WHERE position < 4"""
)

DUE_DATE_TOTALS_SQL = (
    _SCHED + """
SELECT planned_completion_date AS due_date, strftime(planned_completion_date, '%A') AS weekday,
  strftime(planned_completion_date, '%b') || ' ' || CAST(day(planned_completion_date) AS VARCHAR) ||
  CASE WHEN day(planned_completion_date) BETWEEN 11 AND 13 THEN 'th'
       WHEN day(planned_completion_date) % 10 = 1 THEN 'st'
       WHEN day(planned_completion_date) % 10 = 2 THEN 'nd'
       WHEN day(planned_completion_date) % 10 = 3 THEN 'rd' ELSE 'th' END AS ordinal_label,
  count(*) AS issues
FROM issues WHERE is_active AND planned_completion_date IN (SELECT bday FROM bdays)
GROUP BY planned_completion_date"""
)

DUE_HISTOGRAM_SQL = (
    _with(ISSUES_CTE, DUE_BUCKETS) + """
SELECT bucket, display_order, lo, hi,
  (SELECT count(*) FROM issues WHERE is_active AND planned_completion_date - DATE '2024-03-14' BETWEEN lo AND hi) AS issues
FROM buckets"""
)

TOP_WORKSTREAMS_BY_DATE_SQL = (
    _SCHED + """
, c AS (SELECT planned_completion_date AS due_date, workstream, count(*) AS issues FROM issues
        WHERE is_active AND planned_completion_date IN (SELECT bday FROM bdays) GROUP BY ALL)
SELECT due_date, CAST(rank AS INTEGER) AS rank, workstream, issues, day_total FROM (
  SELECT *, row_number() OVER (PARTITION BY due_date ORDER BY issues DESC, workstream) AS rank,
         sum(issues) OVER (PARTITION BY due_date) AS day_total FROM c) WHERE rank <= 5"""
)

REGION_OPTIONS_SQL = (
    _BASE + """
SELECT * FROM (SELECT DISTINCT unnest(string_split(regions_impacted, ', ')) AS region FROM issues)
WHERE region NOT IN ('', 'Unassigned')"""
)

LABEL_OPTIONS_SQL = (
    _BASE + "SELECT DISTINCT org_display AS value FROM issues"
)

WORKSTREAM_OPTIONS_SQL = (
    _BASE + """
SELECT * FROM (SELECT DISTINCT unnest(string_split(workstream, ', ')) AS workstream FROM issues WHERE is_active)
WHERE workstream NOT IN ('', 'Unassigned')"""
)

AGE_MATRIX_SQL = (
    _CAT + """
, long AS (
  SELECT 'Security' AS category, * FROM cats WHERE is_security
  UNION ALL SELECT 'Integration', * FROM cats WHERE is_integration
  UNION ALL SELECT 'Data', * FROM cats WHERE is_data
  UNION ALL SELECT 'Functional', * FROM cats WHERE is_functional),
g AS (SELECT category, ws_group, group_order,
  count(*) FILTER (WHERE days_open = 0) AS age_0, count(*) FILTER (WHERE days_open = 1) AS age_1,
  count(*) FILTER (WHERE days_open = 2) AS age_2, count(*) FILTER (WHERE days_open = 3) AS age_3,
  count(*) FILTER (WHERE days_open >= 4) AS age_4_plus, count(*) AS total
  FROM long GROUP BY ALL),
c AS (SELECT * FROM (VALUES ('Security'), ('Integration'), ('Data'), ('Functional')) v(category))
SELECT * FROM g
UNION ALL
SELECT c.category, 'Total', CAST((SELECT max(group_order) + 2 FROM process_groups) AS INTEGER),
  coalesce(sum(age_0), 0), coalesce(sum(age_1), 0), coalesce(sum(age_2), 0), coalesce(sum(age_3), 0),
  coalesce(sum(age_4_plus), 0), coalesce(sum(total), 0)
FROM c LEFT JOIN g USING (category) GROUP BY c.category"""
)

CATEGORY_MATRIX_SQL = (
    _CAT + """
, g AS (SELECT ws_group, group_order, count(*) FILTER (WHERE is_security) AS security,
  count(*) FILTER (WHERE is_integration) AS integration, count(*) FILTER (WHERE is_data) AS data,
  count(*) FILTER (WHERE is_functional) AS functional FROM cats GROUP BY ALL),
t AS (SELECT * FROM g UNION ALL
  SELECT 'Total', CAST((SELECT max(group_order) + 2 FROM process_groups) AS INTEGER),
    coalesce(sum(security), 0), coalesce(sum(integration), 0), coalesce(sum(data), 0), coalesce(sum(functional), 0)
  FROM g)
SELECT *, security + integration + data + functional AS total FROM t"""
)

PROJECT_DAILY_KPIS_SQL = (
    _BASE + f"""
SELECT split_part(issue_key, '-', 1) AS project, {KPI_SELECT} FROM issues GROUP BY 1"""
)

PROJECT_AGING_SUMMARY_SQL = (
    _BASE + """
, p AS (SELECT DISTINCT split_part(issue_key, '-', 1) AS project FROM issues)
SELECT p.project, l.severity,
  (SELECT count(*) FROM issues i WHERE split_part(i.issue_key, '-', 1) = p.project AND i.severity = l.severity
     AND is_active AND issue_type = 'Bug' AND bdays_open > l.limit_bdays) AS breaches,
  (SELECT count(*) FROM issues i WHERE split_part(i.issue_key, '-', 1) = p.project AND i.severity = l.severity
     AND is_active AND issue_type = 'Bug') AS open_bugs
FROM p, severity_limits l"""
)

SCOPE_DAILY_KPIS_SQL = (
    _SCOPED + f"""
SELECT s.scope_id, {KPI_SELECT.replace("count(*) FILTER", "count(m.scope_id) FILTER")}
FROM report_scopes s LEFT JOIN members m USING (scope_id) GROUP BY s.scope_id"""
)

SCOPE_HEALTH_SUMMARY_SQL = (
    _SCOPED + """
, c AS (SELECT s.scope_id,
  count(m.scope_id) FILTER (WHERE is_active AND planned_completion_date IS NULL) AS undated,
  count(m.scope_id) FILTER (WHERE is_overdue) AS overdue,
  count(m.scope_id) FILTER (WHERE contains(defect_type, 'Change Request')) AS change_requests,
  count(m.scope_id) FILTER (WHERE status = 'Retest') AS retest,
  count(m.scope_id) FILTER (WHERE status = 'Pending Information') AS pending_information,
  count(m.scope_id) FILTER (WHERE status = 'Deferred') AS deferred
  FROM report_scopes s LEFT JOIN members m USING (scope_id) GROUP BY s.scope_id)
SELECT scope_id, metric, issues, issues > 0 AND metric NOT IN ('change_requests', 'retest') AS warn
FROM c UNPIVOT (issues FOR metric IN (undated, overdue, change_requests, retest, pending_information, deferred))"""
)

SCOPE_AGING_SUMMARY_SQL = (
    _SCOPED + """
SELECT *, breaches > 0 AS warn FROM (
SELECT s.scope_id, l.severity,
  (SELECT count(*) FROM members m WHERE m.scope_id = s.scope_id AND m.severity = l.severity
     AND is_active AND issue_type = 'Bug' AND bdays_open > l.limit_bdays) AS breaches
FROM report_scopes s, severity_limits l)"""
)

SCOPE_SEVERITY_BREAKDOWN_SQL = (
    _SCOPED + """
, rows AS (SELECT severity, display_order FROM severity_limits
           UNION ALL SELECT 'Unassigned', (SELECT max(display_order) + 1 FROM severity_limits)),
b AS (SELECT CASE WHEN severity IN (SELECT severity FROM severity_limits) THEN severity ELSE 'Unassigned' END AS bucket,
             * FROM members WHERE issue_type = 'Bug')
SELECT s.scope_id, r.severity, CAST(r.display_order AS INTEGER) AS display_order,
  (SELECT count(*) FROM b WHERE b.scope_id = s.scope_id AND b.bucket = r.severity AND created_date = DATE '2024-03-14') AS new_today,
  (SELECT count(*) FROM b WHERE b.scope_id = s.scope_id AND b.bucket = r.severity AND created_date = DATE '2024-03-14'
     AND status = 'Closed') AS resolved_today,
  (SELECT count(*) FROM b WHERE b.scope_id = s.scope_id AND b.bucket = r.severity AND status <> 'Closed') AS backlog
FROM report_scopes s, rows r"""
)

SCOPE_DUE_HISTOGRAM_SQL = (
    _with(ISSUES_CTE, SCOPE_MEMBERSHIP_CTE, DUE_BUCKETS) + """
SELECT s.scope_id, b.bucket, b.display_order,
  (SELECT count(*) FROM members m WHERE m.scope_id = s.scope_id AND m.is_active
     AND (m.scope_workstreams IS NULL OR list_has_any(string_split(m.workstream, ', '), m.scope_workstreams))
     AND m.planned_completion_date - DATE '2024-03-14' BETWEEN b.lo AND b.hi) AS issues
FROM report_scopes s, buckets b"""
)

SCOPE_CATEGORY_MATRIX_SQL = (
    _SCOPED + """
, cats AS (
  SELECT m.scope_id, coalesce(p.ws_group, 'Unassigned') AS ws_group,
    CAST(coalesce(p.group_order, (SELECT max(group_order) + 1 FROM process_groups)) AS INTEGER) AS group_order,
    contains(workstream, 'SAP Security') AS is_security,
    contains(lower(workstream), 'integration') AS is_integration,
    (lower(workstream) = 'data' OR (starts_with(lower(workstream), 'data -')
        AND NOT contains(lower(workstream), 'data - signavio'))) AS is_data
  FROM members m LEFT JOIN process_groups p USING (business_process_l1)
  WHERE is_active AND issue_type = 'Bug'),
g AS (SELECT scope_id, ws_group, group_order, count(*) FILTER (WHERE is_security) AS security,
  count(*) FILTER (WHERE is_integration) AS integration, count(*) FILTER (WHERE is_data) AS data,
  count(*) FILTER (WHERE NOT (is_security OR is_integration OR is_data)) AS functional FROM cats GROUP BY ALL),
t AS (SELECT * FROM g UNION ALL
  SELECT s.scope_id, 'Total', CAST((SELECT max(group_order) + 2 FROM process_groups) AS INTEGER),
    coalesce(sum(security), 0), coalesce(sum(integration), 0), coalesce(sum(data), 0), coalesce(sum(functional), 0)
  FROM report_scopes s LEFT JOIN g USING (scope_id) GROUP BY s.scope_id)
SELECT *, security + integration + data + functional AS total FROM t"""
)

SCOPE_DUE_BY_BUSINESS_DAY_SQL = (
    _with(ISSUES_CTE, SCOPE_MEMBERSHIP_CTE, BDAYS_CTE) + """
SELECT s.scope_id, b.position, b.bday, CASE WHEN b.position = 0 THEN 'Today' ELSE strftime(b.bday, '%A') END AS day_label,
  strftime(b.bday, '%b %d') AS date_label,
  (SELECT count(*) FROM members m WHERE m.scope_id = s.scope_id AND m.is_active
     AND (m.scope_workstreams IS NULL OR list_has_any(string_split(m.workstream, ', '), m.scope_workstreams))
     AND m.planned_completion_date = b.bday) AS issues
FROM report_scopes s, bdays b WHERE b.position < 4"""
)

SCOPE_TOP_WORKSTREAMS_BY_DATE_SQL = (
    _with(ISSUES_CTE, SCOPE_MEMBERSHIP_CTE, BDAYS_CTE) + """
, c AS (SELECT scope_id, planned_completion_date AS due_date, workstream, count(*) AS issues FROM members
        WHERE is_active AND planned_completion_date IN (SELECT bday FROM bdays)
          AND (scope_workstreams IS NULL OR list_has_any(string_split(workstream, ', '), scope_workstreams))
        GROUP BY ALL)
SELECT scope_id, due_date, CAST(rank AS INTEGER) AS rank, workstream, issues, day_total FROM (
  SELECT *, row_number() OVER (PARTITION BY scope_id, due_date ORDER BY issues DESC, workstream) AS rank,
         sum(issues) OVER (PARTITION BY scope_id, due_date) AS day_total FROM c) WHERE rank <= 5"""
)

OVERVIEW_METRICS_SQL = (
    _BASE + f"""
, k AS (SELECT {KPI_SELECT} FROM issues),
sev AS (
  SELECT CASE WHEN severity IN (SELECT severity FROM severity_limits) THEN severity ELSE 'Unassigned' END AS bucket,
         * EXCLUDE (severity) FROM issues WHERE issue_type = 'Bug'),
buckets AS (SELECT severity FROM severity_limits UNION ALL SELECT 'Unassigned')
SELECT 'kpi' AS section, 'all' AS item, measure, value
FROM k UNPIVOT (value FOR measure IN (new_today, new_yesterday, resolved_overall, resolved_today,
                                      resolved_yesterday, backlog_overall, backlog_today, backlog_yesterday))
UNION ALL
SELECT 'severity', b.severity, m.measure,
  (SELECT count(*) FROM sev WHERE sev.bucket = b.severity AND CASE m.measure
     WHEN 'new_today' THEN created_date = DATE '2024-03-14'
     WHEN 'resolved_today' THEN created_date = DATE '2024-03-14' AND status = 'Closed'
     ELSE status <> 'Closed' END)
FROM buckets b, (VALUES ('new_today'), ('resolved_today'), ('backlog')) m(measure)
UNION ALL
SELECT 'health', metric, 'issues', issues FROM (
  SELECT count(*) FILTER (WHERE is_active AND planned_completion_date IS NULL) AS undated,
         count(*) FILTER (WHERE is_overdue) AS overdue,
         count(*) FILTER (WHERE contains(defect_type, 'Change Request')) AS change_requests,
         count(*) FILTER (WHERE status = 'Retest') AS retest,
         count(*) FILTER (WHERE status = 'Pending Information') AS pending_information,
         count(*) FILTER (WHERE status = 'Deferred') AS deferred FROM issues)
  UNPIVOT (issues FOR metric IN (undated, overdue, change_requests, retest, pending_information, deferred))
UNION ALL
SELECT 'aging', l.severity, 'breaches',
  (SELECT count(*) FROM issues i WHERE i.severity = l.severity AND is_active AND issue_type = 'Bug'
     AND bdays_open > l.limit_bdays)
FROM severity_limits l"""
)

LOAD_BACKLOG_SNAPSHOTS_SQL = (
    _HIST + "SELECT snapshot_date, scope_id, backlog, written_at FROM history"
)

BACKLOG_DAY_OVER_DAY_SQL = (
    _HIST + """
SELECT h.scope_id, h.snapshot_date, h.backlog, p.backlog AS previous_backlog,
  CASE WHEN p.backlog IS NULL THEN 'none' WHEN h.backlog > p.backlog THEN 'up'
       WHEN h.backlog < p.backlog THEN 'down' ELSE 'flat' END AS direction,
  CASE WHEN p.backlog IS NULL OR h.backlog = p.backlog THEN 'neutral'
       WHEN h.backlog > p.backlog THEN 'bad' ELSE 'good' END AS verdict
FROM history h LEFT JOIN history p ON p.scope_id = h.scope_id AND p.snapshot_date = h.snapshot_date - 1"""
)

BACKLOG_VS_YESTERDAY_SQL = (
    _with(ISSUES_CTE, SCOPE_MEMBERSHIP_CTE, HISTORY_CTE) + """
SELECT s.scope_id, count(m.scope_id) FILTER (WHERE m.issue_type = 'Bug' AND m.status <> 'Closed') AS backlog,
  any_value(h.backlog) AS previous_backlog
FROM report_scopes s LEFT JOIN members m USING (scope_id)
LEFT JOIN history h ON h.scope_id = s.scope_id AND h.snapshot_date = DATE '2024-03-13'
GROUP BY s.scope_id"""
)

SCOPED_BACKLOG_SNAPSHOTS_SQL = (
    _SCOPED + """
SELECT s.scope_id, DATE '2024-03-14' AS snapshot_date,
  count(m.scope_id) FILTER (WHERE m.issue_type = 'Bug' AND m.status <> 'Closed') AS backlog
FROM report_scopes s LEFT JOIN members m USING (scope_id) GROUP BY s.scope_id"""
)

RECORD_BACKLOG_SNAPSHOT_SQL = (
    _with(ISSUES_CTE, HISTORY_CTE) + """
SELECT snapshot_date, scope_id, backlog FROM history
WHERE NOT (scope_id = 0 AND snapshot_date = DATE '2024-03-14')
UNION ALL
SELECT DATE '2024-03-14', 0, count(*) FILTER (WHERE issue_type = 'Bug' AND status <> 'Closed') FROM issues"""
)

KPI_TRENDS_SQL = (
    _with(ISSUES_CTE, HISTORY_CTE) + f"""
, k AS (SELECT {KPI_SELECT} FROM issues),
l AS (
  SELECT 'new' AS metric, new_today AS current, new_yesterday AS previous, false AS up_good FROM k
  UNION ALL SELECT 'resolved', resolved_today, resolved_yesterday, true FROM k
  UNION ALL SELECT 'backlog', backlog_overall,
    (SELECT backlog FROM history WHERE scope_id = 0 AND snapshot_date = DATE '2024-03-13'), false FROM k)
SELECT metric, current, previous,
  CASE WHEN previous IS NULL THEN 'none' WHEN current > previous THEN 'up'
       WHEN current < previous THEN 'down' ELSE 'flat' END AS direction,
  CASE WHEN previous IS NULL OR current = previous THEN 'neutral'
       WHEN (current > previous) = up_good THEN 'good' ELSE 'bad' END AS verdict
FROM l"""
)

VALIDATE_ISSUE_ROWS_SQL = (
    """
WITH k AS (SELECT issue_key, count(*) AS n FROM issue_rows GROUP BY issue_key),
p AS (
  SELECT r.issue_key, list_sort(list_filter([
    CASE WHEN r.issue_key = '' THEN 'empty_key' END,
    CASE WHEN k.n > 1 THEN 'repeated_key' END,
    CASE WHEN r.created_date <> '' AND NOT coalesce(regexp_full_match(r.created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND try_cast(r.created_date AS DATE) IS NOT NULL, false) THEN 'bad_created' END,
    CASE WHEN r.created_date = '' THEN 'missing_created' END,
    CASE WHEN regexp_full_match(r.created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND try_cast(r.created_date AS DATE) > DATE '2024-03-14' THEN 'future_created' END,
    CASE WHEN r.planned_completion_date IS NOT NULL AND r.planned_completion_date NOT IN ('', 'Unassigned')
              AND NOT coalesce(regexp_full_match(r.planned_completion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_cast(r.planned_completion_date AS DATE) IS NOT NULL, false) THEN 'bad_due' END,
    CASE WHEN r.issue_key IS NULL OR r.assignee IS NULL OR r.priority IS NULL OR r.status IS NULL
              OR r.issue_type IS NULL OR r.created_date IS NULL OR r.workstream IS NULL OR r.defect_type IS NULL
              OR r.planned_completion_date IS NULL OR r.business_process_l1 IS NULL OR r.responsible_org IS NULL
              OR r.pre_test IS NULL OR r.stage_found IS NULL OR r.severity IS NULL OR r.regions_impacted IS NULL
         THEN 'null_label' END], lambda x: x IS NOT NULL)) AS problems
  FROM issue_rows r LEFT JOIN k USING (issue_key))
SELECT issue_key, problems FROM p WHERE len(problems) > 0"""
)

PREPARE_ISSUE_ROWS_SQL = (
    _BASE + """
SELECT issue_key, summary, assignee, priority, status, issue_type, created_date, workstream, defect_type,
  planned_completion_date, business_process_l1, responsible_org, pre_test, stage_found, severity,
  regions_impacted, is_active, is_overdue
FROM issues"""
)

# Row counts of the eight published tables for scope 0 (which selects all).
EXPORT_DAILY_REPORT_SQL = (
    _CAT + """
, counts AS (
  SELECT 'kpis' AS table_name, 1 AS row_count
  UNION ALL SELECT 'severity', (SELECT count(*) + 1 FROM severity_limits)
  UNION ALL SELECT 'critical', (SELECT count(*) FROM issues WHERE is_active AND issue_type = 'Bug'
                                 AND severity = 'Critical')
  UNION ALL SELECT 'health', 6
  UNION ALL SELECT 'aging', (SELECT count(*) FROM severity_limits)
  UNION ALL SELECT 'due_by_day', 4
  UNION ALL SELECT 'due_buckets', 6
  UNION ALL SELECT 'categories', (SELECT count(DISTINCT ws_group) + 1 FROM cats))
SELECT table_name, DATE '2024-03-14' AS as_of, CAST(0 AS BIGINT) AS scope_id, CAST(row_count AS BIGINT) AS row_count
FROM counts"""
)

SCOPE_WORKSTREAM_OPTIONS_SQL = (
    _SCOPED + """
SELECT DISTINCT scope_id, workstream FROM (
  SELECT scope_id, unnest(string_split(workstream, ', ')) AS workstream FROM members WHERE is_active)
WHERE workstream NOT IN ('', 'Unassigned')"""
)

PROJECT_HEALTH_SUMMARY_SQL = (
    _BASE + """
, c AS (SELECT split_part(issue_key, '-', 1) AS project,
  count(*) FILTER (WHERE is_active AND planned_completion_date IS NULL) AS undated,
  count(*) FILTER (WHERE is_overdue) AS overdue,
  count(*) FILTER (WHERE contains(defect_type, 'Change Request')) AS change_requests,
  count(*) FILTER (WHERE status = 'Retest') AS retest,
  count(*) FILTER (WHERE status = 'Pending Information') AS pending_information,
  count(*) FILTER (WHERE status = 'Deferred') AS deferred
  FROM issues GROUP BY 1)
SELECT project, metric, issues, issues > 0 AND metric NOT IN ('change_requests', 'retest') AS warn
FROM c UNPIVOT (issues FOR metric IN (undated, overdue, change_requests, retest, pending_information, deferred))"""
)

SCOPE_KPI_TRENDS_SQL = (
    _with(ISSUES_CTE, SCOPE_MEMBERSHIP_CTE, HISTORY_CTE) + f"""
, k AS (SELECT s.scope_id, {KPI_SELECT.replace("count(*) FILTER", "count(m.scope_id) FILTER")}
        FROM report_scopes s LEFT JOIN members m USING (scope_id) GROUP BY s.scope_id),
l AS (
  SELECT scope_id, 'new' AS metric, new_today AS current, new_yesterday AS previous, false AS up_good FROM k
  UNION ALL SELECT scope_id, 'resolved', resolved_today, resolved_yesterday, true FROM k
  UNION ALL SELECT k.scope_id, 'backlog', backlog_overall, h.backlog, false FROM k
    LEFT JOIN history h ON h.scope_id = k.scope_id AND h.snapshot_date = DATE '2024-03-13')
SELECT scope_id, metric, current, previous,
  CASE WHEN previous IS NULL THEN 'none' WHEN current > previous THEN 'up'
       WHEN current < previous THEN 'down' ELSE 'flat' END AS direction,
  CASE WHEN previous IS NULL OR current = previous THEN 'neutral'
       WHEN (current > previous) = up_good THEN 'good' ELSE 'bad' END AS verdict
FROM l"""
)


def sql_statements() -> dict[str, str]:
    """Report name -> DuckDB SQL stating its expected result."""
    return {
        "scope_kpi_trends": SCOPE_KPI_TRENDS_SQL,
        "scope_workstream_options": SCOPE_WORKSTREAM_OPTIONS_SQL,
        "project_health_summary": PROJECT_HEALTH_SUMMARY_SQL,
        "prepare_issue_rows": PREPARE_ISSUE_ROWS_SQL,
        "export_daily_report": EXPORT_DAILY_REPORT_SQL,
        "filter_regions": FILTER_REGIONS_SQL,
        "filter_orgs": FILTER_ORGS_SQL,
        "filter_statuses": FILTER_STATUSES_SQL,
        "filter_workstreams": FILTER_WORKSTREAMS_SQL,
        "active_issues": ACTIVE_ISSUES_SQL,
        "open_bugs": OPEN_BUGS_SQL,
        "undated_issues": UNDATED_ISSUES_SQL,
        "overdue_issues": OVERDUE_ISSUES_SQL,
        "change_requests": CHANGE_REQUESTS_SQL,
        "status_queue": STATUS_QUEUE_SQL,
        "severity_backlog": SEVERITY_BACKLOG_SQL,
        "due_bucket_details": DUE_BUCKET_DETAILS_SQL,
        "scope_issues": SCOPE_ISSUES_SQL,
        "scoped_issue_view": SCOPED_ISSUE_VIEW_SQL,
        "normalize_org": NORMALIZE_ORG_SQL,
        "calendar_age": CALENDAR_AGE_SQL,
        "business_age": BUSINESS_AGE_SQL,
        "days_until_due": DAYS_UNTIL_DUE_SQL,
        "severity_bucket": SEVERITY_BUCKET_SQL,
        "process_group": PROCESS_GROUP_SQL,
        "classify_workstream": CLASSIFY_WORKSTREAM_SQL,
        "issue_details": ISSUE_DETAILS_SQL,
        "issue_links": ISSUE_LINKS_SQL,
        "daily_kpis": DAILY_KPIS_SQL,
        "severity_breakdown": SEVERITY_BREAKDOWN_SQL,
        "health_summary": HEALTH_SUMMARY_SQL,
        "aging_breaches": AGING_BREACHES_SQL,
        "aging_summary": AGING_SUMMARY_SQL,
        "critical_defects": CRITICAL_DEFECTS_SQL,
        "newest_issues": NEWEST_ISSUES_SQL,
        "upcoming_issues": UPCOMING_ISSUES_SQL,
        "due_by_business_day": DUE_BY_BUSINESS_DAY_SQL,
        "due_date_totals": DUE_DATE_TOTALS_SQL,
        "due_histogram": DUE_HISTOGRAM_SQL,
        "top_workstreams_by_date": TOP_WORKSTREAMS_BY_DATE_SQL,
        "region_options": REGION_OPTIONS_SQL,
        "label_options": LABEL_OPTIONS_SQL,
        "workstream_options": WORKSTREAM_OPTIONS_SQL,
        "age_matrix": AGE_MATRIX_SQL,
        "category_matrix": CATEGORY_MATRIX_SQL,
        "project_daily_kpis": PROJECT_DAILY_KPIS_SQL,
        "project_aging_summary": PROJECT_AGING_SUMMARY_SQL,
        "scope_daily_kpis": SCOPE_DAILY_KPIS_SQL,
        "scope_health_summary": SCOPE_HEALTH_SUMMARY_SQL,
        "scope_aging_summary": SCOPE_AGING_SUMMARY_SQL,
        "scope_severity_breakdown": SCOPE_SEVERITY_BREAKDOWN_SQL,
        "scope_due_histogram": SCOPE_DUE_HISTOGRAM_SQL,
        "scope_category_matrix": SCOPE_CATEGORY_MATRIX_SQL,
        "scope_due_by_business_day": SCOPE_DUE_BY_BUSINESS_DAY_SQL,
        "scope_top_workstreams_by_date": SCOPE_TOP_WORKSTREAMS_BY_DATE_SQL,
        "overview_metrics": OVERVIEW_METRICS_SQL,
        "load_backlog_snapshots": LOAD_BACKLOG_SNAPSHOTS_SQL,
        "backlog_day_over_day": BACKLOG_DAY_OVER_DAY_SQL,
        "backlog_vs_yesterday": BACKLOG_VS_YESTERDAY_SQL,
        "scoped_backlog_snapshots": SCOPED_BACKLOG_SNAPSHOTS_SQL,
        "record_backlog_snapshot": RECORD_BACKLOG_SNAPSHOT_SQL,
        "kpi_trends": KPI_TRENDS_SQL,
        "validate_issue_rows": VALIDATE_ISSUE_ROWS_SQL,
    }
