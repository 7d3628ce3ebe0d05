"""Reports on small hand-built issue rows: boundaries, overlaps, empty input."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from defectlens.operators import enrich, filters, history, matrices, overview, prepare, schedule
from defectlens.operators import scope_reports
from defectlens.operators.scopes import apply_scope, scope_row
from defectlens.plans import jobs
from defectlens.sources import tables
from defectlens.sources.tables import ISSUE_ROWS_SCHEMA, REPORT_SCOPES_SCHEMA
from tests.helpers import rows_of

AS_OF = dt.date(2024, 1, 25)
COLS = [c.split()[0] for c in ISSUE_ROWS_SCHEMA.split(", ")]


def raw(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(COLS, "Unassigned")
        base.update({"summary": "s", "status": "Open", "issue_type": "Bug", "created_date": "2024-01-25",
                     "planned_completion_date": "Unassigned", "severity": "Critical"})
        base.update(r)
        full.append(tuple(base[c] for c in COLS))
    return spark.createDataFrame(full, ISSUE_ROWS_SCHEMA)


@pytest.fixture(scope="module")
def limits(spark):
    return spark.createDataFrame([("Critical", 1, 1), ("High", 2, 2), ("Medium", 4, 3), ("Low", 8, 4)],
                                 "severity STRING, limit_bdays INT, display_order INT")


@pytest.fixture(scope="module")
def groups(spark):
    return spark.createDataFrame([("Order to Cash", "Order", 1), ("Record to Report", "Finance", 2)],
                                 "business_process_l1 STRING, ws_group STRING, group_order INT")


def test_prepare_keeps_text_and_fills_labels(spark):
    df = raw(spark, [{"issue_key": "A-1", "status": "closed", "workstream": None, "summary": None,
                      "planned_completion_date": "2024-01-24", "responsible_org": " Kestrel x"}])
    row = prepare.prepare_issue_rows(df, AS_OF).first()
    assert row.workstream == "Unassigned" and row.summary is None
    assert row.is_active and row.is_overdue and row.responsible_org == " Kestrel x"


def test_overdue_boundary(spark):
    df = raw(spark, [{"issue_key": "A-1", "planned_completion_date": "2024-01-25"},
                     {"issue_key": "A-2", "planned_completion_date": "2024-01-24", "status": "Closed"}])
    assert [r.is_overdue for r in prepare.prepare_issue_rows(df, AS_OF).collect()] == [False, False]


def test_aging_breaches_boundaries(spark, limits):
    df = prepare.prepare_issue_rows(raw(spark, [
        {"issue_key": "A-1", "created_date": "2024-01-24", "severity": "Critical"},
        {"issue_key": "A-2", "created_date": "2024-01-23", "severity": "Critical"},
        {"issue_key": "A-3", "created_date": "2024-01-23", "severity": "High"},
        {"issue_key": "A-4", "created_date": "2024-01-12", "severity": "Low"},
        {"issue_key": "A-5", "created_date": "2024-01-15", "severity": "Low"},
        {"issue_key": "A-6", "created_date": "2023-01-01", "severity": "critical"},
        {"issue_key": "A-7", "created_date": "", "severity": "Critical"},
    ]), AS_OF)
    got = sorted(r.issue_key for r in overview.aging_breaches(df, limits, AS_OF).collect())
    assert got == ["A-2", "A-4"]
    summary = {r.severity: r.breaches for r in overview.aging_summary(df, limits, AS_OF).collect()}
    assert summary == {"Critical": 1, "High": 0, "Medium": 0, "Low": 1}


def test_empty_input_gives_zero_rows_of_fixed_reports(spark, limits, groups):
    df = prepare.prepare_issue_rows(raw(spark, []), AS_OF)
    assert overview.daily_kpis(df, AS_OF).collect()[0].asDict() == dict.fromkeys(overview.KPI_COLUMNS, 0)
    assert len(overview.severity_breakdown(df, limits, AS_OF).collect()) == 5
    assert [r.issues for r in overview.health_summary(df).collect()] == [0] * 6
    assert [r.issues for r in schedule.due_histogram(df, AS_OF).collect()] == [0] * 6
    assert [r.issues for r in schedule.due_by_business_day(df, AS_OF).collect()] == [0] * 4
    cm = matrices.category_matrix(df, groups).collect()
    assert [(r.ws_group, r.total, r.group_order) for r in cm] == [("Total", 0, 4)]
    am = matrices.age_matrix(df, groups, AS_OF).collect()
    assert sorted((r.category, r.ws_group, r.total) for r in am) == sorted(
        (c, "Total", 0) for c in ("Security", "Integration", "Data", "Functional"))


def test_categories_overlap_and_order(spark, groups):
    labels = {"A-1": "SAP Security", "A-2": "EDI integration", "A-3": "SAP Security, Integration",
              "A-4": "Data", "A-5": "Data - Migration", "A-6": "Data - Migration, Integration",
              "A-7": "sap security", "A-8": "Data - Signavio", "A-9": "Data, Finance", "A-10": "Unassigned",
              "A-11": "Data - Migration, Finance", "A-12": "Finance, Data"}
    df = prepare.prepare_issue_rows(raw(spark, [{"issue_key": k, "workstream": v} for k, v in labels.items()]),
                                    AS_OF)
    got = {}
    for r in matrices.classify_workstream(df).collect():
        got.setdefault(r.issue_key, set()).add(r.category)
    assert got == {"A-1": {"Security"}, "A-2": {"Integration"}, "A-3": {"Security", "Integration"},
                   "A-4": {"Data"}, "A-5": {"Data"}, "A-6": {"Integration", "Data"}, "A-7": {"Functional"},
                   "A-8": {"Functional"}, "A-9": {"Functional"}, "A-10": {"Functional"},
                   "A-11": {"Data"}, "A-12": {"Functional"}}
    total = [r for r in matrices.category_matrix(df, groups).collect() if r.ws_group == "Total"][0]
    assert (total.security, total.integration, total.data, total.functional, total.total) == (2, 3, 4, 5, 14)


def test_due_buckets_and_cap(spark):
    days = {"A-1": -1, "A-2": 0, "A-3": 4, "A-4": 5, "A-5": 24, "A-6": 25, "A-7": 9999, "A-8": 10000}
    df = prepare.prepare_issue_rows(raw(spark, [
        {"issue_key": k, "planned_completion_date": (AS_OF + dt.timedelta(d)).isoformat()}
        for k, d in days.items()]), AS_OF)
    got = {r.issue_key: r.bucket for r in filters.due_bucket_details(df, AS_OF).collect()}
    assert got == {"A-2": "0–4 days", "A-3": "0–4 days", "A-4": "5–9 days", "A-5": "20–24 days",
                   "A-6": "25+ days", "A-7": "25+ days"}
    hist = [r.issues for r in schedule.due_histogram(df, AS_OF).orderBy("display_order").collect()]
    assert hist == [2, 1, 0, 0, 1, 2]


def test_calendar_from_a_weekend(spark):
    cal = schedule.business_calendar(spark, dt.date(2024, 1, 27), 4).collect()
    assert [(r.position, r.bday, r.day_label) for r in cal] == [
        (0, dt.date(2024, 1, 29), "Today"), (1, dt.date(2024, 1, 30), "Tuesday"),
        (2, dt.date(2024, 1, 31), "Wednesday"), (3, dt.date(2024, 2, 1), "Thursday")]
    assert cal[0].date_label == "Jan 29"


def test_top_workstreams_ties_by_name(spark):
    rows = [{"issue_key": f"A-{i}", "workstream": ws, "planned_completion_date": "2024-01-26"}
            for i, ws in enumerate(["b", "a", "c", "c", "d", "e", "f", "g"])]
    df = prepare.prepare_issue_rows(raw(spark, rows), AS_OF)
    got = [(r.rank, r.workstream, r.issues, r.day_total)
           for r in schedule.top_workstreams_by_date(df, AS_OF).orderBy("rank").collect()]
    assert got == [(1, "c", 2, 8), (2, "a", 1, 8), (3, "b", 1, 8), (4, "d", 1, 8), (5, "e", 1, 8)]


def test_org_prefix_longest_wins(spark):
    rules = spark.createDataFrame([("kestrel", "Kestrel"), ("kestrel delivery", "KD")],
                                  "prefix STRING, display_name STRING")
    df = prepare.prepare_issue_rows(raw(spark, [
        {"issue_key": "A-1", "responsible_org": "KESTREL Offshore"},
        {"issue_key": "A-2", "responsible_org": "Kestrel Delivery"},
        {"issue_key": "A-3", "responsible_org": " Kestrel Delivery"},
        {"issue_key": "A-4", "responsible_org": None}]), AS_OF)
    got = [r.org_display for r in enrich.normalize_org(df, rules).collect()]
    assert got == ["Kestrel", "KD", " Kestrel Delivery", "Unassigned"]


def _scopes(spark, rows):
    return spark.createDataFrame(
        [(i, "s", p, r, o, s, x, w, dt.datetime(2024, 1, 1)) for i, p, r, o, s, x, w in rows],
        REPORT_SCOPES_SCHEMA)


def test_all_scopes_equal_one_scope_at_a_time(spark):
    org_rules = spark.createDataFrame([("kestrel", "Kestrel")], "prefix STRING, display_name STRING")
    issue_rows = raw(spark, [
        {"issue_key": "HUB-1", "regions_impacted": "NA, LA", "status": "Open", "responsible_org": "kestrel a"},
        {"issue_key": "HUB-2", "regions_impacted": "MENA", "status": "Closed"},
        {"issue_key": "HUB-2", "regions_impacted": "MENA", "status": "Closed"},
        {"issue_key": "HUBX-3", "regions_impacted": "na", "status": "Retest"},
        {"issue_key": "PAY-4", "regions_impacted": "NA", "status": "Deferred", "issue_type": "Task"},
        {"issue_key": "PAY-5", "regions_impacted": "Global, NA", "status": "Open", "created_date": "2024-01-24"},
    ])
    issues = enrich.normalize_org(prepare.prepare_issue_rows(issue_rows, AS_OF), org_rules)
    scopes = _scopes(spark, [
        (0, None, None, None, None, None, None),
        (1, "HUB", ["NA", None, "LA"], None, None, None, None),
        (2, None, ["NA"], None, ["Closed", "Deferred"], True, None),
        (3, None, [], ["Kestrel"], ["Open"], False, []),
        (4, "PAY", None, None, [None], True, None),
        (5, "NONE", None, None, None, None, None),
    ])
    every = {r.scope_id: r.asDict() for r in scope_reports.scope_daily_kpis(issues, scopes, AS_OF).collect()}
    for sid in range(6):
        one = overview.daily_kpis(apply_scope(issues, scope_row(scopes, sid)), AS_OF).first().asDict()
        assert {k: every[sid][k] for k in one} == one, sid
    backlog = {r.scope_id: r.backlog for r in scope_reports.scope_backlogs(issues, scopes).collect()}
    assert backlog == {0: 3, 1: 1, 2: 2, 3: 1, 4: 1, 5: 0}


def test_unknown_scope_is_an_error(spark):
    with pytest.raises(ValueError):
        scope_row(_scopes(spark, [(0, None, None, None, None, None, None)]), 7)


def test_day_over_day_does_not_bridge_gaps(spark):
    hist = spark.createDataFrame([
        (dt.date(2024, 1, 22), 0, 40), (dt.date(2024, 1, 24), 0, 40), (dt.date(2024, 1, 25), 0, 42),
        (dt.date(2024, 1, 26), 0, 39), (dt.date(2024, 1, 27), 0, 39)],
        "snapshot_date DATE, scope_id BIGINT, backlog BIGINT")
    got = [(r.snapshot_date.day, r.previous_backlog, r.direction, r.verdict)
           for r in history.backlog_day_over_day(hist).orderBy("snapshot_date").collect()]
    assert got == [(22, None, "none", "neutral"), (24, None, "none", "neutral"), (25, 40, "up", "bad"),
                   (26, 42, "down", "good"), (27, 39, "flat", "neutral")]


def test_positions_are_dense_and_ordered(spark):
    rows = [{"issue_key": f"K-{i % 97}", "created_date": f"2024-01-{1 + i % 28:02d}", "status": s}
            for i in range(600) for s in ("Open", "Closed")]
    rows += [{"issue_key": "K-1", "created_date": ""}] * 3
    df = prepare.prepare_issue_rows(raw(spark, rows), AS_OF)
    got = overview.newest_issues(df).collect()
    assert sorted(r.position for r in got) == list(range(1, len(rows) + 1))
    ordered = [(r.created_date, r.issue_key, r.status) for r in sorted(got, key=lambda r: r.position)]
    key = [((0, -x[0].toordinal()) if x[0] else (1, 0), x[1], x[2]) for x in ordered]
    assert key == sorted(key)


def test_many_identical_rows_spread_and_stay_adjacent(spark):
    copies = [{"issue_key": "K-1", "created_date": "2024-01-10", "status": "Open"}] * 400
    others = [{"issue_key": f"K-{i}", "created_date": "2024-01-10", "status": "Open"} for i in range(2, 40)]
    df = prepare.prepare_issue_rows(raw(spark, copies + others), AS_OF)
    got = sorted(overview.newest_issues(df).collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, len(got) + 1))
    keys = [r.issue_key for r in got]
    first = keys.index("K-1")
    assert keys[first:first + 400] == ["K-1"] * 400
    copies_only = df.filter(F.col("issue_key") == "K-1")
    ranged = copies_only.repartitionByRange(8, F.col("issue_key"), F.monotonically_increasing_id())
    assert ranged.groupBy(F.spark_partition_id()).count().count() > 1


def test_scope_projects_need_the_hyphen(spark):
    org_rules = spark.createDataFrame([("kestrel", "Kestrel")], "prefix STRING, display_name STRING")
    keys = ["HUB", "HUB-1", "HUB-X-2", "", "-5", "HUBX-3", "hub-4"]
    issues = enrich.normalize_org(prepare.prepare_issue_rows(
        raw(spark, [{"issue_key": k} for k in keys]), AS_OF), org_rules)
    scopes = _scopes(spark, [(0, None, None, None, None, None, None), (1, "HUB", None, None, None, None, None),
                             (2, "", None, None, None, None, None), (3, "HUBX", None, None, None, None, None)])
    every = {r.scope_id: r.backlog for r in scope_reports.scope_backlogs(issues, scopes).collect()}
    one = {sid: apply_scope(issues, scope_row(scopes, sid)).count() for sid in range(4)}
    assert every == one == {0: 7, 1: 2, 2: 1, 3: 1}


def test_reports_take_any_number_of_severities(spark, sf0001):
    issues = jobs.prepared_issues(spark, sf0001)
    limits, scopes = tables.severity_limits(spark, sf0001), tables.report_scopes(spark, sf0001).limit(2)
    more = limits.union(spark.range(10_001).selectExpr("concat('S', id) AS severity", "5 AS limit_bdays", "CAST(id + 100 AS INT) AS display_order")
                        .select(limits.columns))
    named = jobs.issues_with_org(spark, sf0001)
    for report, per_severity in ((lambda x: overview.overview_metrics(issues, x), 4),
                                 (lambda x: scope_reports.scope_severity_breakdown(named, scopes, x).drop("display_order"), 2),
                                 (lambda x: scope_reports.scope_aging_summary(named, scopes, x), 2)):
        few, many = rows_of(report(limits)), rows_of(report(more))
        assert not few - many and (many - few).total() == 10_001 * per_severity


def test_problem_rows_join_on_codes_alone(spark):
    rows = raw(spark, [
        {"issue_key": "A-1"}, {"issue_key": "A-1"}, {"issue_key": "A-2"}, {"issue_key": "A-3", "summary": None},
        {"issue_key": "", "created_date": ""}, {"issue_key": "", "created_date": "2024-02-30", "severity": None},
        {"issue_key": "A-4", "created_date": "2024-01-26", "planned_completion_date": "soon"},
        {"issue_key": "A-5", "planned_completion_date": None}, {"issue_key": None}, {"issue_key": None}])
    flagged = prepare.validate_issue_rows(rows, AS_OF)
    assert rows_of(flagged) == Counter([
        ("A-1", ("repeated_key",)), ("A-1", ("repeated_key",)), ("", ("empty_key", "missing_created", "repeated_key")),
        ("", ("bad_created", "empty_key", "null_label", "repeated_key")), ("A-4", ("bad_due", "future_created")),
        ("A-5", ("null_label",)), (None, ("null_label",)), (None, ("null_label",))])
    node = flagged._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().head()
    assert node.left().output().length() == 2
