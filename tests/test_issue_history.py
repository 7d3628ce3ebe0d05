"""Reports over the issues' history, against plain-Python versions that go
through one issue, one day or one age at a time."""

from __future__ import annotations

import datetime as dt
import os
import statistics
from collections import Counter, defaultdict

import pytest

from defectlens.operators import changes, ingest, observations, survival
from defectlens.plans import jobs
from defectlens.session import new_run_dir
from defectlens.settings import DEFAULT_RULES
from defectlens.sources import tables
from defectlens.sources.issue_history import IssueHistoryStore
from defectlens.sources.snapshots import load_history
from tests import brute_force as bf
from tests.conftest import data_root
from tests.helpers import diff, rows_of

NAMES = ("extract_id", "page_id", "issue_key", "summary", "assignee", "priority", "status", "issue_type", "created_date", "workstream",
         "defect_type", "planned_completion_date", "business_process_l1", "responsible_org", "pre_test", "stage_found", "severity",
         "regions_impacted", "is_active")
VERSIONED = ("status", "assignee", "severity", "responsible_org", "workstream", "planned_completion_date")
AS_OF = dt.date(2024, 3, 14)


def observed(pages: list[dict]) -> dict[str, dict[dt.date, dict]]:
    """Per issue and extract date, the row that counts."""
    dates, best = bf.extract_dates(pages), {}
    for p in bf.distinct_pages(pages):
        for pos, row in enumerate(bf.ingested([p])):
            r = dict(zip(NAMES, row))
            if r["issue_key"]:
                slot, order = (r["issue_key"], dates[p["extract_id"]]), (p["extract_id"], p["fetched_at"], p["page_id"], pos)
                if slot not in best or best[slot][0] < order:
                    best[slot] = (order, r)
    out = defaultdict(dict)
    for (key, day), (_, r) in sorted(best.items(), key=lambda x: x[0]):
        out[key][day] = r
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request):
    folder = f"{data_root()}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    pages = bf.load_pages(folder)
    return folder, observed(pages), min(bf.extract_dates(pages).values())


def versions(issues) -> Counter:
    out = Counter()
    for key, days in issues.items():
        starts = []
        for day, r in days.items():
            values = tuple(r[c] for c in VERSIONED)
            if not starts or starts[-1][1] != values:
                starts.append((day, values))
        for i, (day, values) in enumerate(starts):
            until = starts[i + 1][0] if i + 1 < len(starts) else None
            out[(key, i + 1, *values, day, until, until is None)] += 1
    return out


def display(folder: str, org: str) -> str:
    import pyarrow.parquet as pq
    rules = pq.read_table(f"{folder}/org_rules.parquet").to_pylist()
    return next((r["display_name"] for r in rules if org.lower().startswith(r["prefix"].lower())), org)


def last_run(days: dict) -> dt.date:
    dates = list(days)
    start = dates[-1]
    for d in reversed(dates):
        if days[d]["status"] != days[dates[-1]]["status"]:
            break
        start = d
    return start


def test_issue_history(spark, landed):
    folder, issues, _ = landed
    found, expected = rows_of(jobs.issue_history(spark, folder)), versions(issues)
    assert found == expected, diff(found, expected)


def test_current_versions_agree_with_the_merged_state(spark, landed):
    folder = landed[0]
    current = rows_of(jobs.issue_history(spark, folder).filter("is_current").select("issue_key", *VERSIONED))
    assert current == rows_of(jobs.merge_current_issues(spark, folder).select("issue_key", *VERSIONED))


def test_extracts_can_be_merged_in_any_order_and_twice(spark, landed):
    folder, issues, _ = landed
    pages = tables.issue_pages(spark, folder)
    dates = ingest.extract_dates(pages)
    ids = sorted(r[0] for r in dates.select("extract_id").collect())
    store = IssueHistoryStore(spark, new_run_dir(spark, "merge-order"))
    assert store.versions().count() == 0
    for group in (ids[1::3], ids[::3], ids[2::3], ids[1::3]):  # late ones, then the first group again
        store.merge(ingest.current_state_candidates(pages.filter(pages.extract_id.isin(group)), DEFAULT_RULES, dates))
    found, expected = rows_of(store.versions()), versions(issues)
    assert found == expected, diff(found, expected)


def test_status_waiting_times(spark, landed):
    folder, issues, _ = landed
    for as_of in (AS_OF, dt.date(2024, 3, 1)):
        groups = defaultdict(list)
        for all_days in issues.values():
            days = {d: r for d, r in all_days.items() if d <= as_of}
            if days and (latest := days[max(days)])["is_active"]:
                start = last_run(days)
                groups[display(folder, latest["responsible_org"]), latest["status"]].append(((as_of - start).days, start == min(days)))
        expected = Counter((*g, len(x), statistics.median(d for d, _ in x), max(d for d, _ in x), sum(u for _, u in x)) for g, x in groups.items())
        found = rows_of(jobs.status_waiting_times(spark, folder, as_of))
        assert found == expected, diff(found, expected)


def test_due_date_reliability(spark, landed):
    folder, issues, first = landed
    groups = defaultdict(list)
    for days in issues.values():
        latest = days[max(days)]
        seen = any(r["status"] != "Closed" for r in days.values()) or (latest["created_date"] or first) > first
        if latest["status"] == "Closed" and seen:
            due = latest["planned_completion_date"]
            dues = [r["planned_completion_date"] for r in days.values() if r["planned_completion_date"]]
            groups[display(folder, latest["responsible_org"])].append((last_run(days), due, bool(due and due > dues[0])))
    expected = {}
    for org, x in groups.items():
        late = [(c - d).days for c, d, _ in x if d and c > d]
        expected[org] = (len(x), sum(1 for c, d, _ in x if d and c <= d), len(late), sum(1 for _, d, _ in x if not d), sum(p for *_, p in x),
                         pytest.approx(sum(late) / len(late)) if late else None)
    found = {r[0]: tuple(r[1:]) for r in jobs.due_date_reliability(spark, folder).collect()}
    assert found == expected


def closing_curve(issues, first: dt.date, as_of: dt.date = AS_OF) -> dict:
    bugs = defaultdict(list)
    for all_days in issues.values():
        days = {d: r for d, r in all_days.items() if d <= as_of}
        if not days or (latest := days[max(days)])["issue_type"] != "Bug" or not (created := latest["created_date"]):
            continue
        end = next((d for d, r in days.items() if not r["is_active"]), max(days))
        bucket = latest["severity"] if latest["severity"] in ("Critical", "High", "Medium", "Low") else "Unassigned"
        bugs[bucket].append((-1 if created > first else (min(days) - created).days, (end - created).days, days[end]["status"] == "Closed"))
    out = {}
    for bucket, watched in bugs.items():
        share = 1.0
        for age in sorted({e for b, e, closed in watched if closed and b < e}):
            at_risk = sum(b < age <= e for b, e, _ in watched)
            closed = sum(b < age == e and c for b, e, c in watched)
            share *= 1 - closed / at_risk
            out[bucket, age] = (at_risk, closed, pytest.approx(share, abs=1e-12))
    return out


def test_bug_closing_curve(spark, landed):
    folder, issues, first = landed
    rows = jobs.bug_closing_curve(spark, folder).collect()
    assert {(r.severity, r.age_days): (r.at_risk, r.closed, r.open_share) for r in rows} == closing_curve(issues, first)


def test_due_date_risk(spark, landed):
    folder, issues, first = landed
    for as_of in (AS_OF, dt.date(2024, 3, 5)):
        curve = {k: v[2].expected for k, v in closing_curve(issues, first, as_of).items()}

        def share(bucket: str, age: int) -> float:
            ages = [a for b, a in curve if b == bucket and a <= age]
            return curve[bucket, max(ages)] if ages else 1.0

        expected = {}
        for key, all_days in issues.items():
            days = [d for d in all_days if d <= as_of]
            r = all_days[max(days)] if days else None
            if not r or r["issue_type"] != "Bug" or not r["is_active"] or not r["created_date"] or (r["planned_completion_date"] or dt.date.min) < as_of:
                continue
            bucket = r["severity"] if r["severity"] in ("Critical", "High", "Medium", "Low") else "Unassigned"
            now = share(bucket, (as_of - r["created_date"]).days)
            later = share(bucket, (r["planned_completion_date"] - r["created_date"]).days)
            expected[key] = (bucket, r["planned_completion_date"], pytest.approx(later / now) if now else None)
        found = {r[0]: tuple(r[1:]) for r in jobs.due_date_risk(spark, folder, as_of).collect()}
        assert found == expected


def timeline(folder: str, issues, days: list[dt.date]) -> dict:
    """Each scope's backlog on each day, by looking at every issue every day."""
    import pyarrow.parquet as pq
    out = {}
    for s in pq.read_table(f"{folder}/report_scopes.parquet").to_pylist():
        regions, orgs, statuses = ([x for x in s[c] or [] if x is not None] for c in ("regions", "orgs", "statuses"))
        before: set[str] = set()
        for day in days:
            now = set()
            for key, seen in issues.items():
                past = [d for d in seen if d <= day]
                r = seen[max(past)] if past else None
                if (r and r["issue_type"] == "Bug" and r["status"] != "Closed" and (s["project"] is None or key.startswith(s["project"] + "-"))
                        and (not regions or set(regions) & set(r["regions_impacted"].split(", ")))
                        and (not orgs or display(folder, r["responsible_org"]) in orgs)
                        and (not statuses or (r["status"] in statuses) != bool(s["exclude_statuses"]))):
                    now.add(key)
            out[s["scope_id"], day] = (len(now), len(now - before), len(before - now))
            before = now
    return out


def test_backlog_timeline_and_repaired_history(spark, landed, monkeypatch):
    import functools

    import tests.test_issue_history as here
    monkeypatch.setattr(here, "display", functools.cache(display))
    folder, issues, first = landed
    dates = set(bf.extract_dates(bf.load_pages(folder)).values())
    days = [first + dt.timedelta(i) for i in range((max(dates) - first).days + 1)]
    expected = here.timeline(folder, issues, days)
    assert {(r.scope_id, r.day): (r.backlog, r.entered, r.departed) for r in jobs.backlog_timeline(spark, folder).collect()} == expected

    recorded = {(r.scope_id, r.snapshot_date): (r.backlog, "recorded") for r in jobs.load_backlog_snapshots(spark, folder).collect()}
    rebuilt = {k: (v[0], "rebuilt") for k, v in expected.items() if k[1] in dates}
    store = jobs._seeded_store(spark, folder, "repair-twice")
    for _ in range(2):
        jobs.fill_missing_days(spark, folder, store)
        rows = load_history(spark, store).collect()
        assert len(rows) == len(rebuilt | recorded)
        assert {(r.scope_id, r.snapshot_date): (r.backlog, r.source) for r in rows} == rebuilt | recorded


def test_a_reopened_and_a_late_bug_by_hand(spark):
    # Made-up observations: A closes, reopens and closes again; B is first seen at age 3; C is rejected.
    day = [dt.date(2024, 1, d) for d in range(1, 8)]
    rows = [("A", day[1], "Open", day[1]), ("A", day[2], "Closed", day[1]), ("A", day[3], "Open", day[1]), ("A", day[4], "Closed", day[1]),
            ("B", day[3], "Open", day[0]), ("B", day[5], "Closed", day[0]), ("C", day[1], "Open", day[1]), ("C", day[3], "Rejected", day[1])]
    full = [(k, d, 1, dt.datetime(2024, 1, 1), 1, 0, s, "x", "High", "Org", "w", None, "Bug", c, "NA", s not in ("Closed", "Rejected")) for k, d, s, c in rows]
    frame = spark.createDataFrame(full, "issue_key string, extract_date date, extract_id long, fetched_at timestamp, page_id long, pos int, "
                                  "status string, assignee string, severity string, responsible_org string, workstream string, "
                                  "planned_completion_date date, issue_type string, created_date date, regions_impacted string, is_active boolean")
    limits = spark.createDataFrame([("High", 2, 1)], "severity string, limit_bdays int, display_order int")
    curve = survival.bug_closing_curve(frame, limits, day[0]).orderBy("age_days").collect()
    # Age 1: A and C at risk, A closes. Age 5: only B is still watched, since age 3.
    assert [(r.age_days, r.at_risk, r.closed, r.open_share) for r in curve] == [(1, 2, 1, 0.5), (5, 1, 1, 0.0)]
    runs = {r.issue_key: (r.run_start, r.other_status) for r in observations.latest_runs(frame).collect()}
    assert runs == {"A": (day[4], True), "B": (day[5], True), "C": (day[3], True)}


def test_distinct_issues_in_period(spark, landed):
    folder, issues, _ = landed
    changed = defaultdict(set)
    for key, version, *_, org, _, _, day, _, _ in versions(issues):
        if version > 1 and dt.date(2024, 3, 1) <= day <= AS_OF:
            changed["organisation", display(folder, org)].add(key)
            changed["all", ""].add(key)
    found = {(r.level, r.org_display): r.issues for r in jobs.distinct_issues_in_period(spark, folder).collect()}
    assert set(found) == set(changed) | {("all", "")}
    assert all(abs(n - len(changed[k])) <= max(1, 0.1 * len(changed[k])) for k, n in found.items())
    nothing = jobs.distinct_issues_in_period(spark, folder, "1999-01-01", "1999-01-02").collect()
    assert [tuple(r) for r in nothing] == [("all", "", 0)]


def test_organisation_rule_audit(spark, landed):
    import pyarrow.parquet as pq
    folder = landed[0]
    rules = [r["prefix"].lower() for r in pq.read_table(f"{folder}/org_rules.parquet").to_pylist()]
    names = Counter(pq.read_table(f"{folder}/issue_rows.parquet")["responsible_org"].to_pylist())
    expected = {n: k for n, k in names.items() if n not in (None, "", "Unassigned") and not n.lower().startswith(tuple(rules))}
    assert dict(tuple(r) for r in jobs.organisation_rule_audit(spark, folder).collect()) == expected


def test_backlog_shifts(spark):
    # Made-up backlogs: flat, wavering, one rise, and a rise with a later fall.
    wave = [50 + i % 2 for i in range(60)]
    series = {1: [7] * 60, 2: wave, 3: wave[:30] + [x + 20 for x in wave[30:]], 4: wave[:20] + [x + 30 for x in wave[20:40]] + wave[40:], 5: [1, 9] * 5}
    start = dt.date(2024, 1, 1)
    rows = [(s, start + dt.timedelta(2 * i), v) for s, values in series.items() for i, v in enumerate(values)]
    found = sorted(tuple(r) for r in changes.backlog_shifts(spark.createDataFrame(rows, "scope_id long, snapshot_date date, backlog long")).collect())
    assert [(s, (d - start).days // 2, way) for s, d, _, way, _, _ in found] == [(3, 30, "up"), (4, 20, "up"), (4, 40, "down")]
    assert found[0][2] == start + dt.timedelta(60) and found[0][4:] == (50.5, 70.0)
    raised = spark.createDataFrame([(s, d, v + 1000) for s, d, v in rows], "scope_id long, snapshot_date date, backlog long")
    assert sorted((r[0], r[1], r[2]) for r in changes.backlog_shifts(raised).collect()) == [x[:3] for x in found]
