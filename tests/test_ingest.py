"""Page ingestion checked row for row against a plain-Python reading of the
same pages, on the regular tables and on the copy full of odd values."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from defectlens.operators import flow
from defectlens.plans import jobs
from tests import brute_force as bf
from tests.conftest import data_root
from tests.helpers import diff, rows_of

KINDS = ["sf0.01", "odd"]


def _folder(kind: str) -> str:
    folder = f"{data_root()}/{kind}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {kind} tables")
    return folder


@pytest.mark.parametrize("kind", KINDS)
def test_ingest_issue_pages(spark, kind):
    folder = _folder(kind)
    expected = Counter(bf.ingested(bf.load_pages(folder)))
    got = rows_of(jobs.ingest_issue_pages(spark, folder))
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("kind", KINDS)
def test_stream_ingest_equals_batch(spark, kind):
    folder = _folder(kind)
    expected = Counter(bf.ingested(bf.load_pages(folder)))
    got = rows_of(jobs.stream_ingest_issue_pages(spark, folder))
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("kind", KINDS)
def test_page_ingest_audit(spark, kind):
    folder = _folder(kind)
    expected = bf.audit(bf.load_pages(folder))
    got = rows_of(jobs.page_ingest_audit(spark, folder))
    assert got == expected, diff(got, expected)


def _backfill(pages):
    dates = bf.extract_dates(pages)
    counts = {e: [0, 0, 0, 0] for e in dates}
    for r in bf.ingested(pages):
        c = counts[r[0]]
        bug = r[7] == "Bug"
        c[0] += 1
        c[1] += bug
        c[2] += bug and r[6] != "Closed"
        c[3] += bug and r[18]
    return Counter((e, dates[e], *counts[e]) for e in dates)


@pytest.mark.parametrize("kind", KINDS)
def test_backfill_backlog_history(spark, kind):
    folder = _folder(kind)
    expected = _backfill(bf.load_pages(folder))
    got = rows_of(jobs.backfill_backlog_history(spark, folder))
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("kind", KINDS)
def test_stream_backlog_equals_backfill(spark, kind):
    folder = _folder(kind)
    expected = _backfill(bf.load_pages(folder))
    got = rows_of(jobs.stream_backlog_by_extract(spark, folder))
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("kind", KINDS)
def test_extract_daily_kpis(spark, kind):
    import datetime as dt
    folder = _folder(kind)
    pages = bf.load_pages(folder)
    dates = bf.extract_dates(pages)
    counts = {e: [0] * 8 for e in dates}
    for r in bf.ingested(pages):
        day, created, status = dates[r[0]], r[8], r[6]
        if r[7] != "Bug":
            continue
        today, yday = created == day, created == day - dt.timedelta(days=1)
        closed = status == "Closed"
        for i, hit in enumerate([today, yday, closed, today and closed, yday and closed, not closed,
                                 today and not closed, yday and not closed]):
            counts[r[0]][i] += bool(hit)
    expected = Counter((e, dates[e], *counts[e]) for e in dates)
    got = rows_of(jobs.extract_daily_kpis(spark, folder))
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("kind", KINDS)
def test_merge_current_issues(spark, kind):
    folder = _folder(kind)
    pages = bf.load_pages(folder)
    dates = bf.extract_dates(pages)
    fetched = {p["page_id"]: p["fetched_at"] for p in pages}
    best, first = {}, {}
    pos_in_page = Counter()
    for r in bf.ingested(pages):
        page_id = r[1]
        pos = pos_in_page[page_id]
        pos_in_page[page_id] += 1
        key = r[2]
        if key == "":
            continue
        order = (dates[r[0]], r[0], fetched[page_id], page_id, pos)
        first[key] = min(first.get(key, dates[r[0]]), dates[r[0]])
        if key not in best or order > best[key][0]:
            best[key] = (order, r)
    expected = Counter()
    for key, (order, r) in best.items():
        expected[(key, r[0], first[key], order[0], *r[3:])] += 1
    got = rows_of(jobs.merge_current_issues(spark, folder))
    assert got == expected, diff(got, expected)


def _observations(pages):
    """Per key: its newest row in each extract, in extract order."""
    dates = bf.extract_dates(pages)
    fetched = {p["page_id"]: p["fetched_at"] for p in pages}
    newest = {}
    pos_in_page = Counter()
    for r in bf.ingested(pages):
        pos = pos_in_page[r[1]]
        pos_in_page[r[1]] += 1
        if r[2] == "":
            continue
        k = (r[2], r[0])
        order = (fetched[r[1]], r[1], pos)
        if k not in newest or order > newest[k][0]:
            newest[k] = (order, r)
    per_key = {}
    for (key, eid), (_, r) in newest.items():
        per_key.setdefault(key, []).append((dates[eid], eid, r))
    for obs in per_key.values():
        obs.sort(key=lambda o: (o[0], o[1]))
    return dates, per_key


@pytest.mark.parametrize("kind", KINDS)
def test_backlog_flow_by_extract(spark, kind):
    folder = _folder(kind)
    dates, per_key = _observations(bf.load_pages(folder))
    counts = {}
    for obs in per_key.values():
        prev = None
        for day, eid, r in obs:
            c = counts.setdefault((eid, day), [0, 0, 0, 0, 0])
            status = r[6]
            c[0] += 1
            c[1] += prev is None
            c[2] += prev is not None and prev != "Closed" and status == "Closed"
            c[3] += prev == "Closed" and status != "Closed"
            c[4] += r[7] == "Bug" and status != "Closed"
            prev = status
    expected = Counter((eid, day, *c) for (eid, day), c in counts.items())
    got = rows_of(jobs.backlog_flow_by_extract(spark, folder))
    assert got == expected, diff(got, expected)


def test_backlog_flow_keeps_extracts_without_issues(spark):
    # Made-up pages: one issue in the first extract, a truncated page in the second.
    body = '{"isLast": true, "issues": [{"key": "A-1", "fields": {"status": {"name": "Open"}, "issuetype": {"name": "Bug"}}}]}'
    pages = spark.createDataFrame(
        [(1, 1, 0, dt.datetime(2024, 3, 13, 8), body), (2, 2, 0, dt.datetime(2024, 3, 14, 8), body[:40])],
        "page_id long, extract_id long, page_no int, fetched_at timestamp, body string")
    found = {r.extract_id: tuple(r)[2:] for r in flow.backlog_flow_by_extract(pages).collect()}
    assert found == {1: (1, 1, 0, 0, 1), 2: (0, 0, 0, 0, 0)}


@pytest.mark.parametrize("kind", KINDS)
def test_issue_resolution_dates(spark, kind):
    folder = _folder(kind)
    _, per_key = _observations(bf.load_pages(folder))
    expected = Counter()
    for key, obs in per_key.items():
        resolved, prev = None, None
        for day, _, r in obs:
            if prev is not None and prev != "Closed" and r[6] == "Closed":
                resolved = day
            prev = r[6]
        last_day, _, last = obs[-1]
        resolved = resolved if last[6] == "Closed" else None
        created = last[8]
        days = (resolved - created).days if resolved and created else None
        expected[(key, created, obs[0][0], last_day, last[6], resolved, days)] += 1
    got = rows_of(jobs.issue_resolution_dates(spark, folder))
    assert got == expected, diff(got, expected)
