"""Paths through statuses and the profile of delivered fields, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from defectlens.operators.field_profile import tracker_field_profile
from defectlens.operators.status_paths import status_paths
from defectlens.plans import jobs
from tests import brute_force as bf
from tests.conftest import data_root
from tests.helpers import diff, rows_of
from tests.test_issue_history import observed


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request):
    folder = f"{data_root()}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, bf.load_pages(folder)


def solved(histories: list[list[tuple[dt.date, str]]]) -> dict[str, tuple]:
    """Steps, days to the end and chance of closing per status, from linear equations."""
    steps = [(a, b, (e - d).days) for h in histories for (d, a), (e, b) in zip(h, h[1:]) if a not in bf.INACTIVE]
    ending = set(bf.INACTIVE)
    while new := {a for a, b, _ in steps if b in ending} - ending:
        ending |= new
    names = sorted({a for a, _, _ in steps} & ending)
    equations, days, closed = np.eye(len(names)), np.zeros(len(names)), np.zeros(len(names))
    for i, name in enumerate(names):
        own = [(b, n) for a, b, n in steps if a == name and b in ending]
        for b, n in own:
            days[i] += n / len(own)
            closed[i] += (b == "Closed") / len(own)
            if b in names:
                equations[i, names.index(b)] -= 1 / len(own)
    found = dict(zip(names, zip(np.linalg.solve(equations, days), np.linalg.solve(equations, closed))))
    return {a: (n, *found.get(a, (None, None))) for a, n in Counter(a for a, _, _ in steps).items()}


def check(rows, expected: dict[str, tuple]) -> None:
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(rows) == len(found) and found.keys() == expected.keys()
    for status, values in expected.items():
        assert len(values) == 3 and [v is None for v in found[status]] == [v is None for v in values], status
        assert [v or 0 for v in found[status]] == pytest.approx([v or 0 for v in values], rel=1e-9, abs=1e-12), status


def test_status_paths_of_landed_issues(spark, landed):
    folder, pages = landed
    issues = observed(pages)
    check(jobs.status_paths(spark, folder).collect(), solved([[(d, r["status"]) for d, r in days.items()] for days in issues.values()]))


def test_status_paths_solved_by_hand(spark):
    day = dt.date(2024, 3, 1)
    # "Lost" and "Limbo" lead only to each other, and nothing is seen after "New".
    histories = {"A": ["Open", "Open", "Retest", "Closed", "Open", "Rejected"], "B": ["Open", "Lost", "Limbo", "Lost"], "C": ["Retest", "Open", "New"]}
    rows = [(k, day + dt.timedelta(2 * i), s, s not in bf.INACTIVE) for k, h in histories.items() for i, s in enumerate(h)]
    observations = spark.createDataFrame(rows, "issue_key string, extract_date date, status string, is_active boolean")
    # Open = 2 + (Open + Retest) / 3 and Retest = 2 + Open / 2; likewise for the chance of closing.
    check(status_paths(observations).collect(), {
        "Open": (5, 16 / 3, 1 / 3), "Retest": (2, 14 / 3, 2 / 3), "Lost": (1, None, None), "Limbo": (1, None, None)})
    check(status_paths(observations.filter("issue_key = 'B'")).collect(), {s: (1, None, None) for s in ("Open", "Lost", "Limbo")})
    assert status_paths(observations.limit(0)).collect() == []


def profiled(pages: list[dict]) -> Counter:
    dates, seen = bf.extract_dates(pages), defaultdict(list)
    for p in bf.distinct_pages(pages):
        doc = bf.parse(p["body"])[1]
        issues = doc.get("issues") if isinstance(doc, dict) else None
        for issue in issues if isinstance(issues, list) else []:
            fields = issue.get("fields") if isinstance(issue, dict) else None
            for name, value in fields.items() if isinstance(fields, dict) else []:
                seen[name].append((bf.label(value), dates[p["extract_id"]]))
    columns = {"summary": "summary", "created": "created_date", **dict(bf.STANDARD + bf.CUSTOM)}
    out = Counter()
    for name, values in seen.items():
        filled = [(x, d) for x, d in values if x not in ("", "Unassigned")]
        days = [d for _, d in filled]
        out[name, columns.get(name), len(values), len(filled), len({x for x, _ in filled}), min(days, default=None), max(days, default=None)] += 1
    return out


def test_field_profile_of_landed_pages(spark, landed):
    folder, pages = landed
    found, expected = rows_of(jobs.tracker_field_profile(spark, folder)), profiled(pages)
    assert found == expected, diff(found, expected)


def test_field_profile_of_odd_pages(spark):
    # Made-up pages: a copy, a broken one, elements without fields, emptied and unknown fields.
    bodies = [json.dumps({"issues": [{"fields": {"a.b": "x", "summary": "", "status": {"name": "Open"}}}, {"fields": {"a.b": None, "created": "2024"}},
                                     {"fields": 3}, 7, {}, {"fields": {"a.b": ["y", {"value": "x"}], "status": "Unassigned"}}]}),
              '{"issues": [{"fields": {"b": 1}}]', "[1]", '{"issues": {}}', json.dumps({"issues": [{"fields": {"a.b": "x", "": True}}]})]
    start = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    pages = [{"page_id": i, "page_no": i, "extract_id": i // 4, "fetched_at": start + dt.timedelta(days=i // 4), "body": b} for i, b in enumerate(bodies)]
    pages += [pages[0]] * 2
    table = spark.createDataFrame([tuple(p.values()) for p in pages], "page_id long, page_no int, extract_id long, fetched_at timestamp, body string")
    found, expected = rows_of(tracker_field_profile(table)), profiled(pages)
    assert found == expected, diff(found, expected)
    assert tracker_field_profile(table.limit(0)).collect() == []
