"""Stored tables: snapshot upserts, published reports, merges and streams,
including reruns and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from defectlens.operators import ingest
from defectlens.plans import jobs
from defectlens.plans.daily import REPORT_TABLES, export_report
from defectlens.sources import tables
from defectlens.sources.current_state import CurrentStateStore
from defectlens.sources.pages import read_quarantine
from defectlens.sources.snapshots import load_history, seed_history, upsert_days
from defectlens.streaming import pages as streams
from tests import brute_force as bf
from tests.conftest import data_root
from tests.helpers import rows_of

D = dt.date
T = dt.datetime


def _history(spark, rows):
    return spark.createDataFrame(rows, "snapshot_date DATE, scope_id BIGINT, backlog BIGINT, written_at TIMESTAMP")


@pytest.mark.parametrize("stored, write, expected", [
    ([], 42, [(D(2024, 1, 25), 42)]),
    ([(D(2024, 1, 24), 40)], 42, [(D(2024, 1, 24), 40), (D(2024, 1, 25), 42)]),
    ([(D(2024, 1, 24), 40), (D(2024, 1, 25), 42)], 39, [(D(2024, 1, 24), 40), (D(2024, 1, 25), 39)]),
    ([(D(2024, 1, 23), 40)], 42, [(D(2024, 1, 23), 40), (D(2024, 1, 25), 42)]),
])
def test_snapshot_upsert(spark, stored, write, expected):
    store = tempfile.mkdtemp(prefix="snap-") + "/history"
    other = [(D(2024, 1, 25), 7, 5, T(2024, 1, 25, 9))]
    if stored or other:
        seed_history(_history(spark, [(d, 0, b, T(2024, 1, 1)) for d, b in stored] + other), store)
    upsert_days(spark, store, _history(spark, [(D(2024, 1, 25), 0, write, T(2024, 1, 25, 10))]))
    upsert_days(spark, store, _history(spark, [(D(2024, 1, 25), 0, write, T(2024, 1, 25, 11))]))
    got = load_history(spark, store)
    assert sorted((r.snapshot_date, r.backlog) for r in got.filter("scope_id = 0").collect()) == expected
    assert got.filter("scope_id = 7").count() == 1


def test_absent_history_reads_empty(spark):
    assert load_history(spark, tempfile.mkdtemp() + "/missing").count() == 0


@pytest.fixture(scope="module")
def small(spark):
    return f"{data_root()}/sf0.001"


def test_export_rerun_replaces_only_its_partition(spark, small):
    out = tempfile.mkdtemp(prefix="export-")
    issues, _ = jobs.scoped_issues(spark, small, 0)
    limits, groups = tables.severity_limits(spark, small), tables.process_groups(spark, small)
    first = rows_of(export_report(spark, issues, limits, groups, out, "2024-03-14", 0))
    export_report(spark, issues, limits, groups, out, "2024-03-13", 0)
    again = rows_of(export_report(spark, issues, limits, groups, out, "2024-03-14", 0))
    assert first == again
    assert sorted(t for t, *_ in first) == sorted(REPORT_TABLES)
    kpis = spark.read.parquet(f"{out}/kpis")
    assert kpis.count() == 2
    day = F.col("as_of") == D(2024, 3, 14)
    direct = {"kpis": jobs.daily_kpis, "severity": jobs.severity_breakdown, "critical": jobs.critical_defects,
              "health": jobs.health_summary, "aging": jobs.aging_summary, "due_by_day": jobs.due_by_business_day,
              "due_buckets": jobs.due_histogram, "categories": jobs.category_matrix}
    for name, job in direct.items():
        expected = job(spark, small)
        written = spark.read.parquet(f"{out}/{name}").filter(day & (F.col("scope_id") == 0))
        assert rows_of(written.select(*expected.columns)) == rows_of(expected), name


def test_daily_report_run(spark, small):
    got = {r.output: r for r in jobs.daily_report_run(spark, small).collect()}
    assert set(got) == {"snapshots", *REPORT_TABLES}
    scopes = tables.report_scopes(spark, small).count()
    assert got["snapshots"].row_count == scopes
    assert got["kpis"].row_count == 1 and got["severity"].row_count == 5 and got["health"].row_count == 6
    pages = tables.issue_pages(spark, small)
    audit = ingest.page_ingest_audit(pages).filter("complete").join(ingest.extract_dates(pages), "extract_id")
    best = audit.orderBy(F.desc("extract_date"), F.desc("extract_id")).first()
    assert {r.extract_id for r in got.values()} == {best.extract_id}
    rows = [r for r in bf.ingested(bf.load_pages(small)) if r[0] == best.extract_id]
    open_bug_rows = [r for r in rows if r[18] and r[7] == "Bug"]
    assert got["critical"].row_count == sum(1 for r in open_bug_rows if r[16] == "Critical")
    groups = {g["business_process_l1"]: g["ws_group"]
              for g in pq.read_table(f"{small}/process_groups.parquet").to_pylist()}
    assert got["categories"].row_count == len({groups.get(r[12], "Unassigned") for r in open_bug_rows}) + 1


def test_daily_rerun_replaces_its_day(spark, small):
    out = tempfile.mkdtemp(prefix="daily-")
    first = rows_of(jobs.run_daily(spark, small, out, "2024-03-14"))
    jobs.run_daily(spark, small, out, "2024-03-13")
    again = rows_of(jobs.run_daily(spark, small, out, "2024-03-14"))
    assert first == again
    history = load_history(spark, f"{out}/backlog_history")
    scopes = tables.report_scopes(spark, small).count()
    day = history.filter(F.col("snapshot_date") == D(2024, 3, 14)).join(
        tables.report_scopes(spark, small).select("scope_id"), "scope_id", "left_semi")
    assert day.count() == scopes
    kpis = spark.read.parquet(f"{out}/reports/kpis")
    assert sorted(r.as_of for r in kpis.select("as_of").collect()) == [D(2024, 3, 13), D(2024, 3, 14)]


def test_no_complete_extract_is_an_error(spark, small):
    with pytest.raises(ValueError):
        jobs.choose_extract(tables.issue_pages(spark, small), "2020-01-01")


def test_merge_twice_changes_nothing(spark, small):
    pages = tables.issue_pages(spark, small)
    store = CurrentStateStore(spark, tempfile.mkdtemp(prefix="state-") + "/current")
    candidates = ingest.current_state_candidates(pages)
    store.merge(candidates)
    once = rows_of(store.read())
    store.merge(candidates)
    assert rows_of(store.read()) == once


def test_merge_in_extract_order_equals_merge_at_once(spark, small):
    pages = tables.issue_pages(spark, small)
    store = CurrentStateStore(spark, tempfile.mkdtemp(prefix="state-") + "/current")
    candidates = ingest.current_state_candidates(pages)
    for (eid,) in sorted(pages.select("extract_id").distinct().collect(), reverse=True):
        store.merge(candidates.filter(F.col("extract_id") == eid))
    stepwise = rows_of(store.read().select(*ingest.MERGED_COLUMNS))
    assert stepwise == rows_of(jobs.merge_current_issues(spark, small))


def _land(pages, folder, groups, first=0):
    for i, group in enumerate(groups, start=first):
        pq.write_table(pa.Table.from_pylist(group, schema=pages.schema), f"{folder}/landed-{i:03d}.parquet")


def test_stream_restart_neither_loses_nor_repeats(spark):
    folder = f"{data_root()}/odd"
    if not os.path.isdir(folder):
        folder = f"{data_root()}/sf0.01"
    table = pq.read_table(f"{folder}/issue_pages.parquet")
    rows = table.to_pylist()
    rows.reverse()
    landing = tempfile.mkdtemp(prefix="landing-")
    run = tempfile.mkdtemp(prefix="stream-")
    half = len(rows) // 2
    _land(table, landing, [rows[:half][i::3] for i in range(3)])
    streams.start_page_ingest(spark, landing, f"{run}/out", f"{run}/ckpt", max_files_per_trigger=1).awaitTermination()
    # Second arrival: empty files, the rest of the pages, and copies of pages already read.
    _land(table, landing, [[] for _ in range(3)] + [rows[half:][i::2] for i in range(2)] + [rows[:5]], first=3)
    streams.start_page_ingest(spark, landing, f"{run}/out", f"{run}/ckpt", max_files_per_trigger=2).awaitTermination()
    got = rows_of(spark.read.parquet(f"{run}/out/issues").select(
        F.col("extract_id").cast("long"), *[c for c in jobs.INGESTED if c != "extract_id"]))
    assert got == Counter(bf.ingested(rows))
    bq = streams.start_backlog_by_extract(spark, landing, f"{run}/backlog", f"{run}/bckpt", max_files_per_trigger=2)
    bq.awaitTermination()
    assert rows_of(streams.read_backlog_by_extract(spark, f"{run}/backlog")) == rows_of(
        ingest.backfill_backlog_history(spark.createDataFrame(rows, tables.ISSUE_PAGES_SCHEMA)))


def test_ingest_rerun_replaces_the_extract_partition(spark, small):
    out = tempfile.mkdtemp(prefix="ingest-")
    pages = tables.issue_pages(spark, small)
    jobs.write_ingested(pages, out)
    once = rows_of(jobs.read_ingested(spark, out))
    first_extract = pages.agg(F.min("extract_id")).first()[0]
    jobs.write_ingested(pages.filter(F.col("extract_id") == first_extract), out)
    assert rows_of(jobs.read_ingested(spark, out)) == once
    quarantine = read_quarantine(spark, f"{out}/quarantine")
    assert quarantine.count() == 0


def test_broken_pages_go_to_quarantine_and_audit(spark):
    # Made-up pages for the test: a good page, a truncated one, an empty body,
    # an error response, a copy of the good page, and a JSON array.
    good = '{"isLast":false,"issues":[{"key":"QA-1","fields":{"status":{"name":"Open"}}},{"fields":{}}]}'
    bodies = [(1, 0, good), (2, 1, '{"isLast":true,"issues":[{"key":"QA-2"'), (3, 2, ""),
              (4, 3, '{"errorMessages":["boom"]}'), (1, 0, good), (5, 4, "[1, 2]")]
    ts = T(2024, 3, 14, 6)
    pages = spark.createDataFrame([(pid, 7, no, ts, body) for pid, no, body in bodies],
                                  tables.ISSUE_PAGES_SCHEMA)
    out = tempfile.mkdtemp(prefix="ingest-")
    jobs.write_ingested(pages, out)
    assert {r.page_id for r in read_quarantine(spark, f"{out}/quarantine").collect()} == {2, 3}
    assert sorted(r.issue_key for r in jobs.read_ingested(spark, out).collect()) == ["", "QA-1"]
    audit = ingest.page_ingest_audit(pages).first()
    assert (audit.pages, audit.unparseable_pages, audit.pages_without_issues, audit.issue_entries,
            audit.entries_without_key, audit.distinct_keys, audit.repeated_entries, audit.complete) == (
        5, 2, 2, 2, 1, 1, 0, False)


def test_merge_after_a_failed_attempt(spark, small):
    root = tempfile.mkdtemp(prefix="state-") + "/current"
    store = CurrentStateStore(spark, root)
    candidates = ingest.current_state_candidates(tables.issue_pages(spark, small))
    store.merge(candidates)
    once = rows_of(store.read())
    # An incomplete version folder, as a merge that died part-way leaves it.
    os.makedirs(f"{root}/version=2")
    store.merge(candidates)
    assert rows_of(store.read()) == once
    assert sorted(os.listdir(root)) == ["version=1", "version=2", "version=3"]


def test_backlog_stream_restart_counts_each_page_once(spark):
    folder = f"{data_root()}/sf0.01"
    table = pq.read_table(f"{folder}/issue_pages.parquet")
    rows = table.to_pylist()
    landing = tempfile.mkdtemp(prefix="landing-")
    run = tempfile.mkdtemp(prefix="stream-")
    _land(table, landing, [rows[0::4], rows[1::4]])
    streams.start_backlog_by_extract(spark, landing, f"{run}/out", f"{run}/ckpt", max_files_per_trigger=1).awaitTermination()
    # Later arrivals: the rest, plus copies of pages that were already counted.
    _land(table, landing, [rows[2::4], rows[3::4], rows[0::8]], first=2)
    streams.start_backlog_by_extract(spark, landing, f"{run}/out", f"{run}/ckpt", max_files_per_trigger=1).awaitTermination()
    got = rows_of(streams.read_backlog_by_extract(spark, f"{run}/out"))
    assert got == rows_of(ingest.backfill_backlog_history(spark.createDataFrame(rows, tables.ISSUE_PAGES_SCHEMA)))


def test_choose_extract_skips_incomplete_newer_ones(spark):
    # Made-up pages for the test: extracts 1..8 on consecutive days; only
    # extracts 2 and 3 reach their last page, the newer ones stop early.
    done = '{"isLast":true,"issues":[{"key":"QA-1","fields":{}}]}'
    partial = '{"isLast":false,"nextPageToken":"t","issues":[{"key":"QA-1","fields":{}}]}'
    rows = []
    for eid in range(1, 9):
        body = done if eid in (2, 3) else partial
        rows.append((eid * 10, eid, 0, T(2024, 3, eid, 6), body))
    rows.append((999, 3, 0, T(2024, 3, 3, 6), done))  # a copy with another page id, same page number
    pages = spark.createDataFrame(rows, tables.ISSUE_PAGES_SCHEMA)
    assert jobs.choose_extract(pages, "2024-03-31") == 3
    assert jobs.choose_extract(pages, "2024-03-02") == 2
    with pytest.raises(ValueError):
        jobs.choose_extract(pages, "2024-03-01")


def test_stream_quarantines_broken_pages(spark):
    # Made-up pages for the test: one good page, one truncated, one empty body.
    good = '{"isLast":true,"issues":[{"key":"QA-1","fields":{"status":{"name":"Open"}}}]}'
    ts = T(2024, 3, 14, 6)
    rows = [{"page_id": 1, "extract_id": 7, "page_no": 0, "fetched_at": ts, "body": good},
            {"page_id": 2, "extract_id": 7, "page_no": 1, "fetched_at": ts, "body": '{"isLast":true,"issues":[{"key"'},
            {"page_id": 3, "extract_id": 7, "page_no": 2, "fetched_at": ts, "body": ""}]
    schema = pa.schema([("page_id", pa.int64()), ("extract_id", pa.int64()), ("page_no", pa.int32()),
                        ("fetched_at", pa.timestamp("us", tz="UTC")), ("body", pa.string())])
    landing = tempfile.mkdtemp(prefix="landing-")
    run = tempfile.mkdtemp(prefix="stream-")
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{landing}/landed-000.parquet")
    streams.start_page_ingest(spark, landing, f"{run}/out", f"{run}/ckpt").awaitTermination()
    assert {r.page_id for r in read_quarantine(spark, f"{run}/out/quarantine").collect()} == {2, 3}
    assert [r.issue_key for r in spark.read.parquet(f"{run}/out/issues").collect()] == ["QA-1"]


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_export_formats_publish_the_same_row_counts(spark, small, fmt):
    issues, _ = jobs.scoped_issues(spark, small, 0)
    limits, groups = tables.severity_limits(spark, small), tables.process_groups(spark, small)
    as_parquet = rows_of(export_report(spark, issues, limits, groups, tempfile.mkdtemp(prefix="export-"),
                                       "2024-03-14", 0))
    out = tempfile.mkdtemp(prefix="export-")
    other = rows_of(export_report(spark, issues, limits, groups, out, "2024-03-14", 0, fmt=fmt))
    assert other == as_parquet
    assert os.path.isdir(f"{out}/kpis/as_of=2024-03-14/scope_id=0")


@pytest.mark.parametrize("bodies", [[], ['{"issues": [', "no page"]])
def test_pages_without_a_valid_one_give_no_rows(spark, tmp_path, bodies):
    # Made-up broken pages.
    pages = spark.createDataFrame([(i, 7, i, dt.datetime(2024, 3, 14), b) for i, b in enumerate(bodies)], tables.ISSUE_PAGES_SCHEMA)
    pages.coalesce(1).write.parquet(str(tmp_path / "issue_pages.parquet"))
    for job in (jobs.ingest_issue_pages, jobs.stream_ingest_issue_pages, jobs.merge_current_issues, jobs.issue_history):
        assert job(spark, str(tmp_path)).count() == 0
    assert jobs.ingest_issue_pages(spark, str(tmp_path)).columns == list(jobs.INGESTED_COLUMNS)
    counted = {(r.extract_id, r.issues, r.backlog) for r in jobs.stream_backlog_by_extract(spark, str(tmp_path)).collect()}
    assert counted == ({(7, 0, 0)} if bodies else set())
