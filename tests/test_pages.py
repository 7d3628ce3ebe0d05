"""Which page bodies count as JSON, the rows they give, and the dates of pages merged one by one."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from defectlens.operators import ingest
from defectlens.sources.current_state import CurrentStateStore
from defectlens.sources.pages import page_issue_rows, parse_pages
from tests.helpers import rows_of

# All bodies are made up for these tests, the broken ones on purpose.
PAGE = '{"isLast": true, "issues": [{"key": "A-1"}]}'


def test_only_whole_json_bodies_are_valid(spark):
    bodies = {
        PAGE: (True, True, 1), f"\n {PAGE} \n": (True, True, 1),
        '{"isLast": false, "isLast": true, "issues": [{"key": "A-1", "key": "A-2"}]}': (True, True, 1),
        '{"errors": ["busy"]}': (True, False, None), '{"issues": null}': (True, False, None),
        "[]": (True, False, None), "3": (True, False, None), "null": (True, False, None),
    } | {broken: (False, False, None) for broken in (
        "", " ", PAGE[:-4], f"{PAGE} tail", f"{PAGE} {PAGE}", f"{PAGE}, {PAGE}", f"{PAGE}]", "1 2",
        "{'issues': []}", '{"issues": [NaN]}', '{"issues": [1,]}')}
    pages = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "page_id BIGINT, body STRING")
    got = parse_pages(pages).selectExpr("page_id", "valid", "is_last", "size(issues) AS n").collect()
    assert {list(bodies)[r.page_id]: (r.valid, r.is_last, r.n if r.n != -1 else None) for r in got} == bodies


def test_pages_merged_singly_across_midnight(spark, tmp_path):
    body = '{"issues": [{"key": "A-%d", "fields": {"summary": "page %d"}}]}'
    landed = [dt.datetime(2024, 3, 13, 23, 59, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 14, 0, 1, tzinfo=dt.timezone.utc)]
    pages = spark.createDataFrame([(i, 1, i, t, body % (i, i)) for i, t in enumerate(landed)],
                                  "page_id BIGINT, extract_id BIGINT, page_no INT, fetched_at TIMESTAMP, body STRING")
    dates = ingest.extract_dates(pages)
    whole, single = CurrentStateStore(spark, f"{tmp_path}/whole"), CurrentStateStore(spark, f"{tmp_path}/single")
    whole.merge(ingest.current_state_candidates(pages))
    for page in (1, 0):
        single.merge(ingest.current_state_candidates(pages.filter(f"page_id = {page}"), dates=dates))
    columns = list(ingest.MERGED_COLUMNS)
    assert rows_of(single.read().select(columns)) == rows_of(whole.read().select(columns))
    assert {r.last_extract_date for r in single.read().collect()} == {dt.date(2024, 3, 13)}


def test_issue_rows_read_each_body_once(spark):
    bodies = [PAGE, '{"issues": [null, {"key": "A-2"}, {}]}', '{"issues": []}', '{"issues": null}', '{"issues": {"key": "A-3"}}', "[]", PAGE[:-4], None]
    pages = spark.createDataFrame([(i, 1, b) for i, b in enumerate(bodies)], "page_id BIGINT, extract_id BIGINT, body STRING")
    rows = page_issue_rows(parse_pages(pages))
    assert rows_of(rows.select("page_id", "pos", "issue_key")) == Counter([(0, 0, "A-1"), (1, 0, ""), (1, 1, "A-2"), (1, 2, "")])
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_audit_reads_the_pages_once(spark):
    repeated = '{"isLast": true, "issues": [{"key": "A-1"}, {"key": "A-1"}, {"key": ""}, {}, null, {"key": "A-2"}]}'
    at = dt.datetime(2024, 3, 14, 6, tzinfo=dt.timezone.utc)
    landed = [(1, 1, 0, repeated), (1, 1, 0, repeated), (2, 1, 1, PAGE), (3, 1, 2, '{"issues": []}'),
              (4, 2, 0, PAGE[:-4]), (5, 2, 1, PAGE), (6, None, 0, repeated)]
    pages = spark.createDataFrame([(page, extract, no, at, body) for page, extract, no, body in landed],
                                  "page_id BIGINT, extract_id BIGINT, page_no INT, fetched_at TIMESTAMP, body STRING")
    audit = ingest.page_ingest_audit(pages)
    # Pages without an extract id are counted, but their keys aren't told apart.
    assert rows_of(audit.drop("first_fetched_at", "last_fetched_at")) == Counter([
        (1, 3, 0, 1, 7, 3, 2, 2, True), (2, 2, 1, 0, 1, 0, 1, 0, False), (None, 1, 0, 0, 6, 3, 0, 3, True)])
    assert audit._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
