"""Absent history, strict dates, many organisation rules, and reruns that shrink."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from defectlens.functions.dates import strict_date
from defectlens.operators.enrich import normalize_org
from defectlens.plans import jobs
from defectlens.plans.daily import export_report
from defectlens.sources import tables


def test_absent_history_is_empty(spark, tmp_path):
    assert jobs.load_backlog_snapshots(spark, str(tmp_path)).count() == 0


def test_date_with_a_line_break_is_no_date(spark):
    row = spark.range(1).select(strict_date(F.lit("2024-01-05\n")).alias("a"), strict_date(F.lit("2024-01-05")).alias("b")).first()
    assert (row.a, row.b) == (None, dt.date(2024, 1, 5))


def test_many_rules_and_the_longest_prefix(spark):
    rules = spark.range(10_001).select(F.concat(F.lit("Org"), "id").alias("prefix"), F.concat(F.lit("name "), "id").alias("display_name"))
    orgs = spark.createDataFrame([("ORG12 west",), ("org1x",), ("other",), (None,)], "responsible_org string")
    found = {r.responsible_org: r.org_display for r in normalize_org(orgs, rules).collect()}
    assert found == {"ORG12 west": "name 12", "org1x": "name 1", "other": "other", None: "Unassigned"}


def test_report_rerun_without_critical_bugs(spark, sf0001, tmp_path):
    issues = jobs.prepared_issues(spark, sf0001)
    limits, groups = tables.severity_limits(spark, sf0001), tables.process_groups(spark, sf0001)

    def critical(rows):
        found = export_report(spark, rows, limits, groups, str(tmp_path)).collect()
        assert len(found) == 8
        return next(r.row_count for r in found if r.table_name == "critical")

    assert critical(issues) > 0
    assert critical(issues.filter("severity <> 'Critical'")) == 0


def test_repaired_and_broken_pages_replace_earlier_ones(spark, tmp_path):
    body = json.dumps({"isLast": True, "issues": [{"key": "A-1", "fields": {}}]})

    def ingest(text):
        page = spark.createDataFrame([(1, 7, 0, dt.datetime(2024, 3, 1), text)], tables.ISSUE_PAGES_SCHEMA)
        jobs.write_ingested(page, str(tmp_path))
        return [spark.read.schema("page_id long").parquet(f"{tmp_path}/{t}").count() for t in ("issues", "quarantine")]

    assert ingest(body) == [1, 0]
    assert ingest(body[:-3]) == [0, 1]
    assert ingest(body) == [1, 0]
    assert ingest(body.replace('"', "'")) == [0, 1]
