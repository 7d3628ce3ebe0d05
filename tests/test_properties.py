"""Properties that tie reports together, and checks on the physical plans."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from defectlens.plans import jobs
from tests.helpers import rows_of

AS_OF = "2024-03-14"


def test_severity_breakdown_sums_to_kpis(spark, sf001):
    kpis = jobs.daily_kpis(spark, sf001).first()
    sev = jobs.severity_breakdown(spark, sf001).agg(
        F.sum("new_today"), F.sum("resolved_today"), F.sum("backlog")).first()
    assert tuple(sev) == (kpis.new_today, kpis.resolved_today, kpis.backlog_overall)


def test_aging_summary_counts_breaches(spark, sf001):
    per_severity = Counter(r.severity for r in jobs.aging_breaches(spark, sf001).collect())
    summary = {r.severity: r.breaches for r in jobs.aging_summary(spark, sf001).collect()}
    assert summary == {s: per_severity.get(s, 0) for s in summary}


def test_due_histogram_counts_bucket_details(spark, sf001):
    details = Counter(r.bucket for r in jobs.due_bucket_details(spark, sf001).collect())
    hist = {r.bucket: r.issues for r in jobs.due_histogram(spark, sf001).collect()}
    assert hist == {b: details.get(b, 0) for b in hist}


def test_age_matrix_totals_equal_category_matrix(spark, sf001):
    age = {r.category.lower(): r.total for r in jobs.age_matrix(spark, sf001).collect()
           if r.ws_group == "Total"}
    cat = [r for r in jobs.category_matrix(spark, sf001).collect() if r.ws_group == "Total"][0]
    assert age == {"security": cat.security, "integration": cat.integration, "data": cat.data,
                   "functional": cat.functional}


def test_functional_overlaps_no_other_category(spark, sf001):
    cats = {}
    for r in jobs.classify_workstream(spark, sf001).collect():
        cats.setdefault((r.issue_key, r.workstream), set()).add(r.category)
    assert all(c == {"Functional"} for c in cats.values() if "Functional" in c)


def test_scope_zero_equals_the_unscoped_reports(spark, sf001):
    kpis = jobs.daily_kpis(spark, sf001).first().asDict()
    scoped = jobs.scope_daily_kpis(spark, sf001).filter("scope_id = 0").first().asDict()
    assert {k: scoped[k] for k in kpis} == kpis


@pytest.mark.parametrize("name", ["scope_category_matrix", "newest_issues", "age_matrix",
                                  "merge_current_issues", "top_workstreams_by_date"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(getattr(jobs, name)(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["overview_metrics", "scope_daily_kpis", "age_matrix", "due_date_totals",
                                  "ingest_issue_pages", "page_ingest_audit", "validate_issue_rows"])
def test_no_python_in_plans(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_rule_tables_are_broadcast(spark, sf001):
    plan = _plan(jobs.aging_breaches(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    plan = _plan(jobs.process_group(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.daily_kpis(spark, sf001))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "summary" not in read and "workstream" not in read and "created_date" in read


def test_broadcast_only_below_the_bound(spark):
    from defectlens.session import broadcast_if_small
    big = spark.range(0, 50_000).withColumnRenamed("id", "k")
    small = spark.range(0, 5).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(broadcast_if_small(small, max_rows=10), "k")
        plain = big.join(broadcast_if_small(spark.range(0, 20).withColumnRenamed("id", "k"), max_rows=10), "k")
        assert "BroadcastHashJoin" in _plan(hinted)
        assert "BroadcastHashJoin" not in _plan(plain)
        assert plain.count() == 20
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
