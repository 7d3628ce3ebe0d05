"""The daily publication: the eight report tables of one day and scope, and
the end-to-end run from landed pages to published reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.operators.matrices import category_matrix
from defectlens.operators.overview import (aging_summary, critical_defects, daily_kpis,
                                           health_summary, severity_breakdown)
from defectlens.operators.schedule import due_by_business_day, due_histogram
from defectlens.session import cut_lineage
from defectlens.settings import DEFAULT_AS_OF, DEFAULT_RULES, ReportRules

# The published tables, in publication order.
REPORT_TABLES = ("kpis", "severity", "critical", "health", "aging", "due_by_day", "due_buckets",
                 "categories")

# Issue columns the eight reports read; the shared input is narrowed to them.
REPORT_INPUT_COLUMNS = ("issue_key", "summary", "status", "issue_type", "created_date", "workstream",
                        "defect_type", "planned_completion_date", "business_process_l1",
                        "severity", "is_active", "is_overdue")


def report_tables(issues: DataFrame, severity_limits: DataFrame, process_groups: DataFrame,
                  as_of: dt.date | str = DEFAULT_AS_OF,
                  rules: ReportRules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """The eight report tables over ``issues`` (no workstream filter)."""
    return {
        "kpis": daily_kpis(issues, as_of, rules),
        "severity": severity_breakdown(issues, severity_limits, as_of, rules),
        "critical": critical_defects(issues, as_of, rules),
        "health": health_summary(issues, rules),
        "aging": aging_summary(issues, severity_limits, as_of, rules),
        "due_by_day": due_by_business_day(issues, as_of, None, None, rules),
        "due_buckets": due_histogram(issues, as_of, None, rules),
        "categories": category_matrix(issues, process_groups, rules),
    }


def export_report(spark: SparkSession, issues: DataFrame, severity_limits: DataFrame,
                  process_groups: DataFrame, out_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                  scope_id: int = 0, rules: ReportRules = DEFAULT_RULES,
                  fmt: str = "parquet") -> DataFrame:
    """Publish the eight tables under ``out_dir/{table}``, partitioned by
    ``as_of`` and ``scope_id``; a rerun of the same day and scope replaces only
    that partition. Returns table_name, as_of, scope_id and the row count read
    back from each written partition. ``fmt`` is ``parquet``, ``csv`` (with a
    header) or ``json``.

    The issues are read once: narrowed to the columns the reports use and
    checkpointed in the shared folder, then all eight tables read that copy.
    """
    if fmt not in ("parquet", "csv", "json"):
        raise ValueError("fmt must be parquet, csv or json")
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    shared = cut_lineage(issues.select(*REPORT_INPUT_COLUMNS))
    tables = report_tables(shared, severity_limits, process_groups, day, rules)
    counts = []
    for name in REPORT_TABLES:
        # Each day and scope has its own folder, so that an empty report
        # replaces an earlier one too.
        path = f"{out_dir.rstrip('/')}/{name}/as_of={day}/scope_id={scope_id}"
        tables[name].write.mode("overwrite").option("header", True).format(fmt).save(path)
        written = spark.read.schema(tables[name].schema).format(fmt).option("header", True).load(path)
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(day).alias("as_of"),
            F.lit(scope_id).cast("long").alias("scope_id"), "row_count"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
