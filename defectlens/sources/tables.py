"""Readers of the landed tables, each with a declared schema.

Declaring the schema avoids a schema-inference pass over the files and keeps
column pruning and filter pushdown into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ISSUE_ROWS_SCHEMA = (
    "issue_key STRING, summary STRING, assignee STRING, priority STRING, status STRING, "
    "issue_type STRING, created_date STRING, workstream STRING, defect_type STRING, "
    "planned_completion_date STRING, business_process_l1 STRING, responsible_org STRING, "
    "pre_test STRING, stage_found STRING, severity STRING, regions_impacted STRING"
)
ISSUE_PAGES_SCHEMA = (
    "page_id BIGINT, extract_id BIGINT, page_no INT, fetched_at TIMESTAMP, body STRING"
)
REPORT_SCOPES_SCHEMA = (
    "scope_id BIGINT, scope_name STRING, project STRING, regions ARRAY<STRING>, "
    "orgs ARRAY<STRING>, statuses ARRAY<STRING>, exclude_statuses BOOLEAN, "
    "workstreams ARRAY<STRING>, created_at TIMESTAMP"
)
BACKLOG_SNAPSHOTS_SCHEMA = (
    "snapshot_date DATE, scope_id BIGINT, backlog BIGINT, written_at TIMESTAMP"
)
SEVERITY_LIMITS_SCHEMA = "severity STRING, limit_bdays INT, display_order INT"
PROCESS_GROUPS_SCHEMA = "business_process_l1 STRING, ws_group STRING, group_order INT"
ORG_RULES_SCHEMA = "prefix STRING, display_name STRING"

SCHEMAS = {
    "issue_rows": ISSUE_ROWS_SCHEMA,
    "issue_pages": ISSUE_PAGES_SCHEMA,
    "report_scopes": REPORT_SCOPES_SCHEMA,
    "backlog_snapshots": BACKLOG_SNAPSHOTS_SCHEMA,
    "severity_limits": SEVERITY_LIMITS_SCHEMA,
    "process_groups": PROCESS_GROUPS_SCHEMA,
    "org_rules": ORG_RULES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table: ``{data_dir}/{name}.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def issue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed flat extract: one all-text row per issue, as fetched."""
    return read_table(spark, data_dir, "issue_rows")


def issue_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw search responses: one row per landed page with its JSON body."""
    return read_table(spark, data_dir, "issue_pages")


def report_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved report filters."""
    return read_table(spark, data_dir, "report_scopes")


def backlog_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded backlog writes, before the last write of each day is chosen."""
    return read_table(spark, data_dir, "backlog_snapshots")


def severity_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aging limit in business days and display order per known severity."""
    return read_table(spark, data_dir, "severity_limits")


def process_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business process name -> reporting group and its display order."""
    return read_table(spark, data_dir, "process_groups")


def org_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation name prefix -> display name."""
    return read_table(spark, data_dir, "org_rules")


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small fixed table from literal rows, built inside the JVM.

    ``schema`` is ``"name TYPE, ..."``. Unlike ``createDataFrame`` on Python
    rows, this needs no Python worker and stays in the optimizer's view as
    literals.
    """
    fields = [tuple(part.strip().split(None, 1)) for part in schema.split(",")]
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in fields])
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
