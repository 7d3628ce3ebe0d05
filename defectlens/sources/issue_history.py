"""The stored history of issues: one observation per issue and extract date.

Observations are stored in one partition per extract date. Merging extracts
rewrites only the partitions of their own dates, so an extract that lands late
takes its place by date, and merging one again changes nothing. One writer per
date at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from defectlens.operators.observations import OBSERVED_COLUMNS, ORDER_COLUMNS, daily_observations, issue_versions
from defectlens.session import broadcast_if_small, cut_lineage, path_exists
from defectlens.sources.tables import literal_table

OBSERVATION_SCHEMA = (
    "issue_key STRING, extract_id BIGINT, fetched_at TIMESTAMP, page_id BIGINT, pos INT, status STRING, assignee STRING, "
    "severity STRING, responsible_org STRING, workstream STRING, planned_completion_date DATE, issue_type STRING, "
    "created_date DATE, regions_impacted STRING, is_active BOOLEAN, extract_date DATE")


class IssueHistoryStore:
    """The observations stored at ``path``, and the versions that follow from them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def observations(self) -> DataFrame:
        """All stored observations; no rows before the first merge."""
        if not path_exists(self.spark, self.path):
            return literal_table(self.spark, [], OBSERVATION_SCHEMA)
        return self.spark.read.schema(OBSERVATION_SCHEMA).parquet(self.path)

    def versions(self) -> DataFrame:
        """Every issue's versions, without overlaps or gaps."""
        return issue_versions(self.observations())

    def merge(self, candidates: DataFrame) -> None:
        """Adds issue rows (``ingest.current_state_candidates``) to the history.

        Of several rows for an issue and date, stored or new, the newest stays.
        """
        columns = ["issue_key", "extract_date", *ORDER_COLUMNS, *OBSERVED_COLUMNS]
        rows = daily_observations(candidates)
        if path_exists(self.spark, self.path):
            # The merged days are set down first: a partition can't be overwritten while it is read.
            rows = cut_lineage(rows)
            days = broadcast_if_small(rows.select("extract_date").distinct())
            stored = self.observations().join(days, "extract_date", "left_semi")
            rows = cut_lineage(daily_observations(rows.select(columns).union(stored.select(columns))))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("extract_date").parquet(self.path)
