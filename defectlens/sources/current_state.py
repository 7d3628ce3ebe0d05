"""The current-state issue table: one row per issue key, upserted by merges.

Plain Parquet has no MERGE, so each merge writes the merged table as a new
version folder (``version=N``) beside the previous ones and readers take the
highest complete version (one with Spark's ``_SUCCESS`` marker). A failed
merge leaves the previous version intact, and re-merging rows already merged
yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from defectlens.operators.ingest import reduce_current_state, state_as_candidates
from defectlens.session import path_exists


class CurrentStateStore:
    """A versioned current-state table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self, complete: bool = True) -> list[int]:
        """Version numbers present; only those fully written when ``complete``."""
        if not path_exists(self.spark, self.path):
            return []
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith("version="):
                continue
            if complete and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                continue
            found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def read(self) -> DataFrame | None:
        """The newest complete version, or None before the first merge."""
        versions = self._versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path}/version={versions[-1]}")

    def merge(self, candidates: DataFrame) -> None:
        """Upsert candidate rows: new keys are inserted, and a key's row is
        replaced when a candidate is newer; the first extract date is kept."""
        current = self.read()
        rows = candidates if current is None else state_as_candidates(current).unionByName(
            candidates.select(*state_as_candidates(current).columns))
        # A merge that died part-way leaves an incomplete folder; it is never
        # read, and the next merge takes a number past it.
        versions = self._versions(complete=False)
        nxt = (versions[-1] + 1) if versions else 1
        reduce_current_state(rows).write.parquet(f"{self.path}/version={nxt}")
