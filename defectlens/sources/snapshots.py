"""The backlog snapshot history: loading it, and recording new days.

The stored history is a Parquet table partitioned by ``snapshot_date`` with
one row per (scope, day). Recording a day rewrites only that day's partition
(dynamic partition overwrite), so other days are never touched and a rerun of
the same day replaces its own rows. One writer per day at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.session import broadcast_if_small, cut_lineage, path_exists
from defectlens.sources.tables import literal_table

HISTORY_SCHEMA = "snapshot_date DATE, scope_id BIGINT, backlog BIGINT, written_at TIMESTAMP, source STRING"

#: Where a value comes from unless its row says otherwise.
RECORDED = "recorded"

# Up to this many days written at once are listed as literals, so the read of
# the stored history is pruned to their partitions.
MAX_LISTED_DAYS = 1_000


def last_write_per_day(writes: DataFrame) -> DataFrame:
    """One row per (scope_id, snapshot_date): the write with the greatest
    ``written_at``, the larger backlog on a tie. Exact repeats change nothing.

    A max over (written_at, backlog) is combined per task before the shuffle.
    """
    kept = ["written_at", "backlog", *(["source"] if "source" in writes.columns else [])]
    last = F.max(F.struct(*kept))
    return (writes.groupBy("scope_id", "snapshot_date").agg(last.alias("_last"))
            .select("snapshot_date", "scope_id", "_last.backlog", "_last.written_at", *[f"_last.{c}" for c in kept[2:]]))


def _with_source(rows: DataFrame) -> DataFrame:
    source = F.coalesce("source", F.lit(RECORDED)) if "source" in rows.columns else F.lit(RECORDED)
    return rows.select("snapshot_date", "scope_id", "backlog", "written_at", source.alias("source"))


def empty_history(spark: SparkSession) -> DataFrame:
    return literal_table(spark, [], HISTORY_SCHEMA)


def load_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history at ``path``; zero rows when nothing is stored yet.

    A store that exists but cannot be read raises: an unreadable history is
    never silently replaced by an empty one.
    """
    if not path_exists(spark, path):
        return empty_history(spark)
    return last_write_per_day(_with_source(spark.read.schema(HISTORY_SCHEMA).parquet(path)))


def _write_days(rows: DataFrame, path: str) -> None:
    (_with_source(rows).select("scope_id", "backlog", "written_at", "source", "snapshot_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_date").parquet(path))


def seed_history(history: DataFrame, path: str) -> None:
    """Store a whole history (one row per scope and day) at ``path``."""
    _write_days(history, path)


def upsert_days(spark: SparkSession, path: str, new_rows: DataFrame) -> None:
    """Write ``new_rows`` (snapshot_date, scope_id, backlog, written_at and,
    where not recorded on the day itself, their ``source``) into
    the store: each (scope, day) they hold is replaced or added; other scopes
    of those days and all other days stay.

    Only the partitions of the days written are read (pruned by the listed
    days) and rewritten. The merged
    days are checkpointed first, because a partition cannot be overwritten
    while the same job still reads it.
    """
    new_rows = cut_lineage(_with_source(new_rows))
    if path_exists(spark, path):
        days = new_rows.select("snapshot_date").distinct()
        listed = [r[0] for r in days.limit(MAX_LISTED_DAYS + 1).collect()]
        stored_writes = _with_source(spark.read.schema(HISTORY_SCHEMA).parquet(path))
        if len(listed) <= MAX_LISTED_DAYS:
            # Literal days prune the scan to their partitions.
            stored_writes = stored_writes.filter(F.col("snapshot_date").isin(listed))
        else:
            stored_writes = stored_writes.join(broadcast_if_small(days), "snapshot_date", "left_semi")
        stored = last_write_per_day(stored_writes)
        kept = stored.join(new_rows.select("snapshot_date", "scope_id"),
                           ["snapshot_date", "scope_id"], "left_anti")
        merged = cut_lineage(kept.unionByName(new_rows))
    else:
        merged = new_rows
    _write_days(merged, path)
