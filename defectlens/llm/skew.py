"""Attaching per-group results to rows when one group may hold most rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.session import new_run_dir

#: Spark's setting to delete the shuffle files of a query when it ends.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: A group above this share of all rows is hot. There can be at most
#: ``1 / HOT_SHARE`` such groups, so they always fit a broadcast.
HOT_SHARE = 0.001


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    Cuts the lineage, so that a lost executor costs no recomputation, and lets
    several later steps read the same rows. The shuffle files behind them are
    then of no more use; they are deleted at once instead of when the driver
    happens to collect its garbage.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/{uuid.uuid4().hex}"
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, n_rows: int) -> DataFrame:
    """Left join of ``rows`` with one row per ``key`` from ``groups``.

    ``size`` names the column of ``groups`` with the number of rows that carry
    the key, and ``n_rows`` is the number of all rows. Groups above
    ``HOT_SHARE`` of the rows are broadcast: by their size there are at most
    ``1 / HOT_SHARE`` of them. Their rows enter the shuffle of the remaining
    join without a key and are spread evenly, so no task receives a hot group.
    A null key matches nothing. ``rows`` must not have the other columns of
    ``groups``.
    """
    values = [c for c in groups.columns if c != key]
    hot = F.col(size) > F.lit(n_rows * HOT_SHARE)
    packed = F.struct(*values)
    frequent = groups.filter(hot).select(F.col(key).alias("_hot_key"), packed.alias("_hot"))
    others = groups.filter(~hot).select(F.col(key).alias("_key"), F.lit(0).alias("_spread"), packed.alias("_found"))
    marked = rows.join(F.broadcast(frequent), F.col(key) == F.col("_hot_key"), "left")
    # Rows that need no partner get distinct values of the second key column.
    needs = F.col("_hot").isNull() & F.col(key).isNotNull()
    marked = (marked.withColumn("_row_key", F.when(needs, F.col(key)))
              .withColumn("_row_spread", F.when(needs, F.lit(0)).otherwise(
                  (F.rand(7) * 1_000_000).cast("int") + 1)))
    joined = marked.join(others, (F.col("_row_key") == F.col("_key")) & (F.col("_row_spread") == F.col("_spread")), "left")
    both = F.coalesce("_hot", "_found")
    return joined.select(*rows.columns, *[both[c].alias(c) for c in values])
