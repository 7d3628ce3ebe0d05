"""Numbered, totally ordered lists without funnelling rows through one task.

``row_number()`` over a window with no partition key moves every row into a
single task. Instead rows are range-partitioned on the sort key, sorted within
each partition, and numbered as the partition's offset (a running sum over the
per-partition counts, one row per partition) plus the row's place inside its
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.session import cut_lineage


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... in the total order ``order``.

    ``order`` should break every tie that matters; rows equal on all of it get
    adjacent positions in an arbitrary order. The numbered rows are
    checkpointed in the shared folder once, so both the per-partition counts
    and the rows read the same partitioning, and a lost executor does not
    renumber anything.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A row id as the last sort key lets the range partitioner split even a
    # very large group of identical rows over many partitions; identical rows
    # still come out next to each other.
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    order = [*order, F.col("_tie").asc()]
    ranged = (keyed.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumns({"_pid": F.spark_partition_id(),
                              "_rid": F.monotonically_increasing_id()}))
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the window over it is bounded by the partition count.
    offsets = counts.select("_pid", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local_index = F.col("_rid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = ranged.join(F.broadcast(offsets), "_pid")
    return (numbered.withColumn(name, F.col("_offset") + local_index + 1)
                    .drop("_pid", "_rid", "_offset", "_tie"))
