"""Streaming ingestion of landed search pages.

Landed pages arrive as files in a folder, in any order and hours apart. Two
streaming jobs read them:

* ``start_page_ingest`` writes the typed issue rows of each page exactly once
  to a Parquet table partitioned by extract (and micro-batch), and invalid
  pages to a quarantine. Copies of a page are dropped by a streaming
  de-duplication on ``page_id`` (its state is one id per landed page); each
  micro-batch is parsed once and overwrites only its own partitions, so a
  replay after a failure repeats nothing, and the checkpoint records progress,
  so a restart resumes without losing a page.
* ``start_backlog_by_extract`` keeps per-extract backlog counts in streaming
  state and writes each micro-batch's updated counts to its own folder,
  keyed by batch id, so a replayed batch overwrites its own output;
  ``read_backlog_by_extract`` takes the newest counts of each extract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from defectlens.functions.labels import variant_label
from defectlens.operators.prepare import active_flag
from defectlens.session import path_exists
from defectlens.settings import DEFAULT_RULES, ReportRules
from defectlens.sources.pages import INGESTED_COLUMNS, page_issue_rows, parse_pages, utc_date
from defectlens.sources.tables import ISSUE_PAGES_SCHEMA, literal_table


def landed_pages(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed page rows from the Parquet files under ``source``,
    each page id once."""
    reader = spark.readStream.schema(ISSUE_PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).dropDuplicates(["page_id"])


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")


def start_page_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                      once: bool = True, max_files_per_trigger: int | None = None,
                      rules: ReportRules = DEFAULT_RULES) -> StreamingQuery:
    """Start the ingest stream; returns the query.

    Each micro-batch of newly landed pages is parsed once and written twice:
    typed rows to ``issues`` and invalid pages to ``quarantine``, both
    partitioned by extract and micro-batch id. A micro-batch replayed after
    a failure overwrites exactly its own partitions, so every page lands
    once.
    """
    parsed = parse_pages(landed_pages(spark, source, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            tag = F.lit(batch_id).cast("long").alias("batch_id")
            rows = page_issue_rows(batch, rules).select(*INGESTED_COLUMNS, tag)
            bad = batch.filter(~F.col("valid")).select("page_id", "extract_id", "page_no", "fetched_at", tag)
            for frame, name in ((rows, "issues"), (bad, "quarantine")):
                (frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                    .partitionBy("extract_id", "batch_id").parquet(f"{out_dir}/{name}"))
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, once).start()


def _page_counts(issues: Column, rules: ReportRules) -> list[Column]:
    """Per page, from its issues array: rows, bugs, backlog and open bugs."""
    def type_of(i: Column) -> Column:
        return variant_label(F.try_variant_get(i, "$.fields.issuetype", "variant"), rules.missing_label)

    def status_of(i: Column) -> Column:
        return variant_label(F.try_variant_get(i, "$.fields.status", "variant"), rules.missing_label)

    def count(pred) -> Column:
        return F.coalesce(F.size(F.filter(issues, pred)), F.lit(0)).cast("long")

    def bug(i: Column) -> Column:
        return type_of(i) == rules.bug_type

    return [
        F.greatest(F.coalesce(F.size(issues), F.lit(0)), F.lit(0)).cast("long").alias("issues"),
        count(bug).alias("bugs"),
        count(lambda i: bug(i) & (status_of(i) != rules.resolved_status)).alias("backlog"),
        count(lambda i: bug(i) & active_flag(status_of(i), rules)).alias("open_bugs"),
    ]


COUNTS_SCHEMA = ("extract_id BIGINT, first_fetched_at TIMESTAMP, issues BIGINT, bugs BIGINT, backlog BIGINT, "
                 "open_bugs BIGINT, batch_id BIGINT")


def start_backlog_by_extract(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                             once: bool = True, max_files_per_trigger: int | None = None,
                             rules: ReportRules = DEFAULT_RULES) -> StreamingQuery:
    """Start the per-extract backlog stream; returns the query."""
    parsed = parse_pages(landed_pages(spark, source, max_files_per_trigger))
    per_page = parsed.select("extract_id", "fetched_at", *_page_counts(F.col("issues"), rules))
    per_extract = per_page.groupBy("extract_id").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        *[F.sum(c).alias(c) for c in ("issues", "bugs", "backlog", "open_bugs")])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out_dir))

    writer = (per_extract.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, once).start()


def read_backlog_by_extract(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest counts of each extract written by the backlog stream."""
    if not path_exists(spark, out_dir):
        return literal_table(spark, [], "extract_id BIGINT, extract_date DATE, issues BIGINT, bugs BIGINT, backlog BIGINT, open_bugs BIGINT")
    written = spark.read.schema(COUNTS_SCHEMA).parquet(out_dir)
    newest = written.groupBy("extract_id").agg(F.max(F.struct(
        "batch_id", "first_fetched_at", "issues", "bugs", "backlog", "open_bugs")).alias("_n"))
    return newest.select("extract_id", utc_date(F.col("_n.first_fetched_at")).alias("extract_date"),
                         *[F.col(f"_n.{c}").alias(c) for c in ("issues", "bugs", "backlog", "open_bugs")])
