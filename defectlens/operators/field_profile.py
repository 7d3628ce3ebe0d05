"""What the tracker delivers in each field, used by the issue table or not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.functions.labels import variant_label
from defectlens.operators.ingest import extract_dates
from defectlens.session import broadcast_if_small
from defectlens.settings import DEFAULT_RULES, STANDARD_LABEL_FIELDS, ReportRules
from defectlens.sources.pages import parse_pages


def tracker_field_profile(pages: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """How often each field of the landed issues is present and filled, and when.

    A field is filled where its label is neither empty nor the missing label.
    A ``last_filled`` before the latest extract shows a field that was renamed or
    emptied in the tracker. ``column_name`` is the issue column that it fills.

    Rows are counted in the tasks that parse them. Copies of a page are counted
    too, and each count is then divided by the number of copies, so neither
    pages nor issues are shuffled to drop them.
    """
    copies = broadcast_if_small(pages.groupBy("page_id").agg(F.count(F.lit(1)).alias("_copies")).filter("_copies > 1"))
    issues = (parse_pages(pages).select("page_id", "extract_id", F.explode("issues").alias("_issue"))
              .join(copies, "page_id", "left").join(broadcast_if_small(extract_dates(pages)), "extract_id"))
    fields = issues.select("extract_date", F.coalesce("_copies", F.lit(1)).alias("_copies"), F.explode(
        F.try_variant_get("_issue", "$.fields", "map<string,variant>")).alias("field", "_value"))
    label = variant_label(F.col("_value"), rules.missing_label)
    # Equal labels have equal digests, which keeps long texts out of the shuffle.
    digest = F.when((F.col("_label") != "") & (F.col("_label") != rules.missing_label), F.unhex(F.sha2("_label", 256)))
    counted = (fields.select("extract_date", "_copies", "field", label.alias("_label"))
               .groupBy("field", "_copies", digest.alias("_digest"))
               .agg(F.count(F.lit(1)).alias("_rows"), F.min("extract_date").alias("_first"), F.max("extract_date").alias("_last"))
               .withColumn("_rows", F.expr("_rows div _copies")))
    filled = F.col("_digest").isNotNull()
    columns = (("summary", "summary"), ("created", "created_date"), *STANDARD_LABEL_FIELDS, *rules.custom_fields)
    return counted.groupBy("field").agg(
        F.sum("_rows").alias("issues"), F.coalesce(F.sum(F.when(filled, F.col("_rows"))), F.lit(0)).alias("filled"),
        F.count_distinct("_digest").alias("labels"),
        F.min(F.when(filled, F.col("_first"))).alias("first_filled"), F.max(F.when(filled, F.col("_last"))).alias("last_filled"),
    ).select("field", F.coalesce(*[F.when(F.col("field") == name, F.lit(column)) for name, column in columns]).alias("column_name"),
             "issues", "filled", "labels", "first_filled", "last_filled")
