"""Parsing landed search pages into issue rows.

Each page body is parsed once with a declared schema whose values are
VARIANT, because tracker fields may hold objects, lists or scalars in any
page. Pages that are not valid JSON are kept aside for the quarantine with
their ids. Parsing, exploding the ``issues`` array and projecting the issue
columns all happen in the scan stage; no page body is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.functions.dates import strict_date
from defectlens.functions.labels import variant_label
from defectlens.operators.prepare import active_flag
from defectlens.session import path_exists
from defectlens.settings import DEFAULT_RULES, STANDARD_LABEL_FIELDS, ReportRules
from defectlens.sources.tables import literal_table

PAGE_SCHEMA = ("struct<values: array<struct<isLast: variant, nextPageToken: variant, issues: variant, _end: boolean>>, "
               "_corrupt_record: string>")
_ANY_SCHEMA = "struct<values: array<variant>, _corrupt_record: string>"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
                 "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

INGESTED_COLUMNS = (
    "extract_id", "page_id", "issue_key", "summary", "assignee", "priority", "status", "issue_type",
    "created_date", "workstream", "defect_type", "planned_completion_date", "business_process_l1",
    "responsible_org", "pre_test", "stage_found", "severity", "regions_impacted", "is_active",
)


INGESTED_SCHEMA = (
    "extract_id BIGINT, page_id BIGINT, issue_key STRING, summary STRING, assignee STRING, priority STRING, status STRING, "
    "issue_type STRING, created_date DATE, workstream STRING, defect_type STRING, planned_completion_date DATE, "
    "business_process_l1 STRING, responsible_org STRING, pre_test STRING, stage_found STRING, severity STRING, "
    "regions_impacted STRING, is_active BOOLEAN")


def read_issue_table(spark: SparkSession, path: str) -> DataFrame:
    """The typed issue table stored at ``path``; empty when no page had an issue yet."""
    if not path_exists(spark, path):
        return literal_table(spark, [], INGESTED_SCHEMA)
    return typed_ingested(spark.read.schema(INGESTED_SCHEMA).parquet(path))


def typed_ingested(df: DataFrame) -> DataFrame:
    """Ingested rows read back from storage, in their declared column types
    (partition folders would otherwise type ``extract_id`` by inference)."""
    return df.select(F.col("extract_id").cast("long"),
                     *[F.col(c) for c in INGESTED_COLUMNS if c != "extract_id"])


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``valid`` (the body is JSON), ``is_last`` and ``issues``
    (ARRAY<VARIANT>, NULL when the page has no issues array).

    Spark's parser stops at the end of the first value, so each body is read as
    the first element of an array with an end mark behind it: text after the
    page then breaks the array. A name repeated within an object is valid JSON
    and its last value counts; the session is set to read VARIANT values so.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    marked = F.concat(F.lit('{"values":['), F.col("body"), F.lit(',{"_end":true}]}'))
    with_doc = pages.withColumn("_doc", F.from_json(marked, PAGE_SCHEMA, _JSON_OPTIONS))
    page = F.get("_doc.values", F.lit(0))

    def two_values(doc: Column) -> Column:
        return F.coalesce(doc["_corrupt_record"].isNull() & (F.size(doc["values"]) == 2), F.lit(False))

    clean = two_values(F.col("_doc")) & F.coalesce(page.isNotNull() & F.get("_doc.values", F.lit(1))["_end"], F.lit(False))
    # A body that is JSON but not an object (say an array) fails the object
    # schema; only those rows are parsed a second time to tell them apart.
    valid = F.when(clean, F.lit(True)).otherwise(two_values(F.from_json(marked, _ANY_SCHEMA, _JSON_OPTIONS)))
    return with_doc.select(
        *[c for c in pages.columns if c != "body"],
        valid.alias("valid"),
        (clean & F.coalesce(F.try_variant_get(page["isLast"], "$", "boolean"), F.lit(False))).alias("is_last"),
        F.when(clean, F.try_variant_get(page["issues"], "$", "array<variant>")).alias("issues"))


def _field(issue: Column, name: str) -> Column:
    return F.try_variant_get(issue, f"$.fields.{name}", "variant")


def _label_fields(rules: ReportRules) -> list[tuple[str, str]]:
    return list(STANDARD_LABEL_FIELDS) + list(rules.custom_fields)


def issue_fields(issue: Column, rules: ReportRules = DEFAULT_RULES) -> list[Column]:
    """The raw parts of one issue element (a VARIANT): key, summary, creation
    text and one VARIANT per label field, each extracted once."""
    return [F.try_variant_get(issue, "$.key", "string").alias("_key"),
            _field(issue, "summary").alias("_summary"),
            F.try_variant_get(issue, "$.fields.created", "string").alias("_created"),
            *[_field(issue, name).alias(f"_f_{col}") for name, col in _label_fields(rules)]]


def issue_columns(rules: ReportRules = DEFAULT_RULES) -> list[Column]:
    """The typed issue columns, from the parts of ``issue_fields``."""
    summary_v = F.col("_summary")
    summary = (F.when(summary_v.isNull(), F.lit(""))
               .when(F.is_variant_null(summary_v), F.lit(None).cast("string"))
               .otherwise(F.try_variant_get(summary_v, "$", "string")))
    labels = {col: variant_label(F.col(f"_f_{col}"), rules.missing_label) for _, col in _label_fields(rules)}
    return [
        F.coalesce(F.col("_key"), F.lit("")).alias("issue_key"), summary.alias("summary"),
        labels["assignee"].alias("assignee"), labels["priority"].alias("priority"),
        labels["status"].alias("status"), labels["issue_type"].alias("issue_type"),
        strict_date(F.substring(F.col("_created"), 1, 10)).alias("created_date"),
        labels["workstream"].alias("workstream"), labels["defect_type"].alias("defect_type"),
        strict_date(labels["planned_completion_date"]).alias("planned_completion_date"),
        labels["business_process_l1"].alias("business_process_l1"),
        labels["responsible_org"].alias("responsible_org"), labels["pre_test"].alias("pre_test"),
        labels["stage_found"].alias("stage_found"), labels["severity"].alias("severity"),
        labels["regions_impacted"].alias("regions_impacted"),
    ]


def page_issue_rows(parsed: DataFrame, rules: ReportRules = DEFAULT_RULES,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per issue element of each valid page (``pos`` is the
    element's place in its page), with ``extract_id`` and ``page_id``.

    Each field is pulled out of the element once, in its own projection, and
    the label rules then read those columns.
    """
    # Pages without issues give one row without a position. A plain explode has
    # Spark filter them out before it, and like a filter on ``valid`` that is
    # pushed below the parse, which then reads every body twice.
    exploded = parsed.select(
        "extract_id", "page_id", *keep, F.posexplode_outer("issues").alias("pos", "_issue")).filter(F.col("pos").isNotNull())
    parts = exploded.select("extract_id", "page_id", *keep, "pos", *issue_fields(F.col("_issue"), rules))
    rows = parts.select("extract_id", "page_id", *keep, "pos", *issue_columns(rules))
    return rows.withColumn("is_active", active_flag(F.col("status"), rules))


QUARANTINE_SCHEMA = "page_id BIGINT, page_no INT, fetched_at TIMESTAMP, extract_id BIGINT"


def read_quarantine(spark, path: str) -> DataFrame:
    """A stored quarantine of invalid pages; empty when no page was invalid."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def quarantined_pages(parsed: DataFrame) -> DataFrame:
    """Pages whose body is not valid JSON, by id, each once."""
    return (parsed.filter(~F.col("valid"))
            .select("page_id", "extract_id", "page_no", "fetched_at")
            .dropDuplicates(["page_id"]))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
