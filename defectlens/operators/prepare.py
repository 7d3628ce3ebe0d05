"""Typing the landed flat extract, and flagging rows that break expectations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.functions.dates import as_date_col, strict_date
from defectlens.functions.labels import fill_missing
from defectlens.settings import DEFAULT_AS_OF, DEFAULT_RULES, ISSUE_COLUMNS, LABEL_COLUMNS, ReportRules


def active_flag(status: Column, rules: ReportRules = DEFAULT_RULES) -> Column:
    """True unless the status is exactly an inactive one; unknown statuses are active."""
    return ~status.isin(*rules.inactive_statuses)


def overdue_flag(is_active: Column, due: Column, as_of: dt.date | str | Column) -> Column:
    """Active, dated and due strictly before ``as_of``; never NULL."""
    return is_active & due.isNotNull() & F.coalesce(due < as_date_col(as_of), F.lit(False))


def prepare_issue_rows(raw: DataFrame, as_of: dt.date | str | Column = DEFAULT_AS_OF,
                       rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Type the landed flat extract (all text) into the issue table.

    One row per input row; repeated rows and keys stay. NULL labels become the
    missing label, other text is kept exactly. Dates become DATE only when the
    text is exactly a valid ``YYYY-MM-DD`` date. ``is_active`` and
    ``is_overdue`` are derived as of ``as_of``. A narrow projection: Spark
    prunes the columns a report does not read right down to the scan.
    """
    cols = {}
    for name in ISSUE_COLUMNS[:16]:
        c = F.col(name)
        if name in LABEL_COLUMNS:
            c = fill_missing(c, rules.missing_label)
        elif name in ("created_date", "planned_completion_date"):
            c = strict_date(c)
        cols[name] = c
    typed = raw.select(*[c.alias(n) for n, c in cols.items()])
    is_active = active_flag(F.col("status"), rules)
    return typed.withColumns({
        "is_active": is_active,
        "is_overdue": overdue_flag(is_active, F.col("planned_completion_date"), as_of),
    })


def validate_issue_rows(raw: DataFrame, as_of: dt.date | str | Column = DEFAULT_AS_OF,
                        rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Rows of the landed flat extract with at least one problem, and the problems.

    Codes: ``empty_key``, ``repeated_key`` (the key occurs in several rows),
    ``bad_created``, ``missing_created``, ``future_created``, ``bad_due`` and
    ``null_label`` (any column other than summary is NULL). Repeated rows are
    kept. Counting rows per key is one aggregation on ``issue_key`` joined back
    on the key; the aggregate is partial per task, so a hot key costs one row
    per task in the shuffle, not one per issue. What a row tells by itself is
    checked before the join, which then carries codes instead of the labels.
    """
    key_counts = (raw.groupBy("issue_key").agg(F.count(F.lit(1)).alias("_key_rows"))
                  .filter(F.col("_key_rows") > 1))
    created = F.col("created_date")
    created_ok = strict_date(created)
    due = F.col("planned_completion_date")
    label_cols = [c for c in ISSUE_COLUMNS[:16] if c != "summary"]
    null_label = F.lit(False)
    for c in label_cols:
        null_label = null_label | F.col(c).isNull()
    checks = [
        ("empty_key", F.col("issue_key") == ""),
        ("bad_created", (created != "") & created_ok.isNull()),
        ("missing_created", created == ""),
        ("future_created", created_ok > as_date_col(as_of)),
        ("bad_due", due.isNotNull() & ~due.isin("", rules.missing_label) & strict_date(due).isNull()),
        ("null_label", null_label),
    ]
    codes = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks
    ]))
    repeated = F.col("_key_rows").isNotNull()
    flagged = (raw.select("issue_key", codes.alias("_codes")).join(key_counts, "issue_key", "left")
               .filter((F.size("_codes") > 0) | repeated))
    problems = F.concat("_codes", F.when(repeated, F.array(F.lit("repeated_key"))).otherwise(F.array()))
    return flagged.select("issue_key", F.array_sort(problems).alias("problems"))
