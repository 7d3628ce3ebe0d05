"""Filter option lists: the distinct values users can pick from.

Each is an ``explode`` (for multi-value labels) and a ``distinct``; the
distinct is hash-aggregated per task before the shuffle, so the shuffle carries
at most one row per distinct value per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.functions.labels import tokens
from defectlens.operators.filters import active_issues
from defectlens.settings import DEFAULT_RULES, ReportRules


def _token_options(df: DataFrame, column: str, name: str, rules: ReportRules) -> DataFrame:
    tok = F.explode(tokens(F.col(column), rules.label_separator)).alias(name)
    return (df.select(tok)
              .filter(~F.col(name).isin("", rules.missing_label))
              .distinct())


def region_options(df: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Distinct region tokens as found, without '' and the missing label."""
    return _token_options(df, "regions_impacted", "region", rules)


def label_options(df: DataFrame, column: str = "org_display") -> DataFrame:
    """Distinct values of ``org_display`` or ``status``; the missing label is kept."""
    if column not in ("org_display", "status"):
        raise ValueError("column must be 'org_display' or 'status'")
    return df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()


def workstream_options(df: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Distinct workstream tokens among the active issues of ``df``."""
    return _token_options(active_issues(df), "workstream", "workstream", rules)
