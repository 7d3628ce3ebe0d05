"""Workstream categories and the cross-tabs of open bugs.

Categories overlap and read the whole joined workstream string, so label order
matters: ``Data - Migration, Finance`` is Data while ``Finance, Data`` is not.
Each matrix is one aggregation with a conditional count per cell, grouped by
process group; the Total rows are a global aggregate of that small result, so
they exist even when no issue is left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.operators.enrich import calendar_age, with_process_group
from defectlens.operators.filters import open_bugs
from defectlens.settings import DEFAULT_AS_OF, DEFAULT_RULES, ReportRules

AGE_COLUMNS = ("age_0", "age_1", "age_2", "age_3", "age_4_plus")


def category_flags(workstream: Column | None = None) -> list[tuple[str, Column]]:
    """Security, Integration, Data and Functional as conditions on the label.

    Security: contains ``SAP Security`` (case-sensitive). Integration:
    contains ``integration`` in any case. Data: in lower case equals ``data``,
    or starts with ``data -`` and does not contain ``data - signavio``.
    Functional: none of the three.
    """
    ws = F.col("workstream") if workstream is None else workstream
    lowered = F.lower(ws)
    security = ws.contains("SAP Security")
    integration = lowered.contains("integration")
    data = (lowered == "data") | (lowered.startswith("data -") & ~lowered.contains("data - signavio"))
    functional = ~(security | integration | data)
    return [("Security", security), ("Integration", integration), ("Data", data),
            ("Functional", functional)]


def classify_workstream(df: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """One row per open bug and category it has (up to three per bug)."""
    cats = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in category_flags()]))
    return (open_bugs(df, rules)
            .select("issue_key", "workstream", F.explode(cats).alias("category")))


def _age_cells(days: Column) -> list[tuple[str, Column]]:
    return [("age_0", days == 0), ("age_1", days == 1), ("age_2", days == 2),
            ("age_3", days == 3), ("age_4_plus", days >= 4), ("total", F.lit(True))]


def _cat_key(name: str) -> str:
    return name.lower()


def age_matrix(df: DataFrame, process_groups: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
               rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per category: open bugs by process group and calendar age (0..3, 4+).

    ``total`` counts every row, negative ages included, so it may exceed the
    five cells. Each category always has a Total row (zeros when empty);
    groups without rows are absent.
    """
    total_order = process_groups.select(F.max("group_order") + 2).scalar()
    bugs = with_process_group(open_bugs(df, rules), process_groups, rules)
    # Flags and age are computed once per row; the cell counts then read
    # plain columns, which keeps the aggregate small to plan and compile.
    flags = bugs.select("ws_group", "group_order",
                        calendar_age(F.col("created_date"), as_of).alias("_days"),
                        *[cond.alias(f"_is_{_cat_key(cat)}") for cat, cond in category_flags()])
    days = F.col("_days")
    cells = [(f"{_cat_key(cat)}__{age}", F.col(f"_is_{_cat_key(cat)}") & age_cond)
             for cat, _ in category_flags() for age, age_cond in _age_cells(days)]
    grouped = flags.groupBy("ws_group", "group_order").agg(
        *[F.count_if(cond).alias(name) for name, cond in cells])
    totals = grouped.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name, _ in cells]).select(
        F.lit(rules.total_label).alias("ws_group"), total_order.cast("int").alias("group_order"),
        *[F.col(name) for name, _ in cells])
    cols = [c for c, _ in _age_cells(F.lit(0))]

    def unpivot(frame: DataFrame) -> DataFrame:
        rows = [F.struct(F.lit(cat).alias("category"),
                         *[F.col(f"{_cat_key(cat)}__{c}").cast("long").alias(c) for c in cols])
                for cat, _ in category_flags()]
        return frame.select("ws_group", F.col("group_order").cast("int"), F.inline(F.array(*rows)))

    per_group = unpivot(grouped).filter(F.col("total") > 0)
    return (per_group.unionByName(unpivot(totals))
            .select("category", "ws_group", "group_order", *cols))


def category_matrix(df: DataFrame, process_groups: DataFrame,
                    rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Open bugs by process group and category, with a Total row.

    A row's ``total`` is the sum of its four category cells, so a bug in two
    categories counts twice. Groups without open bugs are absent; the Total
    row is always present.
    """
    total_order = process_groups.select(F.max("group_order") + 2).scalar()
    bugs = with_process_group(open_bugs(df, rules), process_groups, rules)
    cats = [(_cat_key(name), cond) for name, cond in category_flags()]
    flags = bugs.select("ws_group", "group_order", *[cond.alias(f"_is_{name}") for name, cond in cats])
    grouped = flags.groupBy("ws_group", "group_order").agg(
        *[F.count_if(F.col(f"_is_{name}")).alias(name) for name, _ in cats])
    totals = grouped.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name, _ in cats]).select(
        F.lit(rules.total_label).alias("ws_group"), total_order.cast("int").alias("group_order"),
        *[F.col(name) for name, _ in cats])
    both = grouped.select("ws_group", F.col("group_order").cast("int"),
                          *[F.col(name) for name, _ in cats]).unionByName(totals)
    total = sum((F.col(name) for name, _ in cats), F.lit(0))
    return both.select("ws_group", "group_order",
                       *[F.col(name).cast("long").alias(name) for name, _ in cats],
                       total.cast("long").alias("total"))
