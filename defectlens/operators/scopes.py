"""Saved report scopes: applying one scope, and reports for every scope at once.

A scope selects issues by project, regions, organisations and statuses,
combined with AND (its workstreams feed only the schedule reports). A NULL
or empty selection selects all; NULL elements inside one are ignored.

Reports for all scopes never pair every scope with every issue. Issue rows are
first aggregated into *profiles*: one row per distinct combination of the
attributes scopes can select on, plus the report's own grouping columns, with
the report's conditional counts. Scopes restrict few different combinations of
attributes. For each of these patterns the profiles are summed up to the
attributes that it restricts, and only those sums meet the scopes, in an
equi-join on the pattern and one key per attribute. A scope without
restrictions thus reads one row per report group. Multi-value attributes
(regions, workstreams) offer one key per token, so a pair found through several
tokens is counted once. Excluded statuses are handled by subtraction: all
statuses, minus the sums whose status is excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.functions.labels import has_any_token, tokens
from defectlens.functions.text import project_of
from defectlens.settings import DEFAULT_RULES, ReportRules

_DIMS = ("project", "regions_impacted", "org_display", "status")


def _selection(col: str) -> Column:
    """A scope selection with NULL elements dropped and duplicates removed;
    NULL when nothing is left (select all)."""
    arr = F.array_distinct(F.filter(F.col(col), lambda x: x.isNotNull()))
    return F.when(F.size(arr) > 0, arr)


def clean_scopes(scopes: DataFrame) -> DataFrame:
    """Scope selections normalised: ``regions``, ``orgs``, ``statuses`` and
    ``workstreams`` NULL when they select all; ``exclude`` true only when
    statuses are excluded."""
    statuses = _selection("statuses")
    return scopes.select(
        "scope_id", "project",
        _selection("regions").alias("regions"), _selection("orgs").alias("orgs"),
        statuses.alias("statuses"),
        (F.coalesce(F.col("exclude_statuses"), F.lit(False)) & statuses.isNotNull()).alias("exclude"),
        _selection("workstreams").alias("workstreams"))


def scope_row(scopes: DataFrame, scope_id: int) -> dict:
    """The cleaned selections of one scope; an unknown scope is an error."""
    rows = clean_scopes(scopes.filter(F.col("scope_id") == scope_id)).limit(2).collect()
    if not rows:
        raise ValueError(f"unknown scope_id {scope_id}")
    return rows[0].asDict()


def apply_scope(df: DataFrame, scope: dict, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Issues (with ``org_display``) passing one scope's selections."""
    cond = F.lit(True)
    if scope.get("project") is not None:
        cond = cond & F.col("issue_key").startswith(scope["project"] + "-")
    if scope.get("regions"):
        cond = cond & has_any_token(F.col("regions_impacted"), scope["regions"], rules.label_separator)
    if scope.get("orgs"):
        cond = cond & F.col("org_display").isin(*scope["orgs"])
    if scope.get("statuses"):
        hit = F.col("status").isin(*scope["statuses"])
        cond = cond & (~hit if scope.get("exclude") else hit)
    return df.filter(cond)


def _scope_keys(scopes: DataFrame, with_workstreams: bool) -> DataFrame:
    """Join keys of every scope: one row per scope, part and selected value.

    ``part`` 0 counts with sign +1; an excluding scope adds part 1, its
    excluded statuses, with sign -1.
    """
    s = clean_scopes(scopes)
    base = s.select(
        "scope_id", F.col("project").alias("k_project"),
        F.explode_outer("regions").alias("k_region"),
        "orgs", "statuses", "exclude", "workstreams")
    base = base.select("scope_id", "k_project", "k_region",
                       F.explode_outer("orgs").alias("k_org"), "statuses", "exclude", "workstreams")
    if with_workstreams:
        base = base.select("scope_id", "k_project", "k_region", "k_org", "statuses", "exclude",
                           F.explode_outer("workstreams").alias("k_ws"))
    extra = ["k_ws"] if with_workstreams else []
    included = base.select(
        "scope_id", "k_project", "k_region", "k_org", *extra,
        F.explode_outer(F.when(~F.col("exclude"), F.col("statuses"))).alias("k_status"),
        F.lit(0).alias("part"), F.lit(1).alias("sign"))
    excluded = base.filter(F.col("exclude")).select(
        "scope_id", "k_project", "k_region", "k_org", *extra,
        F.explode("statuses").alias("k_status"), F.lit(1).alias("part"), F.lit(-1).alias("sign"))
    return included.unionByName(excluded)


# The issue-side source of each key: (key, column, multi-valued).
_KEY_SOURCES = (("k_project", "project", False), ("k_region", "regions_impacted", True),
                ("k_org", "org_display", False), ("k_status", "status", False))
_WS_SOURCE = ("k_ws", "workstream", True)


def _pattern(key_cols: list[str]) -> Column:
    """Which keys a scope restricts, as a number with one bit per key."""
    return sum((F.when(F.col(k).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, k in enumerate(key_cols)), F.lit(0))


def _count_by_pattern(profiles: DataFrame, sources: list[tuple[str, str, bool]], patterns: list[int],
                      group_cols: Sequence[str], names: list[str]) -> DataFrame:
    """Counts per restriction pattern, grouped by only the attributes it restricts.

    An attribute that the pattern leaves open is NULL, so the pattern without
    any restriction has one row per report group, however many issues there are.
    """
    nothing = F.lit(None).cast("string")
    attributes = [F.struct(F.lit(p).alias("_pattern"),
                           *[(F.col(col) if p >> i & 1 else nothing).alias(f"_{key}") for i, (key, col, _) in enumerate(sources)])
                  for p in patterns]
    return (profiles.select(*group_cols, *names, F.inline(F.array(*attributes)))
            .groupBy("_pattern", *[f"_{key}" for key, _, _ in sources], *group_cols)
            .agg(*[F.sum(n).alias(n) for n in names]))


def per_scope_counts(issues: DataFrame, scopes: DataFrame, group_cols: Sequence[str],
                     conditions: Sequence[tuple[str, Column]], with_workstreams: bool = False,
                     rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Conditional counts per (scope, group) over the issues each scope selects.

    ``issues`` need ``issue_key``, ``regions_impacted``, ``org_display``,
    ``status`` (and ``workstream`` when ``with_workstreams``), plus whatever
    ``group_cols`` and ``conditions`` read. Returns ``scope_id``, the group
    columns and one BIGINT per condition, for (scope, group) pairs with at
    least one selected issue row; callers fill in zeros.
    """
    dims = list(_DIMS) + (["workstream"] if with_workstreams else [])
    names = [n for n, _ in conditions]
    extra = [c for c in group_cols if c not in dims]
    # A scope's project keeps keys starting with "PROJECT-"; a key without a
    # hyphen belongs to no project (NULL matches only unrestricted scopes).
    key = F.col("issue_key")
    profiles = (issues.withColumn("project", F.when(key.contains("-"), project_of(key)))
                .groupBy(*dims, *extra)
                .agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(c).alias(n) for n, c in conditions]))
    sources = list(_KEY_SOURCES) + ([_WS_SOURCE] if with_workstreams else [])
    key_cols = [k for k, _, _ in sources]
    keys = _scope_keys(scopes, with_workstreams).withColumn("_scope_pattern", _pattern(key_cols))
    # At most 2^5 patterns, whatever the number of scopes.
    patterns = [r[0] for r in keys.select("_scope_pattern").distinct().limit(2 ** len(key_cols)).collect()]
    if not patterns:
        patterns = [0]
    offered = _count_by_pattern(profiles, sources, patterns, group_cols, ["_rows", *names])
    identity = [c for c in offered.columns if c not in ("_rows", *names)]
    cond = F.col("_pattern") == F.col("_scope_pattern")
    for i, (key, _, multi) in enumerate(sources):
        if multi:
            restricted = F.col("_pattern").bitwiseAND(F.lit(1 << i)) != 0
            values = F.array_distinct(tokens(F.col(f"_{key}"), rules.label_separator))
            offered = offered.withColumn(f"_one{key}", F.explode(
                F.when(restricted, values).otherwise(F.array(F.lit(None).cast("string")))))
            cond = cond & F.col(f"_one{key}").eqNullSafe(F.col(key))
        else:
            cond = cond & F.col(f"_{key}").eqNullSafe(F.col(key))
    matched = offered.join(keys, cond).select("scope_id", "part", "sign", *identity, "_rows", *names)
    # A pair found through several tokens is the same pair: count it once.
    pairs = matched.dropDuplicates(["scope_id", "part", *identity])
    return (pairs.groupBy("scope_id", *group_cols)
            .agg(F.sum(F.col("_rows") * F.col("sign")).alias("_rows"),
                 *[F.sum(F.col(n) * F.col("sign")).cast("long").alias(n) for n in names])
            .filter(F.col("_rows") > 0))
