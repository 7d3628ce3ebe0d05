"""Every saved scope's backlog on every day, from the daily extracts.

An issue keeps its last observed state until it is observed again. Only the days
on which its state changes are counted, as moves from an old state to a new one;
running sums of what entered and departed then give the backlog of any day.
Nothing is merged anew for each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.functions.labels import tokens
from defectlens.functions.text import project_of
from defectlens.operators.enrich import normalize_org
from defectlens.operators.scopes import clean_scopes
from defectlens.session import broadcast_if_small
from defectlens.settings import DEFAULT_RULES, ReportRules

#: Attributes of an issue that can change and that scopes restrict, with the selection.
_ATTRIBUTES = (("regions_impacted", "regions"), ("org_display", "orgs"), ("status", "statuses"))


def _restrictions() -> Column:
    """What a scope restricts, as a number with one bit for each attribute and one for the project."""
    selections = ["project", *[s for _, s in _ATTRIBUTES]]
    return sum((F.when(F.col(s).isNotNull(), 1 << i).otherwise(0) for i, s in enumerate(selections)), F.lit(0))


def _moves(observations: DataFrame, org_rules: DataFrame, rules: ReportRules) -> DataFrame:
    """Per day, how many issues moved between two states of the backlog.

    A state is null while an issue doesn't count in any backlog.
    """
    counts = (F.col("issue_type") == rules.bug_type) & (F.col("status") != rules.resolved_status)
    state = F.when(counts, F.struct(*[c for c, _ in _ATTRIBUTES]))
    key = F.col("issue_key")
    by_date = Window.partitionBy("issue_key").orderBy("extract_date")
    return (normalize_org(observations, org_rules, rules)
            .select("issue_key", "extract_date", state.alias("new"))
            .withColumn("old", F.lag("new").over(by_date)).filter(~F.col("new").eqNullSafe(F.col("old")))
            .groupBy(F.when(key.contains("-"), project_of(key)).alias("project"), F.col("extract_date").alias("day"), "old", "new")
            .agg(F.count(F.lit(1)).alias("n")))


def backlog_moves(observations: DataFrame, scopes: DataFrame, org_rules: DataFrame,
                  rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per scope and day with any: ``entered`` and ``departed`` issues of its backlog.

    Scopes restrict few combinations of attributes. For each of them, moves are
    summed up to the attributes it restricts before they meet the scopes.
    """
    selected = broadcast_if_small(clean_scopes(scopes).drop("workstreams").withColumn("restricts", _restrictions()))
    combinations = [r[0] for r in selected.select("restricts").distinct().collect()]  # 16 at most

    def only(state: str, bits: int) -> Column:
        nothing = F.lit(None).cast("string")
        return F.when(F.col(state).isNotNull(), F.struct(*[
            (F.col(f"{state}.{c}") if bits >> i & 1 else nothing).alias(c) for i, (c, _) in enumerate(_ATTRIBUTES, 1)]))

    reduced = F.array(*[F.struct(F.lit(b).alias("restricts"), (F.col("project") if b & 1 else F.lit(None).cast("string")).alias("project"),
                                 only("old", b).alias("old"), only("new", b).alias("new")) for b in combinations or [0]])
    moves = (_moves(observations, org_rules, rules).select("day", "n", F.inline(reduced))
             .filter(~F.col("new").eqNullSafe(F.col("old")))
             .groupBy("restricts", "project", "day", "old", "new").agg(F.sum("n").alias("n")))

    def passes(state: str) -> Column:
        regions = F.arrays_overlap(tokens(F.col(f"{state}.regions_impacted"), rules.label_separator), F.col("regions"))
        orgs = F.array_contains("orgs", F.col(f"{state}.org_display"))
        statuses = F.array_contains("statuses", F.col(f"{state}.status")) != F.col("exclude")
        chosen = [F.col(s).isNull() | hit for s, hit in (("regions", regions), ("orgs", orgs), ("statuses", statuses))]
        return F.coalesce(F.col(state).isNotNull() & chosen[0] & chosen[1] & chosen[2], F.lit(False))

    met = moves.alias("m").join(selected.alias("s"), (F.col("m.restricts") == F.col("s.restricts"))
                                & F.col("m.project").eqNullSafe(F.col("s.project")))
    was, now = passes("old"), passes("new")
    return met.groupBy("scope_id", "day").agg(F.sum(F.when(now & ~was, F.col("n")).otherwise(0)).alias("entered"),
                                              F.sum(F.when(was & ~now, F.col("n")).otherwise(0)).alias("departed"))


def backlog_timeline(observations: DataFrame, scopes: DataFrame, org_rules: DataFrame, extract_dates: DataFrame,
                     rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Every scope's backlog on every calendar day from the first to the last extract.

    A day's backlog is that of the day before, plus ``entered``, minus
    ``departed``. ``extract_dates`` has a column ``extract_date``.
    """
    span = extract_dates.agg(F.min("extract_date").alias("first"), F.max("extract_date").alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    days = scopes.select("scope_id").distinct().filter(first.isNotNull()).select("scope_id", F.explode(F.sequence(first, last)).alias("day"))
    moved = days.join(backlog_moves(observations, scopes, org_rules, rules), ["scope_id", "day"], "left").fillna(0, ["entered", "departed"])
    so_far = Window.partitionBy("scope_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return moved.select("scope_id", "day", F.sum(F.col("entered") - F.col("departed")).over(so_far).alias("backlog"), "entered", "departed")
