"""defectlens: defect-backlog analytics on Apache Spark.

Turns issue-tracker extracts (raw search pages or a flat landed table) into a
typed issue table and computes the daily defect reports on it: headline KPIs
and trends, severity and health breakdowns, business-day aging, due-date
schedules, workstream cross-tabs and backlog history, per saved report scope
or per project.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so whole reports stay inside Catalyst and whole-stage
code generation; only sources and sinks touch storage.
"""

from defectlens.settings import DEFAULT_RULES, ReportRules

__all__ = ["DEFAULT_RULES", "ReportRules"]
