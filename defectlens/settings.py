"""Business rules of the defect reports, gathered in one frozen object.

Every operator takes a ``ReportRules`` (default ``DEFAULT_RULES``) instead of
reading module constants, so a deployment with other statuses, buckets or link
targets passes its own. The reporting date ``as_of`` is never a rule: it is an
explicit argument of each operator that depends on the day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Default reporting date of the bundled jobs: the last day of the extracts.
DEFAULT_AS_OF = dt.date(2024, 3, 14)

# Tracker field id -> issue-table column, for the nine custom fields of a
# deployment. The six standard fields are fixed by the tracker's API.
DEFAULT_CUSTOM_FIELDS = (
    ("customfield_10173", "workstream"),
    ("customfield_10112", "defect_type"),
    ("customfield_10064", "planned_completion_date"),
    ("customfield_10117", "business_process_l1"),
    ("customfield_10110", "responsible_org"),
    ("customfield_10700", "pre_test"),
    ("customfield_10105", "stage_found"),
    ("customfield_10094", "severity"),
    ("customfield_10420", "regions_impacted"),
)

# Standard tracker field -> issue-table column, for the label fields.
STANDARD_LABEL_FIELDS = (
    ("assignee", "assignee"),
    ("priority", "priority"),
    ("status", "status"),
    ("issuetype", "issue_type"),
)

# Due-date buckets: label, first and last day ahead, inclusive. The labels use
# an en dash. Dates further out than the last bucket fall in no bucket.
DEFAULT_DUE_BUCKETS = (
    ("0–4 days", 0, 4),
    ("5–9 days", 5, 9),
    ("10–14 days", 10, 14),
    ("15–19 days", 15, 19),
    ("20–24 days", 20, 24),
    ("25+ days", 25, 9999),
)

# Health metrics in display order: name, and whether a non-zero count warns.
DEFAULT_HEALTH_WARNINGS = (
    ("undated", True),
    ("overdue", True),
    ("change_requests", False),
    ("retest", False),
    ("pending_information", True),
    ("deferred", True),
)


@dataclass(frozen=True)
class ReportRules:
    """Rules shared by all reports.

    ``inactive_statuses`` make an issue inactive; ``resolved_status`` is the one
    status that leaves the backlog (so Rejected, Cancelled and Deferred bugs
    still count in it). All comparisons are exact and case-sensitive.
    """

    inactive_statuses: tuple[str, ...] = ("Closed", "Rejected", "Cancelled", "Deferred")
    resolved_status: str = "Closed"
    bug_type: str = "Bug"
    missing_label: str = "Unassigned"
    label_separator: str = ", "
    change_request_marker: str = "Change Request"
    queue_statuses: tuple[tuple[str, str], ...] = (
        ("retest", "Retest"),
        ("pending_information", "Pending Information"),
        ("deferred", "Deferred"),
    )
    health_warnings: tuple[tuple[str, bool], ...] = DEFAULT_HEALTH_WARNINGS
    due_buckets: tuple[tuple[str, int, int], ...] = DEFAULT_DUE_BUCKETS
    link_base: str = "https://tracker.example"
    list_summary_width: int = 60
    export_summary_width: int = 80
    count_days_ahead: int = 4
    schedule_days_ahead: int = 5
    top_workstreams: int = 5
    custom_fields: tuple[tuple[str, str], ...] = DEFAULT_CUSTOM_FIELDS
    total_label: str = "Total"


DEFAULT_RULES = ReportRules()

# Columns of the typed issue table, in order.
ISSUE_COLUMNS = (
    "issue_key", "summary", "assignee", "priority", "status", "issue_type",
    "created_date", "workstream", "defect_type", "planned_completion_date",
    "business_process_l1", "responsible_org", "pre_test", "stage_found",
    "severity", "regions_impacted", "is_active", "is_overdue",
)

# Label columns: text whose missing form is the missing label.
LABEL_COLUMNS = (
    "assignee", "priority", "status", "issue_type", "workstream", "defect_type",
    "business_process_l1", "responsible_org", "pre_test", "stage_found",
    "severity", "regions_impacted",
)
