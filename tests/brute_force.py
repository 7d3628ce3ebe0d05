"""Plain-Python versions of the page ingestion rules, written from the
rules themselves, to check the Spark jobs row for row on small data."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

CUSTOM = [("customfield_10173", "workstream"), ("customfield_10112", "defect_type"),
          ("customfield_10064", "planned_completion_date"), ("customfield_10117", "business_process_l1"),
          ("customfield_10110", "responsible_org"), ("customfield_10700", "pre_test"),
          ("customfield_10105", "stage_found"), ("customfield_10094", "severity"),
          ("customfield_10420", "regions_impacted")]
STANDARD = [("assignee", "assignee"), ("priority", "priority"), ("status", "status"),
            ("issuetype", "issue_type")]
INACTIVE = {"Closed", "Rejected", "Cancelled", "Deferred"}
_ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\Z")


def text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), sort_keys=True)
    return str(v)


def first_non_empty(*vals):
    for v in vals:
        t = text(v)
        if t not in (None, ""):
            return t
    return None


def label(v, present: bool = True) -> str:
    if not present or v is None:
        return "Unassigned"
    if isinstance(v, list):
        parts = [first_non_empty(e.get("value"), e.get("name"), e.get("displayName"))
                 for e in v if isinstance(e, dict)]
        return ", ".join(p for p in parts if p) or "Unassigned"
    if isinstance(v, dict):
        return first_non_empty(v.get("value"), v.get("displayName"), v.get("name")) or "Unassigned"
    if isinstance(v, bool):
        return "True" if v else "False"
    return text(v)


def iso_date(t: str | None):
    if t is None or not _ISO.match(t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def load_pages(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/issue_pages.parquet").to_pylist()


def distinct_pages(pages: list[dict]) -> list[dict]:
    seen, out = set(), []
    for p in pages:
        if p["page_id"] not in seen:
            seen.add(p["page_id"])
            out.append(p)
    return out


def parse(body):
    try:
        return True, json.loads(body)
    except (ValueError, TypeError):
        return False, None


def issue_row(extract_id, page_id, issue) -> tuple:
    issue = issue if isinstance(issue, dict) else {}
    key = issue.get("key")
    key = "" if key is None else text(key)
    fields = issue.get("fields") if isinstance(issue.get("fields"), dict) else {}
    if "summary" in fields:
        summary = None if fields["summary"] is None else text(fields["summary"])
    else:
        summary = ""
    labels = {col: label(fields.get(name), name in fields) for name, col in STANDARD + CUSTOM}
    created = text(fields.get("created"))
    created_date = iso_date(created[:10]) if created is not None else None
    return (extract_id, page_id, key, summary, labels["assignee"], labels["priority"], labels["status"],
            labels["issue_type"], created_date, labels["workstream"], labels["defect_type"],
            iso_date(labels["planned_completion_date"]), labels["business_process_l1"],
            labels["responsible_org"], labels["pre_test"], labels["stage_found"], labels["severity"],
            labels["regions_impacted"], labels["status"] not in INACTIVE)


def ingested(pages: list[dict]) -> list[tuple]:
    rows = []
    for p in distinct_pages(pages):
        ok, doc = parse(p["body"])
        if not ok or not isinstance(doc, dict) or not isinstance(doc.get("issues"), list):
            continue
        rows.extend(issue_row(p["extract_id"], p["page_id"], i) for i in doc["issues"])
    return rows


def extract_dates(pages: list[dict]) -> dict:
    first = {}
    for p in pages:
        ts = p["fetched_at"].astimezone(dt.timezone.utc)
        first[p["extract_id"]] = min(first.get(p["extract_id"], ts), ts)
    return {e: ts.date() for e, ts in first.items()}


def audit(pages: list[dict]) -> Counter:
    by_extract = defaultdict(list)
    for p in distinct_pages(pages):
        by_extract[p["extract_id"]].append(p)
    stamps = defaultdict(list)
    for p in pages:
        stamps[p["extract_id"]].append(p["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None))
    out = Counter()
    for e, ps in by_extract.items():
        unparseable = without = entries = nokey = 0
        keys, valid_nos, has_last = set(), set(), False
        for p in ps:
            ok, doc = parse(p["body"])
            if not ok:
                unparseable += 1
                continue
            valid_nos.add(p["page_no"])
            issues = doc.get("issues") if isinstance(doc, dict) else None
            if isinstance(doc, dict) and doc.get("isLast") is True:
                has_last = True
            if not isinstance(issues, list) or not issues:
                without += 1
                continue
            for i in issues:
                entries += 1
                k = i.get("key") if isinstance(i, dict) else None
                k = "" if k is None else text(k)
                if k == "":
                    nokey += 1
                else:
                    keys.add(k)
        max_no = max(p["page_no"] for p in ps)
        complete = has_last and valid_nos == set(range(0, max_no + 1))
        out[(e, len(ps), unparseable, without, entries, nokey, len(keys), entries - nokey - len(keys),
             complete, min(stamps[e]), max(stamps[e]))] += 1
    return out
