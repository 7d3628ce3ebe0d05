"""Text expressions for report lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cut(text: Column, width: int) -> Column:
    """The first ``width`` code points of ``text``; NULL stays NULL."""
    return F.substring(text, 1, width)


def browse_link(issue_key: Column, base_url: str) -> Column:
    """The browse URL of an issue: ``{base}/browse/{key}``."""
    return F.concat(F.lit(base_url + "/browse/"), issue_key)


def link_text(link: Column) -> Column:
    """The issue key shown for a link: first ``[A-Z]+-[0-9]+`` match, or ''."""
    return F.regexp_extract(link, r"([A-Z]+-[0-9]+)", 1)


def project_of(issue_key: Column) -> Column:
    """The project of an issue key: text before the first '-', or the whole key."""
    return F.substring_index(issue_key, "-", 1)
