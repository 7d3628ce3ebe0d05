"""Ingesting landed extracts: typed rows, audit, current state and history.

An *extract* is one complete fetch of an issue set; its pages are landed rows
of ``issue_pages``. Copies of a page (same ``page_id``) are read once. The
extract date is the UTC date of its first landed page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.operators.overview import count_ifs, kpi_conditions
from defectlens.session import broadcast_if_small
from defectlens.settings import DEFAULT_RULES, ReportRules
from defectlens.sources.pages import INGESTED_COLUMNS, page_issue_rows, parse_pages, utc_date


def ingest_pages(pages: DataFrame, rules: ReportRules = DEFAULT_RULES,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed issue rows of every valid page, a page read once.

    Copies of a page are dropped after parsing, on (page_id, pos): the
    shuffle then carries compact typed rows instead of raw page bodies, and is
    spread evenly because a page id has at most a few copies. ``keep`` names
    extra page columns to carry (such as ``fetched_at``); ``pos`` is kept.
    """
    return ingest_parsed(parse_pages(pages), rules, keep)


def ingest_parsed(parsed: DataFrame, rules: ReportRules = DEFAULT_RULES,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """As ``ingest_pages``, from pages already parsed by ``parse_pages``."""
    return page_issue_rows(parsed, rules, keep=keep).dropDuplicates(["page_id", "pos"])


def ingest_issue_pages(pages: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """The typed issue table of the landed pages, one row per issue element."""
    return ingest_pages(pages, rules).select(*INGESTED_COLUMNS)


def extract_dates(pages: DataFrame) -> DataFrame:
    """Per extract: ``extract_date``, the UTC date of its least ``fetched_at``."""
    return pages.groupBy("extract_id").agg(utc_date(F.min("fetched_at")).alias("extract_date"))


def page_ingest_audit(pages: DataFrame) -> DataFrame:
    """Per extract: pages, broken pages, issue counts, missing keys, repeats,
    completeness of paging and the landing window.

    Complete: a valid page says ``isLast`` and every page number from 0 to the
    largest one landed is present among valid pages. Bodies are parsed once, in
    the scan, and never shuffled: only the keys of their issues are. All counts
    come from one row per issue element, and one for a page without any.
    """
    keys = F.transform(F.col("issues"),
                       lambda i: F.coalesce(F.try_variant_get(i, "$.key", "string"), F.lit("")))
    distinct_pages = parse_pages(pages).select(
        "page_id", "extract_id", "page_no", "fetched_at", "valid", "is_last",
        keys.alias("keys")).dropDuplicates(["page_id"])
    entries = distinct_pages.select(
        "extract_id", "page_no", "fetched_at", "valid", "is_last", F.posexplode_outer("keys").alias("pos", "key"))
    # Keys are told apart within an extract; pages without an extract id count none.
    named = (F.col("key") != "") & F.col("extract_id").isNotNull()
    audit = entries.groupBy("extract_id").agg(
        F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).alias("pages"),
        F.count_if(~F.col("valid")).alias("unparseable_pages"),
        F.count_if(F.col("valid") & F.col("pos").isNull()).alias("pages_without_issues"),
        F.count("key").alias("issue_entries"),
        F.count_if(F.col("key") == "").alias("entries_without_key"),
        F.count_distinct(F.when(named, F.col("key"))).alias("distinct_keys"),
        F.bool_or(F.col("valid") & F.col("is_last")).alias("_has_last"),
        F.max("page_no").alias("_max_page"),
        F.count_distinct(F.when(F.col("valid"), F.col("page_no"))).alias("_valid_pages"),
        F.min(F.when(F.col("valid"), F.col("page_no"))).alias("_min_valid_page"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"))
    complete = (F.coalesce(F.col("_has_last"), F.lit(False))
                & (F.col("_min_valid_page") == 0)
                & (F.col("_valid_pages") == F.col("_max_page") + 1))
    return audit.select(
        "extract_id", "pages", "unparseable_pages", "pages_without_issues",
        "issue_entries", "entries_without_key", "distinct_keys",
        (F.col("issue_entries") - F.col("entries_without_key") - F.col("distinct_keys")).alias("repeated_entries"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
        "first_fetched_at", "last_fetched_at")


_ORDER_FIELDS = ("extract_date", "extract_id", "fetched_at", "page_id", "pos")
_STATE_COLUMNS = tuple(c for c in INGESTED_COLUMNS if c not in ("page_id",))


def current_state_candidates(pages: DataFrame, rules: ReportRules = DEFAULT_RULES,
                             dates: DataFrame | None = None) -> DataFrame:
    """Keyed issue rows of the pages with the fields that order them in time.

    ``dates`` holds every extract's date (see ``extract_dates``). Give it when
    ``pages`` are only some pages of an extract: the day is that of the
    extract's first page, and a page that landed after midnight doesn't tell it.
    """
    # Copies of a page stay in: whoever takes the newest row of each issue isn't misled by them.
    rows = page_issue_rows(parse_pages(pages), rules, keep=("fetched_at",)).filter(F.col("issue_key") != "")
    dated = broadcast_if_small(extract_dates(pages) if dates is None else dates)
    return rows.join(dated, "extract_id").withColumn("first_extract_date", F.col("extract_date"))


def reduce_current_state(candidates: DataFrame) -> DataFrame:
    """One row per issue key: the newest version, and the first extract date.

    Newest: latest extract date, then larger extract id, later page fetch,
    larger page id, later place in the page. A max over a struct led by those
    fields is a plain aggregate, so it is combined per task before the shuffle
    and a key repeated across many extracts costs one row per task.
    """
    payload = [c for c in _STATE_COLUMNS if c not in ("issue_key", "extract_id")]
    newest = F.max(F.struct(*[F.col(c) for c in _ORDER_FIELDS], *[F.col(c) for c in payload]))
    reduced = candidates.groupBy("issue_key").agg(
        newest.alias("_newest"), F.min("first_extract_date").alias("first_extract_date"))
    return reduced.select(
        "issue_key", F.col("_newest.extract_id").alias("extract_id"), "first_extract_date",
        F.col("_newest.extract_date").alias("last_extract_date"),
        *[F.col(f"_newest.{c}").alias(c) for c in payload],
        *[F.col(f"_newest.{c}").alias(f"_{c}") for c in ("fetched_at", "page_id", "pos")])


def state_as_candidates(state: DataFrame) -> DataFrame:
    """Stored current-state rows in the shape of merge candidates."""
    return state.select(
        *[c for c in state.columns if not c.startswith("_") and c != "last_extract_date"],
        F.col("last_extract_date").alias("extract_date"),
        F.col("_fetched_at").alias("fetched_at"), F.col("_page_id").alias("page_id"),
        F.col("_pos").alias("pos"))


MERGED_COLUMNS = ("issue_key", "extract_id", "first_extract_date", "last_extract_date") + tuple(
    c for c in _STATE_COLUMNS if c not in ("issue_key", "extract_id"))


def backfill_backlog_history(pages: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per extract: its date, issue rows, bugs, backlog and open bugs."""
    rows = ingest_pages(pages, rules)
    bug = F.col("issue_type") == rules.bug_type
    counts = rows.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("issues"), F.count_if(bug).alias("bugs"),
        F.count_if(bug & (F.col("status") != rules.resolved_status)).alias("backlog"),
        F.count_if(bug & F.col("is_active")).alias("open_bugs"))
    return (extract_dates(pages).join(counts, "extract_id", "left")
            .select("extract_id", "extract_date",
                    *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                      for c in ("issues", "bugs", "backlog", "open_bugs")]))


def extract_daily_kpis(pages: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """The eight headline counts of each extract as of its own extract date."""
    rows = ingest_pages(pages, rules).join(broadcast_if_small(extract_dates(pages)), "extract_id")
    counts = rows.groupBy("extract_id", "extract_date").agg(
        *count_ifs(kpi_conditions(F.col("extract_date"), rules)))
    names = [n for n, _ in kpi_conditions(F.col("extract_date"), rules)]
    return (extract_dates(pages).join(counts.drop("extract_date"), "extract_id", "left")
            .select("extract_id", "extract_date",
                    *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in names]))
