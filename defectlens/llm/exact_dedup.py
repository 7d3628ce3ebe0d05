"""Exact de-duplication of documents by content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.llm.skew import attach_groups, stored


def normalised_text(text: Column) -> Column:
    """``text`` with every run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document, with the copy that stays for its text.

    Documents are grouped by the 128-bit hash of their normalised text, and the
    texts themselves are compared within each hash, so two texts that collide
    stay apart. Copies are combined in each task before the shuffle: a text
    that a third of all rows share reaches its group as one row per task.

    Returns ``id_col``, ``keep_id`` (smallest id with the same text),
    ``group_size``, ``kept`` and ``text_sha256``. Null texts count as empty.
    Rows without an id are grouped as well; they stay only where no copy has
    an id. Ids are taken to be unique: rows that repeat the smallest id of
    their text all stay. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col), normalised_text(F.col(text_col)).alias("_text"))
    texts = (rows.groupBy(F.unhex(F.md5("_text")).alias("_hash"), "_text")
             .agg(F.min(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    # Texts are equal here only if their bytes are; a second, longer digest
    # names the text from now on, so the texts need not travel again.
    classes = stored(texts.select(F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size"), "exact-dedup")
    hashed = rows.select(id_col, F.sha2("_text", 256).alias("text_sha256"))
    found = attach_groups(hashed, classes, "text_sha256", "group_size", docs.count())
    return found.select(id_col, "keep_id", "group_size",
                        F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another document with a smaller id has."""
    dropped = exact_duplicates(docs, id_col, text_col).filter("NOT kept").select(id_col)
    return docs.join(dropped, id_col, "left_anti")
