"""The text operators applied to a folder of landed tables.

Every function takes ``(spark, data_dir)`` and works on all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.llm import (byte_bpe, exact_dedup, line_quality, nearest_vectors, ranked_search, repeated_passages, secret_scan,
                            similar_documents, source_mixing)
from defectlens.sources.tables import table_path

#: A document counts as good from this score on.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes and decodes every document, with digests of ids and bytes.

    ``tokenizer_dir`` holds the rank file; by default the folder that
    ``TOKENIZER_DIR`` names.
    """
    ranks = vocabulary(spark, tokenizer_dir)
    decoded = byte_bpe.encode_and_decode(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return decoded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vocabulary(spark: SparkSession, tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """The multilingual byte-level vocabulary of the tokenizer folder."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return byte_bpe.load_ranks(spark, f"{folder.rstrip('/')}/byte_bpe_multi_50k.tiktoken")


def _held_out():
    """A fifth of all documents, by their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out fifth."""
    return scored_documents(_table(spark, data_dir, "documents").select("doc_id", "text"),
                            _table(spark, data_dir, "labels")).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a ``score`` from a model fitted on their labels."""
    model = line_quality.fit_line_quality(docs, labels.filter(~_held_out()))
    return line_quality.with_line_quality(docs, model)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its group of near-duplicates."""
    return similar_documents.similar_groups(_table(spark, data_dir, "documents"))


def balanced_mixture(docs: DataFrame) -> DataFrame:
    """Sampling plan that evens out sources, languages and text forms."""
    text = F.coalesce("text", F.lit(""))
    return source_mixing.mixing_plan(
        docs, {"source": F.col("source"), "lang": F.col("lang"), "topic": source_mixing.text_form(text)},
        tokens=F.ceil(F.length(text) / 4))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its weight and chance in a balanced mixture."""
    return balanced_mixture(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth embedding."""
    rows = _table(spark, data_dir, "embeddings")
    return nearest_vectors.nearest_neighbours(rows, rows.filter(F.col("vec_id") % 100 == 0))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the words of every benchmark item."""
    return ranked_search.ranked_search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, and all spans."""
    found = secret_scan.with_secrets(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secret_scan.BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages takes from every document."""
    found = repeated_passages.without_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
