"""Prepares a training corpus from landed documents.

The stages drop what the quality model rejects, exact copies and near-copies,
sample the rest to balanced weights, and encode it. Each stage is written as a
table, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.llm import byte_bpe, exact_dedup, queries, similar_documents
from defectlens.llm.skew import stored
from defectlens.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose lines the quality model finds mostly bad."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    scored = queries.scored_documents(docs.withColumnRenamed("score", "_score"), labels)
    return scored.filter(F.col("score") >= queries.GOOD_SCORE).drop("score").withColumnRenamed("_score", "score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document of smallest id for every text."""
    return exact_dedup.without_exact_copies(docs).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates."""
    return similar_documents.one_of_each_group(docs).select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Samples documents so that sources, languages and text forms even out.

    ``copies`` says how often a document belongs in the mixture: more than once
    where its group must gain.
    """
    sampled = queries.balanced_mixture(docs).filter("sampled").select("doc_id", "copies")
    return docs.join(sampled, "doc_id").select(*docs.columns, "copies")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again.

    Returns ``doc_id``, ``lang``, ``source``, ``copies``, ``n_tokens``, ``token_ids``
    (packed little-endian unsigned 32-bit integers) and ``round_trip``, whether
    the ids decode to the text.
    """
    ranks = queries.vocabulary(spark)
    coded = byte_bpe.encode_and_decode(docs, ranks)
    return coded.select("doc_id", "lang", "source", "copies", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                        (F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("round_trip"))


STAGES = [
    ("quality", keep_good),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mixture", balance_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
