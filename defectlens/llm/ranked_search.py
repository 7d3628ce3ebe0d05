"""Ranked lexical search over bit-sliced Bloom signatures.

Every document gets a Bloom signature of its terms and of how often they occur.
The signatures of a block of documents are stored by bit position, so one slice
tells for many documents whether a bit is set. For a query, the slices of a term
are intersected, and the weights of the terms found are added up. A signature
can only claim too much, so the sums are upper bounds of the scores. Documents
whose bound stays below the tenth best exact score are left out, and all others
are scored exactly.

The score of a document is BM25 in whole numbers. With N documents that have
terms, L terms in all of them, n terms in the document, df documents with a term
and tf of its occurrences in the document, a term of the query adds
``w * ((10**9 * tf) // (1000 * tf + 8 * m))``, where
``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and
``m = 25 + (75 * n * N) // L``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.llm.memory import releasing
from defectlens.llm.skew import stored
from defectlens.llm.words import in_parts, joined, mix
from defectlens.session import broadcast_if_small

#: Bits of a signature for each of its entries, and bits that an entry sets.
BITS_PER_ENTRY, PROBES = 12, 3

#: A term that occurs this often or more has an entry for each of these counts it reaches.
COUNTS = (1, 2, 3, 5, 9)

#: Documents of one block, at most.
BLOCK_DOCS = 512

#: Items searched in one pass over the signatures.
ITEMS_PER_PASS = 1000

_VISIBLE = np.ones(256, bool)  # bytes of terms: ASCII letters and digits, and all others from 128 on
_VISIBLE[:128] = [chr(b).isalnum() for b in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def hashed_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all terms of ``texts`` in order, and the text of each."""
    data, begins = joined(texts)
    visible = _VISIBLE[data]
    edges = np.flatnonzero(np.diff(visible, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.cumsum(lengths) - lengths
    powers = np.concatenate([[np.uint64(1)], np.full(int(lengths.max()) - 1, _ODD)]).cumprod(dtype=np.uint64)
    values = _BYTES[_LOWER[data[visible]]] * powers[np.arange(int(lengths.sum())) - np.repeat(first, lengths)]
    terms = mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))
    return terms, np.searchsorted(begins, starts, side="right") - 1


def counted_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each text: the text, the term's hash and how often it occurs."""
    terms, docs = hashed_terms(texts)
    order = np.lexsort((terms, docs))
    terms, docs = terms[order], docs[order]
    new = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1])])) if len(terms) else np.zeros(0, int)
    return docs[new], terms[new], np.diff(new, append=len(terms))


def _bits(terms: np.ndarray, level: int, size: int) -> np.ndarray:
    """The positions, one column per probe, of entries in a signature of ``size`` bits."""
    h = mix(terms + np.uint64(level) * _ODD)
    return np.stack([(h >> np.uint64(21 * p)) % np.uint64(size) for p in range(PROBES)], axis=1).astype(np.int64)


def _blocks(ids: np.ndarray, texts: list[str]) -> Iterator[tuple]:
    """Bit-sliced signatures of ``texts``; documents of like size share a block."""
    docs, terms, counts = counted_terms(texts)
    total = np.bincount(docs, weights=counts, minlength=len(texts)).astype(np.int64)
    entries = sum(np.bincount(docs[counts >= c], minlength=len(texts)) for c in COUNTS)
    band = np.ceil(np.log2(np.maximum(entries, 8))).astype(int)
    alike = [np.flatnonzero((band == b) & (total > 0)) for b in np.unique(band)]
    for rows in (r[i:i + BLOCK_DOCS] for r in alike for i in range(0, len(r), BLOCK_DOCS)):
        place = np.full(len(texts), -1)
        place[rows] = np.arange(len(rows))
        size = BITS_PER_ENTRY * 2**int(band[rows[0]])
        bits = np.zeros((size, -(-len(rows) // 8) * 8), bool)
        mine = place[docs] >= 0
        for level, c in enumerate(COUNTS):
            some = mine & (counts >= c)
            bits[_bits(terms[some], level, size), place[docs[some]][:, None]] = True
        yield ids[rows].astype("<i8").tobytes(), total[rows].astype("<i8").tobytes(), int(total[rows].sum()), size, np.packbits(bits, axis=1).tobytes()


INDEX_SCHEMA = "docs binary, sizes binary, n_terms long, n_bits int, slices binary, term long, found long"


def _indexed(texts: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Signatures of all documents in blocks, and each task's documents per term of the queries."""
    asked = texts.sparkSession.sparkContext.broadcast(vocabulary)

    types = (pa.binary(), pa.binary(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64())

    @releasing
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(asked.value), np.int64)
        names = ["docs", "sizes", "n_terms", "n_bits", "slices", "term", "found"]
        for batch in batches:
            ids, done = batch.column(0).to_numpy(zero_copy_only=False), 0
            for part in in_parts(batch.column(1).to_pylist()):
                docs, terms, _ = counted_terms(part)
                at = np.minimum(np.searchsorted(asked.value, terms), len(found) - 1)
                found += np.bincount(at[asked.value[at] == terms], minlength=len(found))
                rows = list(_blocks(ids[done:done + len(part)], part))
                done += len(part)
                if rows:
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                    yield pa.RecordBatch.from_arrays([*columns, *[pa.nulls(len(rows), pa.int64())] * 2], names)
        nothing = [pa.nulls(len(found), t) for t in types[:5]]
        yield pa.RecordBatch.from_arrays([*nothing, pa.array(asked.value.view(np.int64)), pa.array(found)], names)

    return stored(texts.mapInArrow(index, INDEX_SCHEMA), "search-index")


class Queries:
    """The terms of some items with their weights, and what scores depend on."""

    def __init__(self, texts: list[str], vocabulary: np.ndarray, found: np.ndarray, n_docs: int, n_terms: int):
        self.n_docs, self.n_terms = n_docs, max(n_terms, 1)
        self.vocabulary = vocabulary
        item, term, repeats = counted_terms(texts)
        at = np.searchsorted(vocabulary, term)
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in found[at].tolist()], np.int64)
        known = found[at] > 0
        self.item, self.term, self.weight = item[known], at[known], (weight * repeats)[known]
        self.first = np.flatnonzero(np.diff(self.item, prepend=-1))  # where each item's terms begin
        self.items = self.item[self.first]

    def part(self, tf: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a term of weight 1 adds to the scores of documents of these sizes."""
        m = 25 + (75 * sizes * self.n_docs) // self.n_terms
        return (1_000_000_000 * tf) // np.maximum(1000 * tf + 8 * m, 1)

    def totals(self, parts: np.ndarray) -> np.ndarray:
        """Scores per item (of ``items``) and document, from the parts per term and document."""
        return np.add.reduceat(parts[self.term] * self.weight[:, None], self.first, axis=0)

    def bounds(self, row: dict) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a stored block, and upper bounds of their scores per item."""
        docs, sizes = np.frombuffer(row["docs"], "<i8"), np.frombuffer(row["sizes"], "<i8")
        slices = np.frombuffer(row["slices"], np.uint8).reshape(row["n_bits"], -1)
        # Reaching one count but not the next leaves at most one less than the next.
        most = [self.part(np.minimum(sizes, c - 1), sizes) for c in COUNTS[1:]] + [self.part(sizes, sizes)]
        parts = np.zeros((len(self.vocabulary), len(docs)), np.int64)
        rows, reached = np.arange(len(self.vocabulary)), np.ones(parts.shape, bool)
        for level, upper in enumerate(most):
            at = _bits(self.vocabulary[rows], level, row["n_bits"])
            hit = slices[at[:, 0]]
            for p in range(1, PROBES):
                hit = hit & slices[at[:, p]]
            some = hit.any(axis=1)
            # A document that reaches a count reaches the lower ones as well.
            rows, reached = rows[some], reached[some] & np.unpackbits(hit[some], axis=1)[:, :len(docs)].astype(bool)
            parts[rows] = np.where(reached, upper, parts[rows])
        return docs, self.totals(parts)


def _best(queries, index: DataFrame, k: int) -> DataFrame:
    """Of each task, the ``k`` documents with the highest bounds for every item."""
    @releasing
    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        q = queries.value
        docs, bounds = np.full((len(q.items), k), -1), np.zeros((len(q.items), k), np.int64)
        for row in (r for batch in batches for r in batch.to_dict("records")):
            ids, upper = q.bounds(row)
            upper = np.concatenate([bounds, upper], axis=1)
            ids = np.concatenate([docs, np.broadcast_to(ids, (len(q.items), len(ids)))], axis=1)
            top = np.argpartition(-upper, k - 1, axis=1)[:, :k]
            docs, bounds = np.take_along_axis(ids, top, 1), np.take_along_axis(upper, top, 1)
        found = pd.DataFrame({"item": np.repeat(q.items, k), "doc": docs.ravel(), "bound": bounds.ravel()})
        yield found[found.bound > 0]

    tasks = index.mapInPandas(best, "item long, doc long, bound long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("bound"), "doc"))
    return tasks.withColumn("rank", rank).filter(F.col("rank") <= k).select("item", "doc")


def _not_excluded(queries, index: DataFrame, least: dict[int, int]) -> DataFrame:
    """Every item and document whose bound reaches the item's ``least`` score."""
    @releasing
    def reaching(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        q = queries.value
        needed = np.array([least.get(i, 1) for i in q.items.tolist()])[:, None]
        for batch in batches:
            for row in batch.to_dict("records"):
                docs, bounds = q.bounds(row)
                item, doc = np.nonzero(bounds >= needed)
                yield pd.DataFrame({"item": q.items[item], "doc": docs[doc]})

    return index.mapInPandas(reaching, "item long, doc long")


def _scored(queries, texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Exact scores of the ``wanted`` pairs of item and document."""
    @releasing
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        q = queries.value
        for batch in batches:
            done = 0
            for part in in_parts(batch.text.tolist()):
                rows = batch.iloc[done:done + len(part)]
                done += len(part)
                docs, terms, counts = counted_terms(part)
                sizes = np.bincount(docs, weights=counts, minlength=len(part)).astype(np.int64)
                at = np.minimum(np.searchsorted(q.vocabulary, terms), len(q.vocabulary) - 1)
                for first in range(0, len(part), BLOCK_DOCS):
                    block = rows.iloc[first:first + BLOCK_DOCS]
                    known = (q.vocabulary[at] == terms) & (docs >= first) & (docs < first + len(block))
                    parts = np.zeros((len(q.vocabulary), len(block)), np.int64)
                    parts[at[known], docs[known] - first] = q.part(counts[known], sizes[docs[known]])
                    totals = dict(zip(q.items.tolist(), q.totals(parts)))
                    out = [(i, d, int(totals[i][n])) for n, (d, items) in enumerate(zip(block.doc, block["items"])) for i in items]
                    yield pd.DataFrame(out, columns=["item", "doc", "score"])

    by_doc = broadcast_if_small(wanted.groupBy("doc").agg(F.collect_set("item").alias("items")))  # at most a pass's items each
    return stored(texts.join(by_doc, "doc").select("doc", "text", "items").mapInPandas(score, "item long, doc long, score long"), "search-scores")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id") -> DataFrame:
    """The ``k`` highest-scoring documents for the text of every item.

    Terms are runs of letters, digits and any characters beyond ASCII, with A-Z
    as a-z. Returns ``item_col``, ``rank`` (from 1), ``id_col`` and ``score``;
    equal scores go by ascending id. Documents that share no term with an item,
    or score 0, are not returned; null and empty texts share none. Rows without
    an id take no part. Repeated documents each count and rank. Items are
    searched ``ITEMS_PER_PASS`` at a time, and repeated items give repeated
    ranks. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).filter("doc IS NOT NULL")
    asked = items.select(F.col(item_col).alias("item"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    results, rows = [], asked.toLocalIterator()
    while part := [r for _, r in zip(range(ITEMS_PER_PASS), rows)]:
        names, wording = [r.item for r in part], [r.text for r in part]
        vocabulary = np.unique(hashed_terms(wording)[0])
        if not len(vocabulary):
            continue
        everything = _indexed(texts, vocabulary)
        counts = {r.term: r.n for r in everything.filter("term IS NOT NULL").groupBy("term").agg(F.sum("found").alias("n")).collect()}
        index = everything.filter("docs IS NOT NULL").drop("term", "found")
        size = index.select(F.sum(F.length("docs") / 8).cast("long").alias("docs"), F.sum("n_terms").alias("terms")).first()
        if not size.docs:
            continue
        found = np.array([counts.get(int(t), 0) for t in vocabulary.view(np.int64)])
        queries = spark.sparkContext.broadcast(Queries(wording, vocabulary, found, size.docs, size.terms))
        first = _scored(queries, texts, _best(queries, index, k))
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score")))
        least = {r.item: max(r.score, 1) for r in first.withColumn("place", place).filter(F.col("place") == k).collect()}  # one row per item
        scores = _scored(queries, texts, _not_excluded(queries, index, least))
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
        top = scores.filter("score > 0").withColumn("rank", rank).filter(F.col("rank") <= k)
        labels = spark.createDataFrame(list(enumerate(names)), f"item long, name {asked.schema['item'].dataType.simpleString()}")
        results.append(top.join(F.broadcast(labels), "item").select(F.col("name").alias(item_col), "rank", F.col("doc").alias(id_col), "score"))
    if not results:
        return asked.limit(0).select(F.col("item").alias(item_col), F.lit(0).alias("rank"), F.lit(0).cast("long").alias(id_col), F.lit(0).cast("long").alias("score"))
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out
