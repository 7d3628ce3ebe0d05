"""Removing passages that occur more than once in a corpus.

A byte goes if it lies in a string of ``PASSAGE`` bytes that starts anywhere
else too. Comparing all strings of that length would shuffle the corpus many
times over, so strings meet by content:

1. Each string is represented by the smallest hash among the shorter strings in
   it, its anchor. Equal strings have equal anchors, and neighbouring strings
   mostly share one, so a document falls into a few segments.
2. Segments are counted by anchor and by their whole content. An anchor seen
   once rules out a repeat. A segment seen twice is repeated as a whole.
3. Only segments that share an anchor but differ send their bytes, one for each
   content. Their strings are put in order of a 64-bit fingerprint, where equal
   ones are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.llm.skew import stored
from defectlens.llm.words import in_parts, joined, mix

PASSAGE, ANCHOR = 200, 100

#: Bytes of differing segments that are compared in one task, on average.
BUCKET_BYTES = 8_000_000

_VALUES = np.random.default_rng(20240315).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        return np.concatenate([[np.uint64(1)], np.full(n, np.uint64(base))]).cumprod(dtype=np.uint64)

    return series(_BASE), series(pow(_BASE, -1, 2**64))


class Fingerprints:
    """64-bit fingerprints of any stretch of ``data``."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(1 << max(len(data), 1).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * up[:len(data)], out=self.sums[1:])

    def __call__(self, start, end) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def windows(self, size: int) -> np.ndarray:
        """Fingerprints of the strings of ``size`` bytes that start at each byte."""
        n = max(len(self.sums) - size, 0)
        return mix((self.sums[size:] - self.sums[:n]) * self.down[:n]) if n else np.zeros(0, np.uint64)


def segments(texts: list[str]) -> dict[str, np.ndarray]:
    """The segments of each text: runs of passage starts with one anchor.

    ``text`` is the text's number, ``start`` the first start within it, ``n``
    their number, ``anchor`` and ``content`` are fingerprints.
    """
    data, begins = joined(texts)
    prints = Fingerprints(data)
    order = (prints.windows(ANCHOR) & np.uint64(0xFFFFFFFF00000000)) | np.arange(max(len(data) - ANCHOR + 1, 0), dtype=np.uint64)
    span, least = 1, order
    width = PASSAGE - ANCHOR + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:max(len(least) - (width - span), 0)], least[width - span:])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(at))
    text = np.searchsorted(begins, starts, side="right") - 1
    inside = starts + PASSAGE < begins[np.minimum(text + 1, len(begins) - 1)]
    starts, at, text = starts[inside], at[inside], text[inside]
    new = np.ones(len(starts), bool)
    new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    n = np.diff(first, append=len(starts))
    lo, at = starts[first], at[first]
    content = mix(prints(lo, lo + n - 1 + PASSAGE) + (at - lo).astype(np.uint64))
    return {"text": text[first], "start": lo - begins[text[first]], "n": n, "anchor": prints(at, at + ANCHOR), "content": content}


def _segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, done = batch.column(0).to_numpy(zero_copy_only=False), 0
        for part in in_parts(batch.column(1).to_pylist()):
            s = segments(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[done:done + len(part)][s["text"]].astype(np.int64)), pa.array(s["start"].astype(np.int32)),
                 pa.array(s["n"].astype(np.int32)), pa.array(s["anchor"].view(np.int64)), pa.array(s["content"].view(np.int64))],
                ["doc", "start", "n", "anchor", "content"])
            done += len(part)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the listed segments of each document."""
    for batch in batches:
        rows = [(doc, s["start"], s["anchor"], s["alone"], raw[s["start"]:s["start"] + s["n"] - 1 + PASSAGE])
                for doc, text, asked in zip(batch.doc, batch.text, batch.asked)
                for raw in [text.encode("utf-8", "surrogatepass")] for s in asked]
        yield pd.DataFrame(rows, columns=["doc", "start", "anchor", "alone", "raw"])


def _shared_strings(rows: pd.DataFrame) -> pd.DataFrame:
    """Stretches of the segments that other segments of the bucket hold too."""
    data = np.frombuffer(b"".join(rows.raw), np.uint8)
    length = rows.raw.str.len().to_numpy()
    first = np.cumsum(length) - length
    prints = Fingerprints(data).windows(PASSAGE)
    owner = np.repeat(np.arange(len(rows)), length)[:len(prints)]
    within = np.arange(len(prints)) - first[owner] <= length[owner] - PASSAGE
    place = np.flatnonzero(within)
    order = place[np.argsort(prints[place], kind="stable")]
    equal = prints[order[1:]] == prints[order[:-1]]
    again = np.zeros(len(prints) + 1, bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    again[:-1] &= rows.alone.to_numpy(bool)[owner]
    hit = np.flatnonzero(again)
    new = np.ones(len(hit), bool)
    new[1:] = (np.diff(hit) > 1) | (owner[hit[1:]] != owner[hit[:-1]])
    begin = np.flatnonzero(new)
    at, n = hit[begin], np.diff(begin, append=len(hit))
    who = owner[at]
    start = rows.start.to_numpy()[who] + at - first[who]
    return pd.DataFrame({"doc": rows.doc.to_numpy()[who], "start": start, "n": n})


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with what is left of its UTF-8 bytes.

    Every byte covered by a string of ``PASSAGE`` bytes that also starts
    elsewhere, in the same or another document, is removed, in all places. The
    input is judged as it is, not what is left of it, and strings never cross
    documents.

    Returns ``id_col`` (BIGINT), ``kept`` (the remaining bytes), ``removed``
    (array of start and end of each removed run), ``n_bytes``. Null texts are
    empty. Rows without an id are returned whole and are not compared. Ids are
    taken to be unique. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    named = texts.filter("doc IS NOT NULL")
    same_anchor, same_content = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    found = (named.mapInArrow(_segment_rows, "doc long, start int, n int, anchor long, content long")
             .withColumn("differ", F.min("content").over(same_anchor) != F.max("content").over(same_anchor))
             .withColumn("copies", F.count(F.lit(1)).over(same_content))
             .withColumn("number", F.row_number().over(same_content.orderBy("doc", "start")))
             .filter("copies > 1 OR differ"))
    marks = stored(found.select("doc", "start", "n", "anchor", (F.col("copies") == 1).alias("alone"),
                                (F.col("differ") & (F.col("number") == 1)).alias("sent")), "repeats-segments")
    sent = marks.filter("sent")
    size = sent.agg(F.sum(F.col("n") + PASSAGE)).first()[0] or 0
    asked = sent.groupBy("doc").agg(F.collect_list(F.struct("start", "n", "anchor", "alone")).alias("asked"))
    partly = (named.join(asked, "doc").mapInPandas(_cut, "doc long, start int, anchor long, alone boolean, raw binary")
              .groupBy(F.pmod("anchor", F.lit(-(-size // BUCKET_BYTES) or 1)).alias("bucket"))
              .applyInPandas(_shared_strings, "doc long, start int, n int"))
    runs = (marks.filter("NOT alone").select("doc", "start", "n").union(partly)
            .groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("runs")))

    @F.pandas_udf("struct<kept binary, removed array<struct<start int, end int>>, n_bytes long>")
    def cleaned(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for text, repeated in batches:
            rows = []
            for t, r in zip(text, repeated):
                raw = t.encode("utf-8", "surrogatepass")
                spans: list[list[int]] = []
                for start, n in sorted((x["start"], x["n"]) for x in (r if r is not None else ())):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], start + n - 1 + PASSAGE)
                    else:
                        spans.append([start, start + n - 1 + PASSAGE])
                ends = [0] + [e for _, e in spans]
                kept = b"".join(raw[a:b] for a, b in zip(ends, [s for s, _ in spans] + [len(raw)]))
                rows.append((kept, [{"start": s, "end": e} for s, e in spans], len(raw)))
            yield pd.DataFrame(rows, columns=["kept", "removed", "n_bytes"])

    return (texts.join(runs, "doc", "left").select("doc", cleaned.asNondeterministic()("text", "runs").alias("_c"))
            .select(F.col("doc").alias(id_col), "_c.*"))
