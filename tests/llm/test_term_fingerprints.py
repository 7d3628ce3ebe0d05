"""Fingerprints of small, made-up texts, against counts and edits done in Python."""

from __future__ import annotations

import re

import numpy as np

from defectlens.llm.term_fingerprints import FAMILIES, SLOTS, lexicon, likeness, with_fingerprint


def texts() -> dict[int, str | None]:
    """Texts of common words and of words that a few texts share."""
    out: dict[int, str | None] = {}
    for i in range(200):
        rng = np.random.default_rng(i // 2)  # two at a time share their words
        rare = [f"word{k}" for k in rng.choice(4000, 60, replace=False)]
        out[i] = " ".join(rare + ["the", "of", "and"]) + (f" only{i}" if i % 2 else "")
    return out | {200: None, 201: "", 202: " .,", 203: "the", 204: out[3], 205: " ".join(f"long{k}" for k in range(30_000))}


def test_lexicon_holds_the_band(spark):
    docs = spark.createDataFrame(list(texts().items()), "doc_id int, text string")
    marks = lexicon(docs, least_share=0.006, most_share=0.5)  # in two texts or more, but not in most
    counts: dict[str, int] = {}
    for t in texts().values():
        for w in set(re.findall("[a-z0-9]+", t or "")):
            counts[w] = counts.get(w, 0) + 1
    words = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, n int")
    slots = {r.word: (r.slot, r.n) for r in words.selectExpr("word", "n", "shiftrightunsigned(xxhash64(word), 44) AS slot").collect()}
    in_slot: dict[int, int] = {}
    for slot, n in slots.values():
        in_slot[slot] = in_slot.get(slot, 0) + n  # slots with two terms are rare here, and their texts differ
    assert len(marks) == SLOTS
    sure = {w: (s, n) for w, (s, n) in slots.items() if in_slot[s] == n}
    assert all(marks[s] == (0.006 * 206 < n <= 0.5 * 206) for s, n in sure.values()) and len(sure) > 0.9 * len(slots)


def test_equal_texts_agree_and_edits_lower_the_likeness(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows.items()], "doc_id int, text string, fingerprint string")
    marked = with_fingerprint(docs, lexicon(docs, least_share=0.006, most_share=0.5))
    found = {r.doc_id: r.fingerprint for r in marked.collect()}
    assert found[3] == found[204]
    assert found[200] == found[201] == found[202] == "" and found[203] != ""
    assert all(len(f.split(".")) == FAMILIES for i, f in found.items() if i not in (200, 201, 202))
    pairs = spark.createDataFrame([(found[a], found[b]) for a in range(0, 200, 2) for b in (a + 1, (a + 2) % 200)], "a string, b string")
    near = [r.x for r in pairs.select(likeness(pairs.a, pairs.b).alias("x")).collect()]
    assert min(near[::2]) > 0.9 and max(near[1::2]) < 0.3
    odd = spark.createDataFrame([("", ""), ("", found[0]), (found[0], found[0])], "a string, b string")
    assert [r.x for r in odd.select(likeness(odd.a, odd.b).alias("x")).collect()] == [1.0, 0.0, 1.0]


def test_no_documents_and_no_python_workers(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    marks = lexicon(docs)
    marked = with_fingerprint(docs, marks)
    assert not any(marks) and marked.count() == 0
    assert "Python" not in marked._jdf.queryExecution().executedPlan().toString()
