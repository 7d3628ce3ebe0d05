"""Ranked search and periodic runs against brute force, on small made-up texts."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from defectlens.llm import periodic_runs, ranked_search

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lamda mu nu xi omicron pi rho sigma tau".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(docs: dict, items: list, k: int) -> set:
    """Every item against every document, term by term."""
    words = {d: terms(t) for d, t in docs.items()}
    n_docs, n_terms = sum(map(bool, words.values())), sum(map(len, words.values()))
    out = set()
    for item, text in items:
        scores = []
        for d, own in words.items():
            score = 0
            for t in terms(text):
                if t in own:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in w for w in words.values()) + 1)))
                    m = 25 + 75 * len(own) * n_docs // n_terms
                    score += weight * (10**9 * own.count(t) // (1000 * own.count(t) + 8 * m))
            if score:
                scores.append((-score, d))
        out |= {(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("block", [512, 7])
def test_ranked_search_equals_scoring_everything(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", block)
    docs = {i: prose(i, 5 + i * i % 90) + f" Rare{i % 40} É{i % 7}x" for i in range(300)}
    docs |= {300: None, 301: "", 302: " .,\n", 303: docs[5], 304: docs[5], 305: "alpha " * 3000, 306: prose(9, 8000)}
    items = [(7, docs[5]), (8, "rare3 RARE3 é2X alpha"), (9, "unheard-of words"), (10, None), (11, ""), (12, "pi"), (13, prose(40, 30))]
    frame = spark.createDataFrame([(d, t, "clash", 1) for d, t in docs.items()], "doc_id long, text string, item_id string, score int")
    asked = spark.createDataFrame(items, "item_id int, text string")
    found = ranked_search.ranked_search(frame, asked)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == ranked(docs, items, 10)


def test_ranked_search_in_several_passes_and_on_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(i, prose(i, 20)) for i in range(30)], "doc_id long, text string")
    asked = spark.createDataFrame([(i, prose(i, 5)) for i in range(5)], "item_id long, text string")
    whole = {tuple(r) for r in ranked_search.ranked_search(docs, asked).collect()}
    monkeypatch.setattr(ranked_search, "ITEMS_PER_PASS", 2)
    assert {tuple(r) for r in ranked_search.ranked_search(docs, asked).collect()} == whole
    assert ranked_search.ranked_search(docs.limit(0), asked).count() == 0
    assert ranked_search.ranked_search(docs, asked.limit(0)).count() == 0


def all_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """Every stretch of equal words at every distance, from the smallest."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        t = 0
        while t + q < len(words):
            start = t
            while t + q < len(words) and words[t] == words[t + q]:
                t += 1
            if t - start + q >= max(least, 2 * q):
                found.setdefault((start, t + q), q)
            t += 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def test_runs_of_random_and_periodic_words():
    rng = np.random.default_rng(1)
    for k in range(1500):
        n = int(rng.integers(0, 120))
        words = rng.integers(0, rng.integers(1, 4), n)
        if k % 3 == 0 and n > 4:
            words = words[np.arange(n) % rng.integers(1, n // 2 + 1)]
            words[rng.integers(0, n, rng.integers(0, 3))] = 5
        assert [tuple(r) for r in periodic_runs.find_runs(words).tolist()] == all_runs(words.tolist())


def test_periodic_runs_of_texts(spark):
    line = "buy now and save more today "
    texts = [None, "", " \n\t", "one", line * 5, "x " * 11, "x " * 12, "Before it " + line * 4 + "and after", prose(3, 400), line * 700,
             (prose(4, 9) + "\n") * 3 + (prose(5, 40) + "\t") * 2, line * 5]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    for r in periodic_runs.with_periodic_runs(rows).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = all_runs(words)
        gone = {i for a, n, q in runs for i in range(a + q, a + n)}
        assert [tuple(x) for x in r.runs] == runs
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.with_periodic_runs(rows.limit(0)).count() == 0
