"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own shape and that of its
neighbours, and from the labels next to it. The forward-backward algorithm gives
each line's probability of being good; weighted by line length, these add up to
the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.llm.memory import releasing
from defectlens.llm.words import hashed_words, in_parts, joined

#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 1500

#: Every line of a sampled document is learnt from. Its chain of labels is cut
#: into runs of so many lines, which advance together. Scoring never cuts.
RUN_LINES = 64

_UPPER, _LETTER, _DIGIT, _SPACE = (np.zeros(256, np.int64) for _ in range(4))
_UPPER[65:91] = 1
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = 1
_DIGIT[48:58] = 1
_SPACE[[32, *range(9, 14)]] = 1
_SYMBOL = 1 - np.maximum.reduce([_LETTER, _DIGIT, _SPACE])
_SYMBOL[[ord(c) for c in ".,;:'\"-()?"]] = 0  # ordinary punctuation
#: One small field per class of byte, so that one running sum counts them all.
_CLASSES = (_UPPER, _LETTER, _DIGIT, _SYMBOL)


@dataclass(frozen=True)
class LineModel:
    """Weights of the features for "good" against "bad", and of label pairs."""

    weights: np.ndarray
    pairs: np.ndarray  # pairs[i, j]: weight of label j after label i


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of ``texts``, its length, and each text's number of lines."""
    data, begins = joined(texts)
    breaks = np.flatnonzero(data == 10)
    first = np.concatenate([[0], breaks[:-1] + 1])
    length = breaks - first
    counts = np.diff(np.searchsorted(first, begins))
    size = np.maximum(length, 1)
    own = [np.minimum(np.log1p(length) / 8, 1.5), length == 0]
    for kind in _CLASSES:
        own.append((np.add.reduceat(kind[data], first)) / size)
    starts, _, words = hashed_words(data)
    line = np.searchsorted(first, starts, side="right") - 1
    n_words = np.bincount(line, minlength=len(first))
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
    own.append(np.bincount(line[again], minlength=len(first)) / np.maximum(n_words, 1))
    own.append(np.minimum(length / np.maximum(n_words, 1) / 20, 1.5))
    own = np.stack(own, axis=1).astype(np.float64)
    # Shapes of the lines before and after, within the same text.
    text = np.repeat(np.arange(len(texts)), counts)
    same = (text[1:] == text[:-1])[:, None]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    return np.concatenate([np.ones((len(own), 1)), own, before, after], axis=1), length, counts


def marginals(scores: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of each label pair.

    ``scores`` holds all sequences one after another, ``counts`` their lengths.
    All sequences advance together, one line at a time.
    """
    order = np.argsort(-counts, kind="stable")
    begins, lengths = (np.cumsum(counts) - counts)[order], counts[order]
    good = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    seen = np.stack([1 - good, good], axis=1)
    step = np.exp(pairs)
    forward, backward = seen.copy(), np.full_like(seen, 0.5)
    active = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(1, int(lengths.max(initial=0)))]
    for t, n in enumerate(active, 1):
        at = begins[:n] + t
        x = (forward[at - 1] @ step) * seen[at]
        forward[at] = x / x.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for t, n in reversed(list(enumerate(active, 1))):
        at = begins[:n] + t
        ahead = seen[at] * backward[at]
        both = forward[at - 1][:, :, None] * step * ahead[:, None, :]
        expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        x = ahead @ step.T
        backward[at - 1] = x / x.sum(axis=1, keepdims=True)
    p = forward * backward
    return p[:, 1] / p.sum(axis=1), expected


def fit(features: np.ndarray, counts: np.ndarray, good: np.ndarray, rounds: int = 150) -> LineModel:
    """Fits the field by gradient ascent on the likelihood of the lines' labels.

    ``good`` is each sequence's label; its lines all carry it. Both classes
    weigh the same. Without any sequence, all weights are zero.
    """
    weights, pairs = np.zeros(features.shape[1]), np.zeros((2, 2))
    if not len(counts):
        return LineModel(weights, pairs)
    labels = np.repeat(good, counts).astype(float)
    seen = np.diag([counts[~good].sum() - (~good).sum(), counts[good].sum() - good.sum()]).astype(float)
    moment = [np.zeros_like(weights), np.zeros_like(pairs)]
    scale = [np.zeros_like(weights), np.zeros_like(pairs)]
    for k in range(1, rounds + 1):
        p, expected = marginals(features @ weights, counts, pairs)
        slopes = [(labels - p) @ features / len(labels) - 1e-4 * weights, (seen - expected) / len(labels) - 1e-2 * pairs]
        for i, (value, slope) in enumerate(zip((weights, pairs), slopes)):
            moment[i] = 0.9 * moment[i] + 0.1 * slope
            scale[i] = 0.99 * scale[i] + 0.01 * slope**2
            value += 0.1 * (moment[i] / (1 - 0.9**k)) / (np.sqrt(scale[i] / (1 - 0.99**k)) + 1e-8)
    return LineModel(weights, pairs)


def _training_runs(texts: pd.Series) -> Iterator[tuple[int, np.ndarray]]:
    for i, text in enumerate(texts):
        x, _, _ = line_features([text])
        for start in range(0, len(x), RUN_LINES):
            yield i, x[start:start + RUN_LINES]


def fit_line_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality") -> LineModel:
    """Learns line quality from documents labelled 1 (good) or 0 (bad).

    The model is fitted on ``SAMPLE_PER_CLASS`` labelled documents of each class
    at most, chosen by a hash of their id. Other labels and nulls are ignored.
    """
    labelled = labels.select(F.col(id_col), F.col(label_col).alias("_label")).filter(F.col(id_col).isNotNull())
    chosen = [labelled.filter(F.col("_label") == k).orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE_PER_CLASS) for k in (0, 1)]
    sample = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("_text")).join(
        F.broadcast(chosen[0].union(chosen[1])), id_col)

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(int(batch["_label"].iloc[i]), int(batch[id_col].iloc[i]), x.astype("<f4").tobytes())
                     for i, x in _training_runs(batch["_text"])]
            yield pd.DataFrame(found, columns=["label", "doc", "lines"])

    rows = sorted(sample.mapInPandas(runs, "label int, doc long, lines binary").collect(), key=lambda r: (r.doc, r.lines))
    width = line_features([""])[0].shape[1]
    parts = [np.frombuffer(r.lines, "<f4").reshape(-1, width).astype(float) for r in rows]
    # Give both classes the same number of runs by repeating the rarer one.
    good = np.array([r.label == 1 for r in rows], bool)
    repeats = np.ones(len(rows), int)
    if good.any() and not good.all():
        rare = good if good.sum() < (~good).sum() else ~good
        repeats[rare] = max(1, round((~rare).sum() / rare.sum()))
    pick = np.repeat(np.arange(len(rows)), repeats)
    features = np.concatenate([parts[i] for i in pick]) if len(pick) else np.zeros((0, width))
    return fit(features, np.array([len(parts[i]) for i in pick], int), good[pick])


def score_texts(texts: list[str], model: LineModel) -> np.ndarray:
    """Share of each text, by length, that lies in good lines."""
    features, length, counts = line_features(texts)
    p, _ = marginals(features @ model.weights, counts, model.pairs)
    first = np.cumsum(counts) - counts
    weight = length + 1.0
    return np.add.reduceat(p * weight, first) / np.add.reduceat(weight, first)


def with_line_quality(docs: DataFrame, model: LineModel, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """``docs`` with the quality of each whole text, from 0 (bad) to 1 (good).

    ``out_col`` replaces a column of that name. A null or empty text is scored
    as one empty line.
    """
    @F.pandas_udf("double")
    @releasing
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            for part in in_parts(batch.fillna("").tolist()):
                yield pd.Series(score_texts(part, model))

    return docs.withColumn(out_col, score(F.col(text_col)))
