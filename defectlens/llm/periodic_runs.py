"""Words that repeat periodically: finding every run, and keeping its first period.

A run is a stretch of words with a smallest period ``q`` that covers it at least
twice and that no neighbouring word extends. Runs are found with a dictionary of
basic factors: every stretch of 4, 8, 16, ... words has a name, made from the
names of its halves. Equal names less than twice their length apart propose a
period. Proposals are then extended word by word, and equal runs are merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.llm.memory import releasing
from defectlens.llm.words import in_parts, mix

#: Words of the shortest run.
LEAST_WORDS = 12

#: Length of the shortest named factor. A run of ``LEAST_WORDS`` holds one twice.
FACTOR = 4

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _names(ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Lengths ``FACTOR``, twice that, ..., each with the names of all factors of that length."""
    names, length = mix(ids.astype(np.uint64)), 1
    while 2 * length <= len(ids):
        names = mix(names[:-length] * _ODD + names[length:])
        length *= 2
        if length >= FACTOR:
            yield length, names


def _proposals(ids: np.ndarray) -> np.ndarray:
    """Rows of period, place and length: there, words equal those one period on.

    Occurrences of a factor that overlap by half or more form an arithmetic
    progression, all inside one run of a smaller period. A longer period that
    joins two progressions shows between the end of the first and a member of
    the second, or between a member of the first and the start of the second.
    """
    found = [np.zeros((0, 3), np.int64)]
    alive = np.arange(len(ids))
    for length, names in _names(ids):
        alive = alive[alive < len(names)]
        if not len(alive):
            break
        order = np.argsort(names[alive], kind="stable")
        place, name = alive[order], names[alive[order]]
        same = name[1:] == name[:-1]
        gap = np.where(same, np.diff(place), len(ids))
        before, after = np.append(len(ids), gap), np.append(gap, len(ids))
        if length == FACTOR:
            short = np.flatnonzero((after < length) & (after != before))
            found.append(np.stack([after[short], place[short], np.full(len(short), length)], axis=1))
        for ends, way in ((after, 1), (before, -1)):
            at = np.flatnonzero(2 * ends > length)
            step = way
            while True:
                at = at[(at + step >= 0) & (at + step < len(place))]
                apart = np.abs(place[at + step] - place[at])
                near = (name[at + step] == name[at]) & (apart < 2 * length)
                at, apart = at[near], apart[near]
                if not len(at):
                    break
                far = apart >= length
                first = np.minimum(place[at], place[at + step])
                found.append(np.stack([apart[far], first[far], np.full(far.sum(), length)], axis=1))
                step += way
        alive = np.sort(place[np.append(same, False) | np.append(False, same)])  # longer factors repeat only there
    return np.concatenate(found)


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common from their beginning."""
    done, size = 0, 64
    while done < len(a):
        differs = a[done:done + size] != b[done:done + size]
        if differs.any():
            return done + int(differs.argmax())
        done, size = done + size, size * 2
    return len(a)


def find_runs(ids: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Every run of ``least`` words or more, as rows of start, length and period.

    ``ids`` are word numbers; words are equal when their numbers are.
    """
    proposed = _proposals(ids)
    proposed = proposed[np.lexsort((proposed[:, 1], proposed[:, 0]))]
    runs: dict[tuple[int, int], int] = {}
    last, done = -1, -1  # period of the last run, and where its equal words end
    for period, place, length in proposed.tolist():
        if period == last and place <= done:
            continue  # inside the run found before
        ahead = _equal_words(ids[place + length:-period], ids[place + length + period:])
        back = _equal_words(ids[:place][::-1], ids[period:place + period][::-1])
        start, end = place - back, place + length + ahead + period
        last, done = period, end - period
        if end - start >= max(least, 2 * period):
            # A multiple of the smallest period gives the same stretch.
            runs[start, end] = min(period, runs.get((start, end), period))
    return np.array(sorted((a, b - a, q) for (a, b), q in runs.items()), np.int64).reshape(-1, 3)


def collapse(texts: list[str], least: int = LEAST_WORDS) -> Iterator[tuple[np.ndarray, str]]:
    """The runs of each text, and its words without the repeats, joined by single spaces."""
    words = [_WORD.findall(t) for t in texts]
    flat = [w for ws in words for w in (*ws, None)]  # a mark behind each text
    ids = pd.factorize(np.array(flat, object), use_na_sentinel=True)[0].astype(np.int64) if flat else np.zeros(0, np.int64)
    marks = ids < 0
    ids[marks] = -1 - np.arange(marks.sum())  # no two marks are equal, so no run crosses one
    begins = np.concatenate([[0], np.flatnonzero(marks) + 1])
    runs = find_runs(ids, least)
    bounds = np.searchsorted(runs[:, 0], begins)
    for i, ws in enumerate(words):
        own = runs[bounds[i]:bounds[i + 1]] - [begins[i], 0, 0]
        if len(own):
            change = np.zeros(len(ws) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            ws = [w for w, gone in zip(ws, np.cumsum(change).tolist()) if not gone]
        yield own, " ".join(ws)


def with_periodic_runs(docs: DataFrame, text_col: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the periodic runs of each whole text, and the text without repeats.

    ``runs`` lists ``start`` (word number, from 0), ``length`` and ``period`` of
    every run by start, then length. ``collapsed`` holds the words that remain
    when each run keeps its first period only, joined by single spaces. Both
    replace columns of their names. Words are runs of anything but ASCII white
    space; ``least`` must be 12 or more. Null and empty texts have no runs and
    collapse to an empty text. Each row is handled on its own, so repeated rows
    give repeated results.
    """
    if least < LEAST_WORDS:
        raise ValueError(f"runs have at least {LEAST_WORDS} words")

    @F.pandas_udf("struct<runs array<struct<start bigint, length bigint, period bigint>>, collapsed string>")
    @releasing
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in in_parts(batch.fillna("").tolist()):
                rows = [([dict(zip(("start", "length", "period"), r)) for r in runs.tolist()], text) for runs, text in collapse(part, least)]
                yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    both = docs.withColumn("_found", found.asNondeterministic()(F.col(text_col)))
    return both.withColumns({"runs": F.col("_found.runs"), "collapsed": F.col("_found.collapsed")}).drop("_found")
