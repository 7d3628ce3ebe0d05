"""Finding secrets in text with one automaton for all rules.

The rules' regular expressions are compiled together: their parse trees become a
nondeterministic automaton, subset construction makes it deterministic, and
minimisation merges equal states. The result is a table with one row per state
and one column per class of bytes. One pass over the bytes tells which stretches
of text hold a secret of any kind. There, a second table made in the same way
from the whole rules reads where each secret begins and ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.llm.words import in_parts, joined


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds candidates, leftmost, longest and without overlap. It ends
    with the part that grows a match; candidates with fewer than ``at_least``
    characters there are dropped. ``contains`` matches within every candidate that
    is kept: all text is searched for it, so it should be rare and need no long
    counting."""

    kind: str
    pattern: str
    contains: str
    at_least: int = 1


_KEY = r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"

#: Kinds of secrets, in the order in which spans of equal start are listed.
RULES = (
    SecretRule("assign", _KEY + r"[A-Za-z0-9+/_.=-]+", _KEY + r"[A-Za-z0-9+/_.=-]", 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", r"AKIA", 16),
    SecretRule("hex", r"[0-9a-f]+", r"[0-9a-f]{24}", 24),
    SecretRule("hub", r"gh[pousr]_[A-Za-z0-9]+", r"gh[pousr]_", 36),
    SecretRule("webtoken", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", r"\.eyJ"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"-----BEGIN "),
)
BASE_KINDS = ("assign", "access", "hex")


#: Longer stretches are searched in pieces of this many bytes at once.
PIECE_BYTES = 2048


class ByteAutomaton:
    """A minimal deterministic automaton for several patterns at once.

    ``table[state, column[byte]]`` is the next state, beginning with state 0. Bit k
    of ``found[state]`` tells whether a match of pattern k ends there, and bit k of
    ``open[state]`` whether one ends there or can still follow. With ``anywhere``, a
    match may begin at any byte, else only at the first one. ``breaks`` marks the
    bytes that no pattern contains.
    """

    def __init__(self, patterns: Sequence[str], anywhere: bool):
        self._next: list[list[tuple[frozenset[int] | None, int]]] = [[]]
        final = [self._build(sre_parser.parse(p), 0, 0) for p in patterns]
        used = [s for edges in self._next for s, _ in edges if s is not None]
        kinds: dict[tuple[bool, ...], int] = {}
        self.column = np.array([kinds.setdefault(tuple(b in s for s in used), len(kinds)) for b in range(256)])
        self.breaks = np.array([not any(b in s for s in used) for b in range(256)])
        sample = [int(np.flatnonzero(self.column == c)[0]) for c in range(len(kinds))]
        self.table, self.found = self._minimised(*self._subsets(sample, final, {0} if anywhere else set()))
        self.open = self.found
        while (more := self.open | np.bitwise_or.reduce(self.open[self.table], axis=1)).tolist() != self.open.tolist():
            self.open = more

    def _state(self) -> int:
        self._next.append([])
        return len(self._next) - 1

    def _step(self, on: frozenset[int] | None, at: int, to: int) -> None:
        self._next[at].append((on, to))

    def _build(self, tree, at: int, flags: int) -> int:
        """Adds the states for ``tree`` behind state ``at``; returns the last one."""
        for op, value in tree:
            if op in (sre.LITERAL, sre.IN):
                members = {value} if op is sre.LITERAL else set()
                for kind, x in value if op is sre.IN else ():
                    if kind not in (sre.LITERAL, sre.RANGE):
                        raise ValueError(f"not supported in a character class: {kind}")
                    members |= set(range(x[0], x[1] + 1)) if kind is sre.RANGE else {x}
                if flags & re.IGNORECASE:
                    members |= {ord(y) for x in members for y in (chr(x).lower(), chr(x).upper())}
                end = self._state()
                self._step(frozenset(members), at, end)
            elif op is sre.SUBPATTERN:
                end = self._build(value[3], at, (flags | value[1]) & ~value[2])
            elif op is sre.BRANCH:
                end = self._state()
                for branch in value[1]:
                    self._step(None, self._build(branch, at, flags), end)
            elif op is sre.MAX_REPEAT:
                least, most, body = value
                end = at
                for _ in range(least):
                    end = self._build(body, end, flags)
                if most is sre.MAXREPEAT:
                    loop = self._state()
                    self._step(None, end, loop)
                    self._step(None, self._build(body, loop, flags), loop)
                    end = loop
                else:
                    last = self._state()
                    for _ in range(most - least):
                        self._step(None, end, last)
                        end = self._build(body, end, flags)
                    self._step(None, end, last)
                    end = last
            else:
                raise ValueError(f"not supported in a rule: {op}")
            at = end
        return at

    def _closed(self, states: set[int]) -> frozenset[int]:
        todo = list(states)
        while todo:
            for on, to in self._next[todo.pop()]:
                if on is None and to not in states:
                    states.add(to)
                    todo.append(to)
        return frozenset(states)

    def _subsets(self, sample: list[int], final: list[int], always: set[int]) -> tuple[np.ndarray, np.ndarray]:
        """Table and matches of the sets of states that can be reached; ``always`` is in each."""
        start = self._closed({0})
        number, todo, rows = {start: 0}, [start], []
        while todo:
            states = todo.pop(0)
            row = []
            for b in sample:
                to = self._closed({t for s in states for on, t in self._next[s] if on is not None and b in on} | always)
                if to not in number:
                    number[to] = len(number)
                    todo.append(to)
                row.append(number[to])
            rows.append(row)
        return np.array(rows), np.array([sum(1 << k for k, f in enumerate(final) if f in s) for s in number])

    @staticmethod
    def _minimised(table: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Splits groups of states until all members of each behave alike."""
        group, n = found, 0
        while True:
            _, first, group = np.unique(np.column_stack([group, group[table]]), axis=0, return_index=True, return_inverse=True)
            if len(first) == n:
                break
            n = len(first)
        order = np.argsort(first)  # state 0 stays first
        rank = np.argsort(order)
        return rank[group.ravel()[table[first[order]]]], found[first[order]]

    def _run(self, columns: np.ndarray, begin: np.ndarray, length: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last state of each piece of text, begun in ``state``, and whether it holds a match.

        All pieces advance together, one byte at a time, longest first.
        """
        order = np.argsort(-length, kind="stable")
        begin, length, last = begin[order], length[order], state[order]
        width = self.table.shape[1]
        table, found = self.table.astype(np.int32).ravel(), self.found != 0
        hit = np.zeros(len(begin), bool)
        active = np.searchsorted(-length, -np.arange(int(length.max(initial=0))), side="left")
        for t, n in enumerate(active.tolist()):
            last[:n] = table[last[:n] * width + columns[begin[:n] + t]]
            hit[:n] |= found[last[:n]]
        back = np.argsort(order)
        return last[back], hit[back]

    def stretches(self, data: np.ndarray, breaks: np.ndarray) -> np.ndarray:
        """Start and end of every stretch between breaking bytes that holds a match.

        All pieces of long stretches are searched at once from state 0, and once more
        from every other state in which a piece before them ends.
        """
        edges = np.flatnonzero(np.diff(~breaks[data], prepend=False, append=False)).reshape(-1, 2)
        pieces = -(-(edges[:, 1] - edges[:, 0]) // PIECE_BYTES)
        owner = np.repeat(np.arange(len(edges)), pieces)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = edges[owner, 0] + place * PIECE_BYTES
        length = np.minimum(edges[owner, 1] - begin, PIECE_BYTES)
        columns = self.column.astype(np.int32)[data]
        last, hit = self._run(columns, begin, length, np.zeros(len(owner), np.int32))
        later = np.flatnonzero(place > 0)
        runs = {0: (last[later], hit[later])}
        for i, piece in enumerate(later.tolist()):
            if (state := int(last[piece - 1])) not in runs:
                runs[state] = self._run(columns, begin[later], length[later], np.full(len(later), state, np.int32))
            last[piece], hit[piece] = runs[state][0][i], runs[state][1][i]
        return edges[np.unique(owner[hit])]


class SecretScanner:
    """The tables of ``rules``: one to search all text, one to read the spans."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        self.rules = rules
        self.search = ByteAutomaton([r.contains for r in rules], anywhere=True)
        self.spans = ByteAutomaton([r.pattern for r in rules], anywhere=False)
        self._rows, self._found, self._open = (x.tolist() for x in (self.spans.table, self.spans.found, self.spans.open))

    def _read(self, data: np.ndarray) -> list[tuple[int, int, int]]:
        """Start, rule and end of every secret in one stretch: from each byte, all
        rules that may begin there are followed at once to their longest match."""
        columns = self.spans.column[data]
        first = self.spans.open[self.spans.table[0, columns]]
        starts = np.flatnonzero(first)
        columns, out, free, allowed, until = columns.tolist(), [], [0] * len(self.rules), 0, 0
        for start, begun in zip(starts.tolist(), first[starts].tolist()):
            if start >= until:  # a rule may begin again behind its last match
                allowed = sum(1 << k for k, f in enumerate(free) if f <= start)
                until = min((f for f in free if f > start), default=len(columns))
            if not begun & allowed:
                continue
            state, at, grows, ends = 0, start, {}, {}
            while at < len(columns):
                state, at = self._rows[state][columns[at]], at + 1
                if not self._open[state] & allowed:
                    break
                if matched := self._found[state] & allowed:
                    for k in range(len(free)):
                        if matched >> k & 1:
                            grows.setdefault(k, at)
                            ends[k] = at
            for k, end in ends.items():
                free[k], until = end, 0
                if end - grows[k] + 1 >= self.rules[k].at_least:
                    out.append((start, k, end))
        return out

    def find(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """Kind, start and end (in characters) of every secret of each text, by start."""
        data, begins = joined(texts)
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for start, end in self.search.stretches(data, self.spans.breaks).tolist():
            doc = int(np.searchsorted(begins, start, side="right")) - 1
            # Stretches are plain ASCII; only what stands before them shifts characters.
            before = data[begins[doc]:start]
            shift = int(((before & 0xC0) != 0x80).sum())
            found[doc] += [(s + shift, k, e + shift) for s, k, e in self._read(data[start:end])]
        return [[(self.rules[k].kind, s, e) for s, k, e in sorted(spans)] for spans in found]


def with_secrets(docs: DataFrame, text_col: str = "text", out_col: str = "secrets", rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``docs`` with all secrets of each whole text, as an array of kind, start and end.

    Offsets count characters, the end is exclusive, and spans are ordered by
    start. ``out_col`` replaces a column of that name. Null and empty texts have
    none.
    """
    scanner = SecretScanner(rules)

    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def secrets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in spans]
                             for part in in_parts(batch.fillna("").tolist()) for spans in scanner.find(part)],
                            dtype=object)

    return docs.withColumn(out_col, secrets.asNondeterministic()(F.col(text_col)))
