"""Byte-level BPE encoding and decoding with a published rank file.

Texts are cut by the tokenizer's split pattern. The pieces are grouped by
length into padded matrices, and in every round each row merges its leftmost
pair of lowest rank, until no row has a pair left.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.llm.memory import releasing
from defectlens.llm.words import in_parts

#: The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces above this many bytes are merged one by one with a heap, whose cost
#: grows with the length and not with its square.
MATRIX_BYTES = 256

#: Bytes of words, pieces and their ids that a worker remembers within a task
#: before it starts afresh, and what each entry takes besides its text.
MEMORY_BYTES, ENTRY_BYTES = 32_000_000, 250

#: A space before more white space. Elsewhere every space begins a new piece.
_SPACE_RUN = regex.compile(r" (?:\s|\Z)")

_NONE = np.int32(2**31 - 1)  # rank of a pair that no token joins

#: Bytes merged together in one matrix: small enough for the processor's cache.
_MATRIX_CELLS = 60_000


class PairTable:
    """Hash table from a pair of token ids to the rank of the joined token."""

    def __init__(self, keys: np.ndarray, ranks: np.ndarray):
        self.bits = max(4, int(len(keys) * 4).bit_length())
        size = 1 << self.bits
        self.keys = np.full(size, -1, np.int64)
        self.ranks = np.full(size, _NONE, np.int32)
        slot, left = self._slot(keys), np.arange(len(keys))
        while len(left):  # each round, one key takes each free slot; the others move on
            s = slot[left]
            free = left[self.keys[s] == -1]
            self.keys[slot[free]] = keys[free]
            done = self.keys[slot[left]] == keys[left]
            self.ranks[slot[left[done]]] = ranks[left[done]]
            left = left[~done]
            slot[left] = (slot[left] + 1) & (size - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the joined pairs, ``_NONE`` where no token joins them."""
        keys = (left.astype(np.int64) << 32) | right
        slot = self._slot(keys)
        there = self.keys[slot]
        out = np.where(there == keys, self.ranks[slot], _NONE)
        left_over = np.flatnonzero((there != keys) & (there != -1))
        while len(left_over):
            slot[left_over] = (slot[left_over] + 1) & (len(self.keys) - 1)
            there = self.keys[slot[left_over]]
            hit = there == keys[left_over]
            out[left_over[hit]] = self.ranks[slot[left_over[hit]]]
            left_over = left_over[~hit & (there != -1)]
        return out


class BytePairCoder:
    """Encodes and decodes with one vocabulary: ``ranks`` maps bytes to ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern)
        self.tokens = {i: b for b, i in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}  # pieces
        self.words: dict[str, bytes] = {}  # what follows a space, up to the next one
        self.remembered = 0
        self.by_word = pattern == SPLIT_PATTERN

    @cached_property
    def pairs(self) -> PairTable:
        """All pairs of tokens that join to a token; only encoding needs them."""
        ranks = self.ranks
        flat = (x for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks
                for x in ((ranks[t[:k]] << 32) | ranks[t[k:]], r))
        table = np.fromiter(flat, np.int64).reshape(-1, 2)
        return PairTable(table[:, 0], table[:, 1])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers.

        With the published pattern, a space before a visible character always
        begins a piece, so texts are cut at such spaces first and each word is
        split and merged once for all its occurrences.
        """
        if self.remembered > MEMORY_BYTES:
            self.forget()
        cut = [[t] if not self.by_word or _SPACE_RUN.search(t) else t.split(" ") for t in texts]
        words = {w for parts in cut for w in parts[1:]}
        spaced = [" " + w for w in words.difference(self.words)]
        heads = [self.split.findall(parts[0]) for parts in cut]
        bodies = [self.split.findall(w) for w in spaced]
        self._learn(list({p for pieces in (*heads, *bodies) for p in pieces if p not in self.known}))
        find = self.known.__getitem__
        for w, pieces in zip(spaced, bodies):
            self.words[w[1:]] = ids = b"".join(map(find, pieces))
            self.remembered += len(w) + len(ids) + ENTRY_BYTES
        word = self.words.__getitem__
        return [b"".join(map(find, head)) + b"".join(map(word, parts[1:])) for head, parts in zip(heads, cut)]

    def forget(self) -> None:
        """Drops the words and pieces remembered so far."""
        self.known, self.words, self.remembered = {}, {}, 0

    def decode(self, packed: bytes) -> bytes:
        """The bytes that the packed token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def _learn(self, pieces: list[str]) -> None:
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        self.remembered += sum(map(len, pieces)) * 2 + len(pieces) * ENTRY_BYTES
        for p in pieces:
            raw = p.encode("utf-8")
            if raw in self.ranks:  # a piece that is a token needs no merging
                self.known[p] = np.uint32(self.ranks[raw]).astype("<u4").tobytes()
            elif len(raw) > MATRIX_BYTES:
                self.known[p] = np.array(self._merge_long(raw), "<u4").tobytes()
            else:
                by_length.setdefault((len(raw) + 3) // 4 * 4, []).append((p, raw))
        for width, rows in by_length.items():
            step = max(1, _MATRIX_CELLS // width)
            for i in range(0, len(rows), step):
                part = rows[i:i + step]
                for (p, _), ids in zip(part, self._merge_rows([raw for _, raw in part], width)):
                    self.known[p] = ids

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Merges all pieces at once; each is padded to ``width`` columns."""
        length = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = self.byte_ids[raw]
        rank = self.pairs.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(pieces), -1)
        rank[np.arange(width - 1) >= length[:, None] - 1] = _NONE
        out: list[bytes] = [b""] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            at = rank.argmin(axis=1)  # the first of equal ranks, so the leftmost
            n = np.arange(len(rows))
            best = rank[n, at]
            done = best == _NONE
            if done.any():  # finished rows leave the matrix
                packed, ends = ids[done].astype("<u4"), length[done]
                for r, line, end in zip(rows[done].tolist(), packed, ends.tolist()):
                    out[r] = line[:end].tobytes()
                rows, at, best, length = rows[~done], at[~done], best[~done], length[~done]
                if not len(rows):
                    break
                width = int(length.max())
                ids, rank, n = ids[~done, :width], rank[~done, :width - 1], n[:len(rows)]
            # Close the gap behind the merged pair, then look up its two new neighbours.
            stay = np.arange(ids.shape[1] - 1) <= at[:, None]
            ids = np.where(stay, ids[:, :-1], ids[:, 1:])
            ids[n, at] = best
            rank = np.where(stay[:, :-1], rank[:, :-1], rank[:, 1:])
            length = length - 1
            if not rank.shape[1]:
                rank = np.full((len(rows), 1), _NONE, np.int32)
                continue
            for first in (at - 1, at):
                ok = np.flatnonzero((first >= 0) & (first < length - 1))
                rank[ok, first[ok]] = self.pairs.find(ids[ok, first[ok]], ids[ok, first[ok] + 1])
            gone = np.flatnonzero((at >= length - 1) & (at < rank.shape[1]))
            rank[gone, at[gone]] = _NONE
        return out

    def _merge_long(self, raw: bytes) -> list[int]:
        """The same merges for one long piece, over a linked list and a heap."""
        part = [raw[i:i + 1] for i in range(len(raw))]
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        heap: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(part):
                joined = part[i] + part[after[i]]
                if joined in self.ranks:
                    heapq.heappush(heap, (self.ranks[joined], i, joined))

        for i in range(len(part)):
            offer(i)
        while heap:
            _, i, joined = heapq.heappop(heap)
            j = after[i] if part[i] else len(part)
            if j >= len(part) or part[i] + part[j] != joined:
                continue  # one side has been merged meanwhile
            part[i], part[j] = joined, b""
            after[i] = after[j]
            if after[j] < len(part):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [self.ranks[p] for p in part if p]


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Reads a rank file: one base64 token and its id per line.

    A path without a scheme is read on the driver; any other through Spark.
    A vocabulary has a fixed size of about a megabyte.
    """
    if "://" in path:
        lines = [r.value for r in spark.read.text(path).collect()]
    else:
        with open(path, encoding="ascii") as f:
            lines = f.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


_coders: dict[tuple[int, str], BytePairCoder] = {}


def _coder(ranks, pattern: str) -> BytePairCoder:
    """One coder per worker process and vocabulary, kept from task to task."""
    key = (ranks.id, pattern)
    if key not in _coders:
        _coders.clear()
        _coders[key] = BytePairCoder(ranks.value, pattern)
    return _coders[key]


class _Shared:
    """A vocabulary sent to the executors once."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        self._sent = spark.sparkContext.broadcast(ranks)
        self.id = hash(frozenset(ranks.items()))

    @property
    def value(self) -> dict[bytes, int]:
        return self._sent.value


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text",
                 out_col: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with the token ids of ``text_col``.

    ``out_col`` holds the ids as packed little-endian unsigned 32-bit integers,
    the form in which token files are stored; it replaces a column of that
    name. Null texts encode like empty ones, to no ids. Texts that spell
    special tokens are ordinary text.
    """
    shared = _Shared(docs.sparkSession, ranks)

    @F.pandas_udf("binary")
    @releasing
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part, coder in _parts_and_coder(batches, shared, pattern):
            yield pd.Series(coder.encode(part), dtype=object)

    return docs.withColumn(out_col, encoded.asNondeterministic()(F.col(text_col)))


def decode_tokens(docs: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids",
                  out_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes (UTF-8 text) that the packed ids stand for."""
    shared = _Shared(docs.sparkSession, ranks)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = _coder(shared, SPLIT_PATTERN)
        for ids in batches:
            yield ids.map(lambda x: coder.decode(x or b""))

    return docs.withColumn(out_col, decoded.asNondeterministic()(F.col(ids_col)))


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "token_ids",
                      decoded_col: str = "decoded", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``encode_texts`` followed by ``decode_tokens``, in one pass over the texts."""
    shared = _Shared(docs.sparkSession, ranks)

    @F.pandas_udf("struct<ids binary, decoded binary>")
    @releasing
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part, coder in _parts_and_coder(batches, shared, pattern):
            ids = coder.encode(part)
            yield pd.DataFrame({"ids": ids, "decoded": [coder.decode(x) for x in ids]})

    both = docs.withColumn("_coded", coded.asNondeterministic()(F.col(text_col)))
    return both.withColumns({ids_col: F.col("_coded.ids"), decoded_col: F.col("_coded.decoded")}).drop("_coded")


def _parts_and_coder(batches: Iterator[pd.Series], shared: _Shared, pattern: str) -> Iterator[tuple[list[str], BytePairCoder]]:
    """The texts of a task, about a megabyte at a time, with the coder for them.

    What the coder has learnt lasts for the task.
    """
    coder = _coder(shared, pattern)
    try:
        for texts in batches:
            for part in in_parts(texts.fillna("").tolist(), 1_000_000):
                yield part, coder
    finally:
        coder.forget()
