"""Near-duplicate documents: an exact Jaccard join on word shingles.

The join asks, for a document of n shingles, which others hold at least
``0.75 n`` of them (a T-occurrence search over inverted lists). It runs in
three steps:

1. A similar pair shares at least ``k`` of the ``n - 0.75 n + k`` rarest
   shingles of each side. Documents that share fewer with all others together
   drop out. Of the rest, a similar pair has at least half of its ``k`` meetings
   in short lists or more than half in long ones. Pairs of the first kind are
   kept if their sketches allow enough overlap. Documents with so many long
   lists are chained along these. The connected blocks hold every similar pair.
2. Each block is searched with DivideSkip: short inverted lists are merged by
   counting, the longest ones are only probed by binary search for documents
   that can still reach the overlap.
3. The links found are joined into groups.

Within a block one central document is compared with all others first. Links
inside its group need no further look, so only the documents outside it are
compared with the whole block. A group of copies thus costs time in proportion
to its size, not to its number of pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.llm.components import connected_components
from defectlens.llm.memory import release_memory, releasing
from defectlens.llm.skew import attach_groups, stored
from defectlens.llm.words import in_parts, shingle_sets

#: Similar: intersection / union of the shingle sets is at least this many percent.
PERCENT = 75

#: Shingles are counted in ``2 ** SKETCH_BITS`` buckets. The counts only order
#: shingles from rare to frequent; any order gives the same pairs.
SKETCH_BITS = 22

#: Arrays of counts that one task adds up, on average.
COUNTS_ADDED = 16

#: The documents of a long list are spread over this many keys.
SALTS = 64

#: Similar documents share one more rare shingle for each so many that they have.
SHINGLES_PER_MATCH = 15

#: Up to this length, every two documents of an inverted list are counted as a
#: pair; those of a longer list are chained to its smallest document instead.
SHORT_LIST = 16

#: A sketch counts a document's shingles in at least so many buckets.
SKETCH_BUCKETS = 64

#: Texts that are surely not searched are left out of the shuffle by a table of
#: hashed document ids, which has at most so many rows.
ID_SLOTS = 1 << 20

#: Shingles searched together in one task.
SHARD_SHINGLES = 2_000_000

#: Cost of a binary probe against a merge step, as DivideSkip weighs them.
PROBE_COST = 0.01


def least_overlap(n: int) -> int:
    """Shingles that a document must share with one of ``n`` to be similar."""
    return -(-n * PERCENT // 100)


def rare_matches(n: int) -> int:
    """Rare shingles that a document of ``n`` shares with a similar one that is not smaller."""
    return 1 + n // SHINGLES_PER_MATCH


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """How far each bucket's count lies above that of a bucket of rare shingles.

    Every bucket holds many rare shingles in a large corpus. Levels are therefore
    in units of the spread that those cause, from 0 to 255.
    """
    usual = counts.mean(dtype=np.float64)
    spread = math.sqrt(usual)
    return np.clip((counts - usual - 2 * spread) / (1 + spread), 0, 255).astype(np.uint8)


def overlap_sketch(shingles: np.ndarray) -> bytes:
    """How many of a document's sorted shingles fall into each range of hashes.

    There are at most four shingles to a range on average, so that no count
    comes near the 255 that a byte holds.
    """
    bits = (max(SKETCH_BUCKETS, -(-len(shingles) // 4)) - 1).bit_length()
    return np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint8).tobytes()


def may_be_similar(a: bytes, b: bytes) -> bool:
    """Whether two documents can be similar by their sketches; similar ones always can."""
    few, many = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    many = many.reshape(len(few), -1).sum(axis=1)
    overlap = int(np.minimum(few, many).sum())
    return 100 * overlap >= PERCENT * (int(few.sum()) + int(many.sum()) - overlap)


def _profiles(texts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Set size, digest and sketch of every document, and how frequent shingles are.

    The frequencies are levels per bucket of shingle hashes, over all documents.
    Every task counts its own shingles. The executors add up the counts and turn
    them into levels, so one byte per bucket reaches the driver.
    """
    size = 1 << SKETCH_BITS

    @releasing
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, n = np.zeros(size, np.uint8), [], 0

        def add() -> None:
            seen = np.bincount(np.concatenate(waiting), minlength=size)
            np.minimum(seen + total, 255, out=total, casting="unsafe")

        def rows(docs: pa.Array, sizes: list, keys: list, sketches: list, counts: bytes | None) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [docs, pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary()),
                 pa.array([counts] * len(docs), pa.binary())],
                ["doc", "n_shingles", "set_key", "sketch", "counts"])

        for batch in batches:
            done = 0
            for part in in_parts(batch.column(1).to_pylist()):
                sets = shingle_sets(part)
                yield rows(batch.column(0).slice(done, len(part)), [len(s) for s in sets],
                           [hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets],
                           [overlap_sketch(s) if len(s) else None for s in sets], None)
                done += len(part)
                waiting.append((np.concatenate(sets) >> np.uint64(64 - SKETCH_BITS)).astype(np.int32))
                n += len(waiting[-1])
                if n > size:
                    add()
                    waiting, n = [], 0
        if waiting:
            add()
        yield rows(pa.array([None], pa.int64()), [None], [None], [None], total.tobytes())

    def total(counts: Iterator[np.ndarray]) -> np.ndarray:
        added = np.zeros(size, np.float32)
        for c in counts:
            added += c
        return added

    found = stored(texts.mapInArrow(profile, "doc long, n_shingles long, set_key binary, sketch binary, counts binary"),
                   "similar-profiles")
    counts = (found.filter("counts IS NOT NULL").select("counts").rdd
              .mapPartitions(lambda rows: [total(np.frombuffer(r.counts, np.uint8) for r in rows)]))
    while counts.getNumPartitions() > COUNTS_ADDED:
        counts = (counts.repartition(-(-counts.getNumPartitions() // COUNTS_ADDED))
                  .mapPartitions(lambda arrays: [total(arrays)]))
    levels = counts.repartition(1).mapPartitions(lambda arrays: [frequency_levels(total(arrays))]).collect()[0]
    return found.filter("counts IS NULL").drop("counts"), levels


def _rare_shingles(texts: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """The rarest shingles of every document.

    It shares ``need`` of them with each similar one, even with the smallest.
    """
    levels = texts.sparkSession.sparkContext.broadcast(frequencies)

    @releasing
    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, done = batch.column(0).to_numpy(zero_copy_only=False), 0
            for part in in_parts(batch.column(1).to_pylist()):
                picked, often, need = [], [], []
                for s in shingle_sets(part):
                    level = levels.value[s >> np.uint64(64 - SKETCH_BITS)]
                    n = len(s) and len(s) - least_overlap(len(s)) + rare_matches(len(s))
                    order = np.lexsort((s, level))[:n]
                    picked.append(s[order])
                    often.append(level[order] == 255)
                    need.append(rare_matches(least_overlap(len(s))))
                lengths = [len(x) for x in picked]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(docs[done:done + len(part)], lengths).astype(np.int64)),
                     pa.array((np.concatenate(picked) >> np.uint64(16)).view(np.int64)),  # 48 bits take less room
                     pa.array(np.repeat(need, lengths).astype(np.int32)), pa.array(np.concatenate(often))],
                    ["doc", "shingle", "need", "frequent"])
                done += len(part)

    return texts.filter("doc IS NOT NULL").mapInArrow(rare, "doc long, shingle long, need int, frequent boolean")


def _shared_shingles(rare: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rare shingles that also occur elsewhere, for documents with enough of them.

    Only documents in ``wanted`` (column ``doc``) are kept. A frequent shingle
    needs no count, so its rows are spread evenly.
    """
    holders = F.count(F.lit(1)).over(Window.partitionBy("shingle", F.when(F.col("frequent"), F.col("doc"))))
    shared = stored(rare.withColumn("holders", holders).filter("holders > 1 OR frequent").drop("holders"), "similar-shared")
    enough = shared.groupBy("doc").agg(F.count(F.lit(1)).alias("n"), F.first("need").alias("least")).filter("n >= least")
    return stored(shared.join(enough.join(wanted, "doc", "left_semi").select("doc"), "doc", "left_semi"), "similar-shared")


def _candidate_edges(shared: DataFrame, profiles: DataFrame) -> DataFrame:
    """Edges that connect every two similar documents, by the lists in which they meet.

    Similar documents meet ``need`` times. Those that do so at least half of the
    times in short lists get an edge of their own. All others meet more than
    half of the times in long lists, so only documents with as many long lists
    are chained. One shingle that unlike documents share by chance connects
    neither kind, however many documents there are.
    """
    lists = stored(shared.filter("NOT frequent").groupBy("shingle").agg(F.collect_list(F.struct("doc", "need")).alias("docs"))
                   .filter(F.size("docs") > 1), "similar-lists")
    docs = F.col("docs")
    pairs = F.flatten(F.transform(docs, lambda x: F.transform(
        F.filter(docs, lambda y: y.doc < x.doc),
        lambda y: F.struct(x.doc.alias("a"), y.doc.alias("b"), F.greatest(x.need, y.need).alias("need")))))
    met = (lists.filter(F.size("docs") <= SHORT_LIST).select(F.explode(pairs).alias("e")).select("e.*")
           .groupBy("a", "b").agg(F.count(F.lit(1)).alias("met"), F.min("need").alias("need"))
           .filter("2 * met >= need").select("a", "b"))
    long = (lists.filter(F.size("docs") > SHORT_LIST).select("shingle", F.explode("docs").alias("d")).select("d.*", "shingle")
            .union(shared.filter("frequent").select("doc", "need", "shingle")))
    often = long.groupBy("doc").agg(F.count(F.lit(1)).alias("n"), F.min("need").alias("least")).filter("2 * n > least")
    return _possible_pairs(met, profiles).union(_chain_edges(long.join(often, "doc", "left_semi")))


def _possible_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """The pairs whose sizes and sketches do not rule out that they are similar."""
    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([may_be_similar(x, y) for x, y in zip(a, b)], dtype=bool)

    def side(name: str) -> DataFrame:
        return profiles.select(F.col("doc").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))

    sized = pairs.join(side("a"), "a").join(side("b"), "b").filter(
        100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b"))
    return sized.filter(possible("sketch_a", "sketch_b")).select("a", "b")


def _chain_edges(long: DataFrame) -> DataFrame:
    """Edges from each document to the smallest one with the same shingle.

    The shingle is first handled within each of its salted parts; then the
    smallest documents of the parts are connected.
    """
    salted = long.select("doc", "shingle", F.pmod("doc", F.lit(SALTS)).alias("salt"))
    stars = stored(salted.withColumn("first", F.min("doc").over(Window.partitionBy("shingle", "salt")))
                   .select("doc", "first", F.when(F.col("doc") == F.col("first"), F.col("shingle")).alias("shingle")).distinct(),
                   "similar-stars")
    heads = stars.filter("doc = first").select("doc", F.min("doc").over(Window.partitionBy("shingle")).alias("first"))
    return stars.select("doc", "first").union(heads).filter("doc <> first").distinct().toDF("a", "b")


class ShingleIndex:
    """Inverted lists over the shingle sets of some documents."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        tokens = np.concatenate(sets)
        docs = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.docs = docs[order]
        self.tokens, self.begins = np.unique(tokens[order], return_index=True)
        self.lengths = np.diff(self.begins, append=len(tokens))
        # List number and document in one sorted key, for binary probes.
        self.keys = np.repeat(np.arange(len(self.tokens)), self.lengths) * len(sets) + self.docs

    def similar(self, query: np.ndarray) -> np.ndarray:
        """Documents that are similar to the one with this shingle set."""
        at = np.minimum(np.searchsorted(self.tokens, query), len(self.tokens) - 1)
        lists = at[self.tokens[at] == query]
        need = least_overlap(len(query))
        if not need or len(lists) < need:
            return np.zeros(0, np.int64)
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        longest = self.lengths[lists[-1]]
        n_long = min(need - 1, int(need / (PROBE_COST * math.log2(longest + 1) + 1)))
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        n = self.lengths[short]
        places = np.arange(int(n.sum())) + np.repeat(self.begins[short] - (np.cumsum(n) - n), n)
        shared = np.bincount(self.docs[places], minlength=len(self.sizes))
        found = np.flatnonzero(shared >= max(1, need - n_long))
        found = found[self.sizes[found] >= need]
        overlap = shared[found]
        for i in range(0, len(found), 4096):
            wanted = long[:, None] * len(self.sizes) + found[i:i + 4096]
            slot = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            overlap[i:i + 4096] += (self.keys[slot] == wanted).sum(axis=0)
        union = len(query) + self.sizes[found] - overlap
        return found[100 * overlap >= PERCENT * union]


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """``_shard_links``, after which a large shard's memory is released."""
    large = rows.text.str.len().sum() > 1_000_000
    links = _shard_links(rows)
    if large:
        release_memory()
    return links


def _shard_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links found in one shard of a block, as pairs of documents.

    Documents with ``asks`` are looked up among those with ``listed``. In a
    block of one shard every document outside the first one's group asks too.
    A listed document that found no link to the first one is returned with a
    null partner; in a larger block it asks in the next pass.
    """
    sets = [s for part in in_parts(rows.text.tolist()) for s in shingle_sets(part)]
    docs, listed = rows.doc.to_numpy(), np.flatnonzero(rows.listed.to_numpy())
    if not len(listed):  # by chance, no document of the block fell into this shard
        return pd.DataFrame({"a": [], "b": []}, dtype="Int64")
    index = ShingleIndex([sets[i] for i in listed])
    links: list[tuple[int, int | None]] = []
    linked = np.zeros(len(listed), bool)
    for i in np.flatnonzero(rows.asks.to_numpy()):
        found = index.similar(sets[i])
        linked[found] = True
        links += [(int(docs[i]), int(d)) for d in docs[listed[found]] if d != docs[i]]
    for k in np.flatnonzero(~linked):
        if rows.alone.iloc[0]:
            links += [(int(docs[listed[k]]), int(d)) for d in docs[listed[index.similar(sets[listed[k]])]] if d != docs[listed[k]]]
        else:
            links.append((int(docs[listed[k]]), None))
    return pd.DataFrame(links, columns=["a", "b"]).astype({"a": "Int64", "b": "Int64"})


def _block_links(texts: DataFrame, profiles: DataFrame, edges: DataFrame) -> DataFrame:
    """All links that connect the documents of each block."""
    blocks = connected_components(edges).select(F.col("node").alias("doc"), F.col("component").alias("block"))
    sized = stored(profiles.select("doc", "n_shingles").join(blocks, "doc"), "similar-blocks")
    # The document that most others were chained to is compared with all first.
    centre = (edges.groupBy("b").count().join(sized, F.col("b") == F.col("doc"))
              .groupBy("block").agg(F.max_by("doc", F.struct("count", "doc")).alias("most_chained")))
    plan = (sized.groupBy("block").agg(F.count(F.lit(1)).alias("members"), F.min("doc").alias("smallest"),
                                       F.ceil(F.sum("n_shingles") / SHARD_SHINGLES).cast("int").alias("shards"))
            .join(centre, "block", "left")
            .select("block", "members", "shards", F.coalesce("most_chained", "smallest").alias("centre")))
    placed = attach_groups(sized.select("doc", "n_shingles", "block"), plan, "block", "members", sized.count())

    # Texts travel instead of shingles: hashes are larger and do not compress.
    slot = F.pmod(F.xxhash64("doc"), F.lit(ID_SLOTS))
    slots = sized.select(slot.alias("slot")).distinct()
    searched = texts.join(F.broadcast(slots), slot == F.col("slot"), "left_semi")
    members = stored(placed.join(searched, "doc").select("doc", "n_shingles", "block", "shards", "centre", "text")
                     .withColumn("shard", F.pmod(F.xxhash64("doc"), F.col("shards"))), "similar-members")
    every_shard = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards").cast("long") - 1)).alias("shard")
    fields = ["doc", "block", "shard", "text", "listed", "asks", "alone"]
    yes, no = F.lit(True), F.lit(False)
    listed = members.select("*", yes.alias("listed"), (F.col("doc") == F.col("centre")).alias("asks"),
                            (F.col("shards") == 1).alias("alone"))
    guests = (members.filter("doc = centre").select("doc", "block", "shards", "text", F.col("shard").alias("home"), every_shard)
              .filter("shard <> home").select("*", no.alias("listed"), yes.alias("asks"), no.alias("alone")))
    first = stored(listed.select(fields).union(guests.select(fields)).groupBy("block", "shard")
                   .applyInPandas(_search, "a long, b long"), "similar-links")

    # Blocks of several shards: what is outside the centre's group asks everywhere.
    rest = first.filter("b IS NULL").select(F.col("a").alias("doc"))
    asking = stored(members.join(rest, "doc", "left_semi"), "similar-rest")
    rounds = asking.groupBy("block").agg(F.ceil(F.sum("n_shingles") / SHARD_SHINGLES).cast("long").alias("parts"))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    fields = ["doc", "block", "shard", "part", "text", "listed", "asks", "alone"]
    lists = (members.filter("shards > 1").join(F.broadcast(rounds), "block")
             .select("*", every_part, yes.alias("listed"), no.alias("asks"), no.alias("alone")))
    asks = (asking.drop("shard").join(F.broadcast(rounds), "block")
            .withColumn("part", F.pmod(F.xxhash64(F.col("doc"), F.lit(1)), F.col("parts")))
            .select("*", every_shard, no.alias("listed"), yes.alias("asks"), no.alias("alone")))
    second = (lists.select(fields).union(asks.select(fields)).groupBy("block", "shard", "part")
              .applyInPandas(_search, "a long, b long"))
    return first.union(second).filter("b IS NOT NULL")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its group of near-duplicates.

    Words are runs of non-white-space, with A-Z as a-z; a document's set holds
    its distinct runs of five words, or its whole sequence if it has fewer. Two
    documents link when the intersection of their sets is at least 75 % of the
    union, and links carry on from document to document.

    Returns ``id_col`` (BIGINT), ``n_shingles`` (set size) and ``component_id``,
    the smallest id in the group. Null and empty texts have no shingles and link
    with nothing. Rows without an id get a null ``component_id``. Documents with
    equal sets are searched once. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    profiles, frequencies = _profiles(texts)
    sets = (profiles.filter("set_key IS NOT NULL AND doc IS NOT NULL").groupBy("set_key")
            .agg(F.min("doc").alias("first_doc"), F.count(F.lit(1)).alias("copies")))
    firsts = stored(sets, "similar-copies")
    distinct_sets = profiles.join(firsts.select(F.col("first_doc").alias("doc")), "doc", "left_semi")
    shared = _shared_shingles(_rare_shingles(texts, frequencies), firsts.select(F.col("first_doc").alias("doc")))
    edges = stored(_candidate_edges(shared, distinct_sets).distinct(), "similar-edges")
    found = connected_components(_block_links(texts, distinct_sets, edges))
    groups = firsts.join(found, F.col("first_doc") == F.col("node"), "left").select(
        "set_key", "copies", F.coalesce("component", "first_doc").alias("component_id"))
    rows = attach_groups(profiles.select("doc", "n_shingles", "set_key"), groups, "set_key", "copies", profiles.count())
    return rows.select(F.col("doc").alias(id_col), "n_shingles",
                       F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc")).alias("component_id"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of every group of near-duplicates, the one of smallest id."""
    dropped = similar_groups(docs, id_col, text_col).filter(F.col("component_id") < F.col(id_col)).select(id_col)
    return docs.join(dropped, id_col, "left_anti")
