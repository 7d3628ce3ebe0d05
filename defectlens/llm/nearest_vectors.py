"""Approximate nearest neighbours through stable projections and a kd-tree.

Vectors are projected onto a few random Gaussian directions. The squared
projected distance of two vectors, over their true squared distance, follows a
chi-square distribution with as many degrees of freedom. A kd-tree over the
projections hands out candidates from near to far; each is verified on the
original vectors, until the test says that a closer one would almost surely
have come up already.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Projected dimensions (even), and the certainty at which a search stops.
DIRECTIONS, CERTAINTY = 8, 0.97

#: Rows and queries that meet in one task, at most on average.
SHARD_ROWS, BLOCK_QUERIES = 8192, 2048

LEAF_ROWS = 64


def chi_square_cdf(x: np.ndarray, freedom: int = DIRECTIONS) -> np.ndarray:
    """Distribution function of chi-square for an even number of degrees of freedom."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(freedom // 2))


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree: split at the median of the widest direction."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF_ROWS:
            leaves.append(rows)
            continue
        wide = int(np.ptp(points[rows], axis=0).argmax())
        half = len(rows) // 2
        order = rows[np.argpartition(points[rows, wide], half)]
        todo += [order[:half], order[half:]]
    return leaves


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``k`` nearest rows found for each query, nearest first.

    Missing places hold an infinite distance. A row is no neighbour of the query
    with its own id; of equal distances the smaller id comes first.
    """
    directions = np.random.default_rng(7).standard_normal((vectors.shape[1], DIRECTIONS))
    points, asked = vectors @ directions, queries @ directions
    leaves = _leaves(points)
    slack = 1e-9 * np.abs(points).max(initial=0)  # equal vectors may be projected a rounding error apart
    low = np.array([points[rows].min(axis=0) for rows in leaves]) - slack
    high = np.array([points[rows].max(axis=0) for rows in leaves]) + slack
    # Distance from each query to each leaf's box: no row in it can be nearer.
    gap = np.zeros((len(queries), len(leaves)))
    for d in range(DIRECTIONS):
        gap += np.maximum(0, np.maximum(low[:, d] - asked[:, d, None], asked[:, d, None] - high[:, d])) ** 2
    order = np.argsort(gap, axis=1)
    width = max(map(len, leaves))
    padded = np.array([np.pad(rows, (0, width - len(rows)), constant_values=-1) for rows in leaves])
    best = np.full((len(queries), k), np.inf)
    names = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        leaf = order[active, step]
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = gap[active, leaf] / best[active, -1] ** 2
        # 0 / 0: the box may hold a row as near as the last one found, with a smaller id.
        going = chi_square_cdf(np.nan_to_num(ratio, nan=0, posinf=1e9)) < CERTAINTY
        active, leaf = active[going], leaf[going]
        if not len(active):
            break
        for part in range(0, len(active), 256):
            who, rows = active[part:part + 256], padded[leaf[part:part + 256]]
            apart = vectors[rows] - queries[who][:, None, :]
            distance = np.sqrt(np.einsum("qrd,qrd->qr", apart, apart))
            distance[(rows < 0) | (ids[rows] == query_ids[who][:, None])] = np.inf
            d = np.concatenate([best[who], distance], axis=1)
            n = np.concatenate([names[who], ids[rows]], axis=1)
            first = np.lexsort((n, d), axis=1)[:, :k]
            best[who], names[who] = np.take_along_axis(d, first, 1), np.take_along_axis(n, first, 1)
    return names, best


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for every query, by Euclidean distance.

    Every row is indexed. Rows are dealt to shards and queries to blocks of
    bounded size, and each pair of them is one task's search; the best of all
    shards remain. Distances are exact, in double precision.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the
    distance), ties going to the smaller id. Vectors that are null, zero or hold
    null or non-finite components, and rows without an id, take no part. Only
    vectors of equal length are compared. Other columns are ignored.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return v.filter(F.col("id").isNotNull() & fine & F.exists("vector", lambda x: x != 0))

    base, asked = usable(rows), usable(queries)
    shards = -(-max(base.count(), 1) // SHARD_ROWS)
    blocks = -(-max(asked.count(), 1) // BLOCK_QUERIES)
    shard, block = (F.pmod(F.xxhash64("id", F.lit(n)), F.lit(m)) for n, m in ((1, shards), (2, blocks)))
    listed = base.select("*", F.lit(False).alias("asks"), shard.alias("shard"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    asking = asked.select("*", F.lit(True).alias("asks"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                          block.alias("block"))

    def found(pdf: pd.DataFrame) -> pd.DataFrame:
        asks = pdf.asks.to_numpy(bool)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors, ids = np.stack(pdf.vector.to_numpy()), pdf.id.to_numpy()
        names, distances = search(ids[~asks], vectors[~asks], ids[asks], vectors[asks], k)
        out = pd.DataFrame({"query_id": np.repeat(ids[asks], k), "vec_id": names.ravel(), "score": distances.ravel()})
        return out[np.isfinite(out.score)]

    near = (listed.unionByName(asking).withColumn("size", F.size("vector")).groupBy("size", "shard", "block")
            .applyInPandas(found, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
