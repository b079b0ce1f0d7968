"""Exact nearest vectors by inner product with the threshold algorithm."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries sent to all tasks at once; more of them are answered in further passes.
QUERY_BLOCK = 16_384
#: Vectors whose lists are sorted together.
LIST_ROWS = 4_096
FIRST_DEPTH = 4


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and its components as floor(scale * x); vectors with missing or endless parts go."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("whole")
    )


class Best:
    """The k best rows so far of every query: higher scores first, then smaller ids."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, which: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes the scores of rows with ascending ids for some of the queries."""
        k = self.scores.shape[1]
        if scores.shape[1] > k:
            # Ids ascend, so a row's place breaks ties; scores are whole numbers.
            keys = scores * scores.shape[1] - np.arange(scores.shape[1])
            top = np.argpartition(-keys, k - 1, axis=1)[:, :k]
            scores, ids = np.take_along_axis(scores, top, axis=1), ids[top]
        else:
            ids = np.broadcast_to(ids, scores.shape)
        scores = np.concatenate([self.scores[which], scores], axis=1)
        ids = np.concatenate([self.ids[which], ids], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :k]
        self.scores[which] = np.take_along_axis(scores, order, axis=1)
        self.ids[which] = np.take_along_axis(ids, order, axis=1)


def search(best: Best, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> int:
    """Offers every row that can matter to the queries; returns how deep the lists were read.

    Each dimension has a list of the rows sorted by that component, read from the top where a
    query's component is positive and from the bottom where it is negative. A row met in any list
    is scored in full. A row not met yet is at most as good as the bound, the product of the query
    with the components just reached; a query whose k-th best is above the bound is done.
    """
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order].astype(np.float64)
    lists = np.argsort(rows, axis=0, kind="stable")
    met, depth, width = np.zeros(len(ids), dtype=bool), 0, FIRST_DEPTH
    open_queries = np.arange(len(queries))
    up, down = np.maximum(queries, 0).astype(np.float64), np.minimum(queries, 0).astype(np.float64)
    while depth < len(ids) and len(open_queries):
        at = np.minimum(depth, len(ids) - 1)
        high, low = (np.take_along_axis(rows, lists[[x]], axis=0)[0] for x in (-1 - at, at))
        bound = up[open_queries] @ high + down[open_queries] @ low
        open_queries = open_queries[best.scores[open_queries, -1] <= bound]
        upto = min(len(ids), depth + width)
        new = np.zeros(len(ids), dtype=bool)
        new[lists[depth:upto]] = True
        new[lists[len(ids) - upto : len(ids) - depth]] = True
        new = np.flatnonzero(new & ~met)
        met[new] = True
        if len(new) and len(open_queries):
            scores = queries[open_queries].astype(np.float64) @ rows[new].T
            scores[query_ids[open_queries, None] == ids[new]] = -np.inf
            best.offer(open_queries, scores, ids[new])
        depth, width = upto, width * 4
    return depth


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query, other than the query itself.

    Both tables have vec_id and ``whole``, an array of whole numbers. Vectors of different lengths
    are not compared. Returns query_id, rank (from 1), vec_id and score; equal scores are ranked
    by the smaller vec_id, and a query with fewer candidates has fewer rows. Rows that repeat a
    vec_id are candidates each for itself.
    """
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().to_pydict()
        by_length: dict[int, list[tuple[int, list[int]]]] = {}
        for vec_id, whole in zip(own["vec_id"], own["whole"], strict=True):
            by_length.setdefault(len(whole), []).append((vec_id, whole))
        asked = {n: (np.array([i for i, _ in x]), np.array([w for _, w in x], np.int64).reshape(len(x), n)) for n, x in by_length.items()}
        shared = vectors.sparkSession.sparkContext.broadcast(asked)

        def answer(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best = {n: Best(len(ids), k) for n, (ids, _) in shared.value.items()}
            for batch in batches:
                for at in range(0, len(batch), LIST_ROWS):
                    part = batch.slice(at, LIST_ROWS)
                    lengths = part["whole"].value_lengths().to_numpy(zero_copy_only=False)
                    for n in set(lengths.tolist()) & set(best):
                        same = part.filter(pa.array(lengths == n))
                        rows = same["whole"].flatten().to_numpy().reshape(len(same), n)
                        search(best[n], *shared.value[n], same["vec_id"].to_numpy(), rows)
            for n, top in best.items():
                some = np.isfinite(top.scores)
                ids = np.repeat(shared.value[n][0], k).reshape(some.shape)[some]
                columns = [pa.array(x, pa.int64()) for x in (ids, top.ids[some], top.scores[some].astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

        part = vectors.select("vec_id", "whole").mapInArrow(answer, "query_id long, vec_id long, score long")
        found = part if found is None else found.unionByName(part)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
