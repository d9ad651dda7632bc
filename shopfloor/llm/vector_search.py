"""Exact search for the vectors with the highest inner products, by Fagin's threshold algorithm.

The vectors lie in blocks. Each block has a sorted list of its values for every dimension, and its vectors stand in
the order in which one meets them on going down all lists from both ends. After each stretch of the lists, the values
reached there bound the score of every vector not met yet. A query is done with a block once this bound is below
its k-th best score so far; until then, the vectors met are scored, for many queries at once.

How early the search stops depends on the data: a few strong dimensions let it stop soon, evenly spread ones make it
read whole blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 22  # of vectors in a block, about
QUERY_BYTES = 1 << 25  # of queries that are sent to all tasks at once, about
TOGETHER = 256
EXACT = 1 << 53  # floating-point sums below this are exact
INDEX = "width int, ids binary, vectors binary, met binary, highest binary, lowest binary"


def _matrices(batches: Iterator[pa.RecordBatch], scale: float, most_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, vectors) of rows (vec_id, embedding), in blocks of equally long vectors scaled to whole numbers."""
    held: dict[int, list] = {}
    for batch in batches:
        lists = batch.column(1)
        sizes, flat = lists.value_lengths().to_numpy(), np.floor(lists.flatten().to_numpy().astype(float) * scale)
        starts = np.cumsum(sizes) - sizes
        for width in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == width)
            parts = held.setdefault(width, [])
            parts.append((batch.column(0).to_numpy()[rows], flat[starts[rows][:, None] + np.arange(width)]))
            if sum(x.size for x, _ in parts) * 8 * max(width, 1) >= most_bytes:
                yield tuple(np.concatenate(x) for x in zip(*held.pop(width), strict=True))
    for parts in held.values():
        yield tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def build_index(vectors: DataFrame, scale: float) -> DataFrame:
    """One row for each block: its vectors in the order of the lists, and the lists' values at certain depths."""

    def run(batches):
        for ids, values in _matrices(batches, scale, BLOCK_BYTES):
            count, width = values.shape
            lists = np.sort(values, axis=0)
            ranks = np.argsort(np.argsort(values, axis=0, kind="stable"), axis=0)
            depth = np.minimum(ranks, count - 1 - ranks).min(axis=1, initial=count)
            order = np.argsort(depth, kind="stable")
            stops = np.append(np.unique(np.geomspace(1, count, 8).astype(int)), count)
            met = np.searchsorted(depth[order], stops)
            met[-1] = count
            reached = np.minimum(stops, count - 1)
            parts = [ids[order], values[order], met, lists[count - 1 - reached], lists[reached]]
            types = [np.int64, float, np.int64, float, float]
            yield pa.RecordBatch.from_arrays(
                [pa.array([width], pa.int32()), *(pa.array([np.ascontiguousarray(x, t).tobytes()], pa.binary())
                                                  for x, t in zip(parts, types, strict=True))],
                names=[x.split()[0] for x in INDEX.split(", ")])

    return vectors.mapInArrow(run, INDEX)


class BestScores:
    """The k best (score, vec_id) of many queries, equal scores by smaller vec_id."""

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.query, self.found, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.worst = np.full(ids.size, np.iinfo(np.int64).min)  # the k-th best score, once there are k

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Takes in a matrix of scores, a row for each of ``queries`` and a column for each of ``ids``."""
        least = self.worst[queries]
        if ids.size > self.k + 1:  # one of the best may be the query itself
            least = np.maximum(least, np.partition(scores, ids.size - self.k - 1, axis=1)[:, ids.size - self.k - 1])
        row, column = np.nonzero(scores >= least[:, None])
        other = ids[column] != self.ids[queries[row]]
        row, column = row[other], column[other]
        query = np.concatenate([self.query, queries[row]])
        found = np.concatenate([self.found, ids[column]])
        score = np.concatenate([self.score, scores[row, column].astype(np.int64)])
        order = np.lexsort([found, -score, query])
        query = query[order]
        place = np.arange(query.size) - np.searchsorted(query, query)
        order, query = order[place < self.k], query[place < self.k]
        self.query, self.found, self.score = query, found[order], score[order]
        full = np.flatnonzero(place[place < self.k] == self.k - 1)
        self.worst[query[full]] = self.score[full]


def search_block(best: BestScores, queries: np.ndarray, ids: np.ndarray, values: np.ndarray, met: np.ndarray,
                 highest: np.ndarray, lowest: np.ndarray) -> None:
    """Goes down the lists of one block for some queries, until no vector further down can be among their best."""
    largest = np.abs(queries).max(initial=0) * np.abs(values).max(initial=0) * max(values.shape[1], 1)
    exact = largest < EXACT
    if not exact:
        queries, values = queries.astype(np.int64), values.astype(np.int64)
    for first in range(0, len(queries), TOGETHER):
        going = np.arange(first, min(first + TOGETHER, len(queries)))
        start = 0
        for stop, high, low in zip(met, highest, lowest, strict=True):
            if stop > start:
                best.add(going, ids[start:stop], queries[going] @ values[start:stop].T)
                start = stop
            if exact:
                bound = np.maximum(queries[going], 0) @ high + np.minimum(queries[going], 0) @ low
                going = going[bound >= best.worst[going]]
            if not going.size:
                break


def highest_products(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: float = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` other vectors with the highest inner products.

    Both tables have vec_id and embedding; a query is never compared with the vector of its own vec_id. Every value
    is multiplied by ``scale`` and rounded down first, so that scores are whole numbers; they must fit a long. Equal
    scores are ranked by vec_id. Rows without vec_id or embedding, and embeddings with null or non-finite values, take
    no part. Of several rows with one vec_id, the smallest embedding counts. Only vectors of equal length are
    compared. Other columns play no part.
    """
    def usable(table: DataFrame) -> DataFrame:
        value = F.col("embedding").cast("array<double>")
        whole = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (table.select(F.col("vec_id").cast("long"), value.alias("embedding")).where("vec_id is not null").where(whole)
                .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))

    spark = vectors.sparkSession
    index = build_index(usable(vectors), scale).checkpoint()
    asked = usable(queries).checkpoint()
    count, width = asked.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    # Queries go to the tasks in parts of bounded size, whatever their number.
    parts = max(1, -(-count * 8 * (width or 1) // QUERY_BYTES))
    found = []
    for part in range(parts):
        chosen = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow()
        shared = spark.sparkContext.broadcast(
            {x.shape[1]: (ids, x) for ids, x in _matrices(chosen.to_batches(), scale, 1 << 62)})
        found.append(index.mapInArrow(_searcher(shared, k), "query_id bigint, vec_id bigint, score bigint").checkpoint())
        shared.unpersist()
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(shared, k: int):
    def run(batches):
        best = {width: BestScores(ids, k) for width, (ids, _) in shared.value.items()}
        for batch in batches:
            for width, *parts in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if width in best:
                    ids, values, met, highest, lowest = (
                        np.frombuffer(x, t) for x, t in zip(parts, (np.int64, float, np.int64, float, float), strict=True))
                    search_block(best[width], shared.value[width][1], ids, values.reshape(ids.size, width), met,
                                 highest.reshape(met.size, width), lowest.reshape(met.size, width))
        for x in best.values():
            yield pa.RecordBatch.from_arrays([pa.array(x.ids[x.query]), pa.array(x.found), pa.array(x.score)],
                                             names=["query_id", "vec_id", "score"])

    return run
