"""Exact top-k search by inner product, pruned a block at a time.

Vectors are cut into shards of consecutive ids, and a shard into blocks that
keep the largest and smallest value of every component.  For a query these
bound the score of any vector in a block.  Blocks are scored in the order of
their bounds until the next bound lies below the k-th best score so far.
Queries are handled in tiles; every tile meets every shard once, and the
best of each shard are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.ranking import distributed_row_number
from shelfscope.storage import materialize

SHARD_ROWS = 8192
BLOCK_ROWS = 256
TILE_QUERIES = 512
NO_SCORE = np.iinfo(np.int64).min + 1  # of a place not filled yet
_EXACT = 2.0**53  # integers up to here are exact in floating point


def integer_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """(id, vector): components as floor(scale * x); vectors that are null or hold null or non-finite values are left out, as are those without an id."""
    x = F.col("vector")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    vectors = table.select(table[id_col].cast("long").alias("id"), table[vector_col].cast("array<double>").alias("vector"))
    return vectors.where(F.col("id").isNotNull() & x.isNotNull() & F.forall(x, finite)).select("id", F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products a @ b.T."""
    if np.abs(a).max(initial=0) * float(np.abs(b).max(initial=0)) * a.shape[1] < _EXACT:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best columns of each row, ties to smaller ids."""
    order = np.lexsort((ids, -scores))[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """(scores, ids) of the k best vectors for each query, itself left out; unfilled places score NO_SCORE."""
    starts = range(0, len(ids), BLOCK_ROWS)
    high = np.array([vectors[s : s + BLOCK_ROWS].max(axis=0) for s in starts])
    low = np.array([vectors[s : s + BLOCK_ROWS].min(axis=0) for s in starts])
    bounds = _dot(np.maximum(queries, 0), high) + _dot(np.minimum(queries, 0), low)
    order = np.argsort(-bounds, axis=1, kind="stable")
    best, found = np.full((len(queries), k), NO_SCORE), np.full((len(queries), k), -1)
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        block = order[active, turn]
        going = bounds[active, block] >= best[active, -1]
        active, block = active[going], block[going]
        for b in np.unique(block):
            mine = active[block == b]
            rows = slice(starts[b], starts[b] + BLOCK_ROWS)
            scores = _dot(queries[mine], vectors[rows])
            others = np.broadcast_to(ids[rows], scores.shape)
            own = others == query_ids[mine, None]
            scores, others = np.where(own, NO_SCORE, scores), np.where(own, -1, others)
            best[mine], found[mine] = _best(np.hstack((best[mine], scores)), np.hstack((found[mine], others)), k)
    return best, found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query row of ``vectors`` (id, vector of integers): query_id, rank, id and score of its k best others.

    Fewer than k others give fewer rows.  Only vectors of equal length meet.
    Ids are unique.  Scores must fit in 64 bits.
    """

    def gathered(rows: DataFrame, size: int, name: str) -> DataFrame:
        """Rows in groups of ``size`` by ascending id: length, number of the group, rows."""
        placed = distributed_row_number(rows, ["length"], [F.asc("id")], "position")
        groups = placed.groupBy("length", F.floor((F.col("position") - 1) / size).alias(name))
        return groups.agg(F.array_sort(F.collect_list(F.struct("id", "vector"))).alias(f"{name}_rows"))

    source = materialize(vectors.withColumn("length", F.size("vector")))
    shards = materialize(gathered(source, SHARD_ROWS, "shard"))
    last = shards.agg(F.max("shard")).first()[0] or 0
    tiles = gathered(source.where(is_query), TILE_QUERIES, "tile").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last))))
    # A merge join, since a broadcast would gather a copy of every tile for every shard on the driver.
    meetings = tiles.hint("merge").join(shards, ["length", "shard"]).select("tile_rows", "shard_rows")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (query_ids, queries), (ids, rows) = (_arrays(batch.column(c)[i].values) for c in (0, 1))
                scores, found = search_shard(query_ids, queries, ids, rows, k)
                at, place = (scores > NO_SCORE).nonzero()
                columns = [query_ids[at], found[at, place], scores[at, place]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])

    best = meetings.mapInArrow(searched, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _arrays(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a group as numpy arrays."""
    ids = rows.field("id").to_numpy()
    return ids, rows.field("vector").flatten().to_numpy().reshape(len(ids), -1)
