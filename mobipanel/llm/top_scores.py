"""Exact search for the vectors with the highest inner product.

A score is a sum of parts, one for each group of components.  Three phases find the
highest scores of a query without moving more than a few candidates for it:

1. Every task lists its best candidates by each part and scores them in full.  The
   lists are just long enough that all tasks together have twice as many candidates
   as are wanted.  The lowest score that is still among the wanted ones is a safe
   cutoff: the answer has nothing below it.
2. The cutoff goes to all tasks.  A score can only reach it if one of its parts
   reaches an equal share of it, so a task collects just the candidates with such a part.
3. For those the missing parts are added.  What reaches the cutoff is ranked.

Queries are searched in blocks of bounded size, each against all vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobipanel.llm.storage import stored
from mobipanel.llm.vectors import matrix, spread, whole_numbers

TOP = 20
QUERY_EVERY = 20
SCALE = 64
PARTS = 2
# Queries that are searched together; every task has them in memory.
BLOCK_QUERIES = 1 << 14
# Scores that a task holds at a time.
_SCORES = 1 << 22
_LOWEST = np.iinfo(np.int64).min


class Queries:
    """A block of queries: the rows they stand in, their ids and vectors."""

    def __init__(self, found: pa.Table):
        found = found.sort_by("row").combine_chunks()
        self.row, self.vec_id = (found.column(c).to_numpy() for c in ("row", "vec_id"))
        vectors = found.column("whole").combine_chunks()
        self.vectors = matrix(vectors, max(1, vectors.value_lengths().to_numpy().max(initial=0)))

    def parts(self, whole: np.ndarray, queries: slice) -> list[np.ndarray]:
        """The scores of ``queries`` (down) with vectors (across), group by group."""
        own = self.vectors[queries]
        # Products of whole numbers are exact in floating point up to a limit, and far quicker.
        most = np.linalg.norm(own.astype(float), axis=1).max(initial=0) * np.linalg.norm(whole.astype(float), axis=1).max(initial=0)
        kind = np.float32 if most < 1 << 23 else np.float64 if most < 1 << 52 else np.int64
        return [own[:, k::PARTS].astype(kind) @ whole[:, k::PARTS].T.astype(kind) for k in range(PARTS)]

    def scored(self, batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray]]]:
        """The parts for some queries at a time, and which candidates are not the query itself."""
        whole, rows = matrix(batch.column("whole"), self.vectors.shape[1]), batch.column("row").to_numpy()
        size = max(1, _SCORES // max(1, len(rows)))
        for at in range(0, len(self.row) if len(rows) else 0, size):
            queries = slice(at, at + size)
            yield queries, self.row[queries, None] != rows, self.parts(whole, queries)


def _highest(values: np.ndarray, count: int) -> np.ndarray:
    """Where the ``count`` highest values of each line are."""
    count = min(count, values.shape[1])
    return np.argpartition(values, values.shape[1] - count, axis=1)[:, values.shape[1] - count :]


def _list(batches: Iterable[pa.RecordBatch], queries: Queries, length: int) -> Iterator[pa.RecordBatch]:
    """Phase 1: the candidates of a task with the highest parts, ``length`` for each
    query and part, with their full scores."""
    best = [np.full((len(queries.row), length), -np.inf) for _ in range(PARTS)]
    rows, scores = (np.full((PARTS, len(queries.row), length), _LOWEST) for _ in range(2))
    for batch in batches:
        row = batch.column("row").to_numpy()
        for at, others, parts in queries.scored(batch):
            full = sum(part.astype(np.int64) for part in parts)
            for k, part in enumerate(parts):
                part = np.where(others, part, -np.inf)
                new = _highest(part, length)
                old = (best[k][at], rows[k, at], scores[k, at])
                both = [np.hstack([o, n]) for o, n in zip(old, (np.take_along_axis(part, new, 1), row[new], np.take_along_axis(full, new, 1)), strict=True)]
                kept = _highest(both[0], length)
                best[k][at], rows[k, at], scores[k, at] = (np.take_along_axis(b, kept, 1) for b in both)
    part, query, place = np.nonzero(np.array(best) > -np.inf)
    yield pa.record_batch([queries.row[query], rows[part, query, place], scores[part, query, place]], ["query", "row", "score"])


def _collect(batches: Iterable[pa.RecordBatch], queries: Queries, cutoff: np.ndarray, top: int) -> Iterator[pa.RecordBatch]:
    """Phases 2 and 3: the candidates whose scores reach the cutoff, at most ``top``
    of a batch for each query."""
    for batch in batches:
        for at, others, parts in queries.scored(batch):
            share = cutoff[at, None] // PARTS
            query, column = np.nonzero(reduce(np.logical_or, (part >= share for part in parts)) & others)
            score = sum(part[query, column].astype(np.int64) for part in parts)
            enough = score >= cutoff[at][query]
            query, column, score = query[enough], column[enough], score[enough]
            # Rows come in the order that decides between equal scores.
            order = np.lexsort((column, -score, query))
            order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < top]
            found = batch.take(pa.array(column[order]))
            yield pa.record_batch(
                [queries.row[at][query[order]], queries.vec_id[at][query[order]], found.column("row"), found.column("vec_id"), score[order]],
                ["query", "query_id", "row", "vec_id", "score"])


def _search(vectors: DataFrame, queries: Queries, top: int) -> DataFrame:
    length = -(-2 * top // max(1, vectors.rdd.getNumPartitions()))
    highest = Window.partitionBy("query").orderBy(F.desc("score"), "row")
    listed = vectors.mapInArrow(lambda batches: _list(batches, queries, length), "query long, row long, score long").distinct()
    last = listed.withColumn("_rank", F.row_number().over(highest)).where(F.col("_rank") == top).select("query", "score").toArrow()
    # Queries with fewer candidates than wanted take all of them.
    cutoff = np.full(len(queries.row), _LOWEST)
    cutoff[np.searchsorted(queries.row, last.column("query").to_numpy())] = last.column("score").to_numpy()
    found = vectors.mapInArrow(lambda batches: _collect(batches, queries, cutoff, top), "query long, query_id long, row long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(highest)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def top_scores(rows: DataFrame, is_query: Column, top: int = TOP, scale: int = SCALE, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``top`` vectors with the highest inner product for each query.

    ``rows`` has ``vec_id`` and ``embedding``; those where ``is_query`` holds are the
    queries, and every row but a query's own is a candidate for it.  Components count
    as ``floor(scale * x)``; of vectors with different lengths the shorter one ends with
    zeros.  Vectors that are null, or have a component that is null or not finite, take
    no part.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores go by ``vec_id``, null last.  Repeated rows are candidates, and queries, of
    their own.  With fewer candidates than ``top``, all are returned.
    """
    order = [F.col("vec_id").asc_nulls_last(), F.col("whole")]
    whole = rows.select(F.col("vec_id").cast("long"), whole_numbers("embedding", scale).alias("whole"), F.coalesce(is_query, F.lit(False)).alias("_query"))
    vectors = spread(whole.where("whole is not null"), *order).sortWithinPartitions(*order)
    vectors = stored(vectors.withColumn("row", F.monotonically_increasing_id()), "whole vectors")
    wanted = vectors.where("_query")
    blocks = -(-wanted.count() // block_queries)
    found = []
    for block in range(max(1, blocks)):
        own = wanted.where(F.pmod(F.xxhash64("row"), F.lit(max(1, blocks))) == block)
        found.append(_search(vectors.drop("_query"), Queries(own.select("row", "vec_id", "whole").toArrow()), top))
    return reduce(DataFrame.union, found)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The highest scores of every twentieth embedding among all others."""
    return top_scores(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % QUERY_EVERY == 0)
