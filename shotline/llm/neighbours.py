"""Nearest neighbours by inner product, found in a forest of hash prefixes.

Every vector has one long hash string per tree: a bit says on which side of a
random plane it lies. A tree is the sorted array of its strings, so all
vectors that share a prefix lie side by side. A query first descends to the
longest prefix that it shares with enough entries of the trees. From there it
ascends in all trees together, one bit at a time, and scores what each shorter
prefix adds. It ends when vectors as near as the last one of its present best would
share a prefix of that length in one tree or another with the wanted
probability. Hard data thus means more candidates, never a lower yield, and a
probability of 1 makes the search exact.

Vectors are dealt over tasks, and each task grows its own forest. Queries come
to all of them in passes of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shotline.sources.workspace import ship_package

BITS = 32
QUERIES_PER_PASS = 1 << 15
SEGMENT_ROWS = 1 << 14
QUERY_BLOCK = 256

#: Entries of all trees, for each neighbour sought, that a query starts from.
FIRST_ENTRIES = 20
_STEP = 1 << 15


def _vectors(column: pa.Array, dimension: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a finite vector other than zero, of that dimension if given, and these vectors."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    dimension = dimension or int(lengths.max(initial=0))
    rows = np.flatnonzero((lengths == dimension) & (lengths > 0))
    found = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
    good = np.isfinite(found).all(axis=1) & found.any(axis=1)
    return rows[good], found[good]


class Forest:
    """The trees of some vectors; ``longest`` is the greatest length of any vector in the table.

    One more coordinate lifts all vectors to that length. A larger inner
    product then always means a smaller angle, which is what planes separate.
    """

    def __init__(self, vectors: np.ndarray, longest: float, trees: int, seed: int = 7):
        self.vectors = vectors
        self.small = vectors.astype(np.float32)
        self.longest = longest
        self.trees = trees
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, trees * BITS)).astype(np.float32)
        lift = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
        strings = self.strings(vectors, lift)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray, lift: np.ndarray) -> np.ndarray:
        """One row of hash strings per tree."""
        made = []
        for at in range(0, len(vectors), 1024):
            lifted = np.column_stack([vectors[at : at + 1024], lift[at : at + 1024]]).astype(np.float32)
            bits = np.packbits((lifted @ self.planes > 0).reshape(len(lifted), self.trees, BITS), axis=2)
            made.append(bits.view(">u4")[:, :, 0].astype(np.int64))
        return np.ascontiguousarray(np.concatenate(made).T)

    def _ranges(self, strings: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each tree holds the strings that share the first ``shared`` bits with each query."""
        low = strings >> (BITS - shared) << (BITS - shared)
        high = low + (1 << (BITS - shared))
        return tuple(np.stack([np.searchsorted(tree, x) for tree, x in zip(self.sorted, bound)]) for bound in (low, high))

    def _descend(self, strings: np.ndarray, enough: int) -> np.ndarray:
        """The greatest length of prefix that each query shares with ``enough`` entries of all trees, or 0."""
        shared, beyond = np.zeros(strings.shape[1], np.int64), np.full(strings.shape[1], BITS + 1)
        while (beyond - shared > 1).any():
            middle = (shared + beyond) // 2
            begin, end = self._ranges(strings, middle)
            held = (end - begin).sum(axis=0) >= enough
            shared, beyond = np.where(held, middle, shared), np.where(held, beyond, middle)
        return shared

    def _products(self, queries: np.ndarray, query: np.ndarray, row: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pairs whose inner product comes up to ``reach``, judged in single precision and then told in double."""
        small = queries.astype(np.float32)
        rough = [np.einsum("ij,ij->i", small[query[at : at + _STEP]], self.small[row[at : at + _STEP]]) for at in range(0, len(query), _STEP)]
        near = np.concatenate([np.zeros(0, np.float32), *rough]) >= reach[query]
        query, row = query[near], row[near]
        exact = [np.einsum("ij,ij->i", queries[query[at : at + _STEP]], self.vectors[row[at : at + _STEP]]) for at in range(0, len(query), _STEP)]
        return query, row, np.concatenate([np.zeros(0), *exact])

    def search(self, queries: np.ndarray, allowed: np.ndarray, least: np.ndarray, k: int, probability: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best candidates of each query, and all that tie with the last, as query, row and inner product.

        ``allowed`` says which pairs count; ``least`` is what a neighbour of
        each query must reach to be of use.
        """
        strings = self.strings(queries, np.zeros(len(queries)))
        unseen = allowed.copy()
        lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries)) * self.longest
        last = least.copy()
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        shared = self._descend(strings, FIRST_ENTRIES * k)
        active = np.arange(len(queries))
        before = (np.zeros_like(strings),) * 2
        while len(active):
            now = self._ranges(strings[:, active], shared[active])
            # a shorter prefix adds what lies at both ends of the longer one's range
            inner = [np.where(before[1] > before[0], x, now[0]) for x in before]
            begin, end = np.stack([now[0], inner[1]]), np.stack([inner[0], now[1]])
            count = (end - begin).ravel()
            entry = np.repeat(begin.ravel() - np.cumsum(count) + count, count) + np.arange(count.sum())
            entry += np.repeat(np.tile(np.repeat(np.arange(self.trees) * len(self.vectors), len(active)), 2), count)
            fresh = np.zeros((len(active), len(self.vectors)), bool)
            place = np.repeat(np.tile(np.arange(len(active)) * len(self.vectors), 2 * self.trees), count)
            fresh.ravel()[place + self.order.ravel()[entry]] = True
            fresh &= unseen[active]
            unseen[active] ^= fresh
            query, row = np.nonzero(fresh)
            found = self._products(queries, active[query], row, last - 1e-5 * lengths)
            query, row, score = (np.concatenate(x) for x in zip(best, found))
            order = np.lexsort((-score, query))
            query, row, score = query[order], row[order], score[order]
            bounds = np.searchsorted(query, np.arange(len(queries) + 1))
            full = np.flatnonzero(np.diff(bounds) >= k)
            last[full] = np.maximum(last[full], score[bounds[full] + k - 1])
            good = score >= last[query]
            best = query[good], row[good], score[good]
            same_side = 1 - np.arccos(np.clip(last[active] / lengths[active], -1, 1)) / np.pi
            met = 1 - (1 - same_side ** shared[active]) ** self.trees
            on = ((met < probability) | (last[active] == -np.inf)) & (shared[active] > 0)
            active, before = active[on], tuple(x[:, on] for x in now)
            shared[active] -= 1
        return best


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, probability: float = 0.9, trees: int = 64, key: str = "vec_id", vector: str = "embedding", queries_per_pass: int = QUERIES_PER_PASS) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, except those with the query's own key.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``, the inner
    product in double precision; equal scores go by ascending key.
    ``probability`` is that of finding a neighbour as far as the last one.

    Null, zero and non-finite vectors, those without a key and those whose
    dimension is not the table's most frequent one take no part. Equal queries
    are asked once; repeated vectors each take a rank. Other columns are not
    read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector")).where("key is not null")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(0).value_lengths()
            for size in sizes.drop_null().unique().to_pylist():
                found = _vectors(batch.column(0), size)[1] if size else []
                if len(found):
                    yield pa.record_batch({"size": [size], "n": [len(found)], "length": [np.sqrt(np.einsum("ij,ij->i", found, found).max())]})

    sizes = rows.select("vector").mapInArrow(measure, "size long, n long, length double").groupBy("size").agg(F.sum("n").alias("n"), F.max("length").alias("length"))
    common = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    dimension, count, longest = common or (0, 0, 0.0)
    tasks = max(spark.sparkContext.defaultParallelism, -(-count // (8 * SEGMENT_ROWS)))
    rows = rows.repartition(tasks)

    asked = queries.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector")).where("key is not null").distinct()
    passes = max(1, -(-asked.count() // queries_per_pass))
    ranked = None
    for nth in range(passes):
        block = asked.where(F.pmod(F.xxhash64("key", "vector"), F.lit(passes)) == nth).toArrow()
        good, wanted = _vectors(block["vector"], dimension)
        best = rows.mapInArrow(_searcher(block["key"].to_numpy()[good], wanted, longest, k, probability, trees), "query int, query_id long, key long, score double")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
        best = best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("key").alias(key), "score")
        ranked = best if ranked is None else ranked.unionByName(best)
    return ranked


def _searcher(names: np.ndarray, wanted: np.ndarray, longest: float, k: int, probability: float, trees: int):
    """A step that finds the best ``k`` neighbours of all queries among the vectors of one task."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys, held, size = [], [], 0
        for batch in batches:
            good, found = _vectors(batch.column(1), wanted.shape[1])
            keys.append(batch.column(0).to_numpy()[good])
            held.append(found)
            size += len(good)
            if size >= SEGMENT_ROWS:
                yield np.concatenate(keys), np.concatenate(held)
                keys, held, size = [], [], 0
        if size:
            yield np.concatenate(keys), np.concatenate(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not len(names):
            return
        best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in names]
        for keys, held in segments(batches):
            forest = Forest(held, longest, trees)
            for at in range(0, len(names), QUERY_BLOCK):
                some = slice(at, at + QUERY_BLOCK)
                least = np.array([x[-1] if len(x) == k else -np.inf for x, _ in best[some]])
                query, row, score = forest.search(wanted[some], names[some, None] != keys, least, k, probability)
                bounds = np.searchsorted(query, np.arange(len(least) + 1))
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()), at):
                    scores, found = np.append(best[i][0], score[a:b]), np.append(best[i][1], keys[row[a:b]])
                    first = np.lexsort((found, -scores))[:k]
                    best[i] = scores[first], found[first]
        count = [len(x) for x, _ in best]
        number = np.repeat(np.arange(len(best), dtype=np.int32), count)
        yield pa.record_batch({"query": number, "query_id": names[number], "key": np.concatenate([x for _, x in best]), "score": np.concatenate([x for x, _ in best])})

    return search
