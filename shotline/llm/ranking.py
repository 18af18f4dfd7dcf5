"""Ranked lexical search: the documents that answer each query best, by BM25 in whole numbers.

The documents are indexed once, in segments that stay where their documents
lie. A query reads its terms' lists in each segment in order of falling
impact, all lists side by side and never out of order. What it has read gives
every document a lower bound of its score, and the next entries of the lists
that have not shown the document yet give an upper one. Documents whose upper
bound is below the worst of the best ones drop out, and reading goes on until
both bounds of all that are left agree. A task carries its best scores from
one segment to the next, so later segments end sooner.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shotline.llm.storage import stored
from shotline.llm.textarrays import alphanumeric, pieces, words
from shotline.sources.workspace import ship_package

SEGMENT_BYTES = 1 << 22
QUERIES_PER_PASS = 10_000

#: How much of a document's length counts against it, in percent, and how soon repeats of a term stop to count, in tenths.
LENGTH_PERCENT = 75
SATURATION = 8

#: Entries that a query reads of each list before it first compares bounds; every later step reads four times as many.
FIRST_READ = 128


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers in as few bytes each as the largest one needs."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0))).tobytes()


def _unpacked(data: pa.Scalar, count: int) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), f"u{max(data.as_buffer().size // max(count, 1), 1)}").astype(np.int64)


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the postings of all documents in segments of about ``SEGMENT_BYTES`` of text.

    A segment has its documents' keys in ascending order and their word
    counts, its terms' hashes in ascending order, how many documents have each
    (``frequency``) and, term after term, which these are (``members``) and
    how often they have it (``repeats``).
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in pieces(batch.column(1), SEGMENT_BYTES):
                keys, texts = (column.slice(first, last - first) for column in batch.columns)
                ascending = pc.sort_indices(keys)
                place = np.empty(len(keys), np.int64)
                place[ascending.to_numpy()] = np.arange(len(keys))
                found = words(texts, alphanumeric())
                order = np.lexsort((row := place[found.row_of()], found.hashes))
                term, row = found.hashes[order], row[order]
                fresh = np.ones(len(term), bool)
                fresh[1:] = (term[1:] != term[:-1]) | (row[1:] != row[:-1])
                at = np.flatnonzero(fresh)
                terms, lists = np.unique(term[at], return_index=True)
                lengths = np.diff(found.rows)[ascending.to_numpy()]
                columns = {
                    "n_texts": [np.count_nonzero(lengths)],
                    "n_words": [len(term)],
                    "n_postings": [len(at)],
                    "keys": pa.ListArray.from_arrays([0, len(keys)], keys.take(ascending)),
                    "lengths": [_packed(lengths)],
                    "terms": [terms.tobytes()],
                    "frequency": [_packed(np.diff(np.append(lists, len(at))))],
                    "members": [_packed(row[at])],
                    "repeats": [_packed(np.diff(np.append(at, len(term))))],
                }
                yield pa.record_batch(columns)

    schema = f"n_texts long, n_words long, n_postings long, keys array<{kind}>, lengths binary, terms binary, frequency binary, members binary, repeats binary"
    return stored(docs.select(key, text).mapInArrow(index, schema), "ranked-index")


def _document_frequency(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted ``terms`` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                held = np.frombuffer(batch.column(0)[row].as_buffer(), np.uint64)
                _, mine, theirs = np.intersect1d(terms, held, assume_unique=True, return_indices=True)
                total[mine] += _unpacked(batch.column(1)[row], len(held))[theirs]
        yield pa.record_batch({"term": pa.array(np.flatnonzero(total)), "n": pa.array(total[total > 0])})

    total = np.zeros(len(terms), np.int64)
    for term, n in index.select("terms", "frequency").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    return total


def read_by_impact(lists: list[tuple[np.ndarray, np.ndarray, int]], documents: int, k: int, bar: int, first_read: int = FIRST_READ) -> tuple[np.ndarray, np.ndarray, int]:
    """Documents that can be among the ``k`` best and reach ``bar``, with their final scores.

    A list has documents, their impacts in falling order, and the weight of
    its term. Also returns how many entries were read.
    """
    score = np.zeros(documents, np.int64)
    unseen = np.ones((len(lists), documents), bool)
    left = np.arange(documents)
    at, step, read = 0, first_read, 0
    while True:
        following = np.zeros(len(lists), np.int64)
        for i, (members, impacts, weight) in enumerate(lists):
            some = members[at : at + step]
            score[some] += impacts[at : at + step] * weight
            unseen[i, some] = False
            read += len(some)
            if at + step < len(members):
                following[i] = impacts[at + step] * weight
        at, step = at + step, 4 * step
        lower = score[left]
        upper = lower + sum((following[i] * unseen[i, left] for i in np.flatnonzero(following)), np.int64(0))
        if len(left) >= k:
            bar = max(bar, int(np.partition(lower, len(left) - k)[len(left) - k]))
        good = upper >= bar
        left, settled = left[good], (upper == lower)[good].all()
        if settled:
            return left, score[left], read


def _search(index: DataFrame, queries: list[Counter], names: pa.Array, k: int, schema: str) -> DataFrame:
    """The ``k`` best documents of each query, which is a count of word hashes."""
    terms = np.unique(np.array([term for count in queries for term in count], np.uint64))
    texts, n_words = index.agg(F.coalesce(F.sum("n_texts"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    frequency = _document_frequency(index, terms)
    weight = np.floor(1000 * np.log((2 * texts + 2) / (2 * frequency + 1))).astype(np.int64)
    wanted = []
    for count in queries:
        which = np.searchsorted(terms, np.array(list(count), np.uint64))
        wanted.append([(t, int(weight[t]) * n) for t, n in zip(which.tolist(), count.values()) if frequency[t] and weight[t]])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in wanted]
        keys = None
        for batch in batches:
            for row in range(batch.num_rows):
                keys, count, lengths, held, frequency, members, repeats = (column[row] for column in batch.columns)
                keys, count, held = keys.values, count.as_py(), np.frombuffer(held.as_buffer(), np.uint64)
                _, mine, theirs = np.intersect1d(terms, held, assume_unique=True, return_indices=True)
                lists = np.cumsum(frequency := _unpacked(frequency, len(held))) - frequency
                size = frequency[theirs]
                bounds = np.concatenate([[0], np.cumsum(size)])
                entry = np.repeat(lists[theirs] - bounds[:-1], size) + np.arange(bounds[-1])
                member, tf = _unpacked(members, count)[entry], _unpacked(repeats, count)[entry]
                length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * _unpacked(lengths, len(keys)) * texts // max(n_words, 1)
                impact = 1_000_000_000 * tf // (1000 * tf + SATURATION * length[member])
                order = np.lexsort((-impact, np.repeat(np.arange(len(size)), size)))
                member, impact = member[order], impact[order]
                span = dict(zip(mine.tolist(), zip(bounds[:-1].tolist(), bounds[1:].tolist())))
                for query, parts in enumerate(wanted):
                    read = [(member[slice(*span[t])], impact[slice(*span[t])], w) for t, w in parts if t in span]
                    if not read:
                        continue
                    top = best[query]
                    found, scores, _ = read_by_impact(read, len(keys), k, -top[-1][0] if len(top) == k else 1)
                    if len(found) > k:
                        # keys ascend, so a stable order settles ties
                        first = np.argsort(-scores, kind="stable")[:k]
                        found, scores = found[first], scores[first]
                    top += [(-score, name is None, name) for score, name in zip(scores.tolist(), keys.take(pa.array(found)).to_pylist())]
                    top.sort()
                    del top[k:]
        rows = [(query, name, -score) for query, top in enumerate(best) for score, _, name in top]
        if rows:
            number, name, score = zip(*rows)
            yield pa.record_batch({"query": pa.array(number, pa.int32()), "item": names.take(pa.array(number)), "key": pa.array(name, keys.type), "score": pa.array(score)})

    columns = ["keys", "n_postings", "lengths", "terms", "frequency", "members", "repeats"]
    return index.select(columns).mapInArrow(search, schema)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", item: str = "item_id", text: str = "text", queries_per_pass: int = QUERIES_PER_PASS) -> DataFrame:
    """The ``k`` documents with the highest score for the text of each item.

    Returns ``item``, ``rank`` (from 1), ``key`` and ``score``; equal scores
    go by ascending key, with missing keys last, and only scores above 0
    count. An item or document without words, null ones among them, has no
    rows. Equal rows of ``items`` are asked once; items that share a name but
    not a text are ranked apart. Repeated documents each take a rank. Other
    columns are not read. Many items are asked in passes over the same index.
    """
    index = build_index(docs, key, text)
    asked = items.select(F.col(item).alias("item"), F.col(text).alias("text")).where("text is not null").distinct()
    passes = max(1, -(-asked.count() // queries_per_pass))
    kinds = {name: frame.schema[name].dataType.simpleString() for frame, name in ((items, item), (docs, key))}
    ranked = None
    for nth in range(passes):
        some = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == nth).toArrow()
        found = words(some["text"].combine_chunks(), alphanumeric())
        queries = [Counter(found.hashes[a:b].tolist()) for a, b in zip(found.rows[:-1].tolist(), found.rows[1:].tolist())]
        best = _search(index, queries, some["item"].combine_chunks(), k, f"query int, item {kinds[item]}, key {kinds[key]}, score long")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key")))
        best = best.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")
        ranked = best if ranked is None else ranked.unionByName(best)
    return ranked
