"""Passages of a benchmark in the corpus, by a distributed positional inverted index.

The index is built once per benchmark: each block of documents lists, for
every term of the benchmark, the positions at which the block has it. A
passage is found by intersecting those lists, each shifted by the term's place
in the passage, from the passage's rarest term on; most passages end at an
empty list at once. Blocks are searched where they lie, so neither postings
nor documents are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shotline.llm.storage import stored
from shotline.llm.textarrays import alphanumeric, pieces, words
from shotline.sources.workspace import ship_package

BLOCK_BYTES = 1 << 21
ITEMS_PER_PASS = 20_000
_INDEX = "rows array<long>, keys array<long>, bounds array<int>, terms array<long>, lists array<int>, positions array<int>"


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def build_index(docs: DataFrame, terms: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the postings of ``terms`` (sorted word hashes) in blocks of documents.

    A block has its documents' row numbers, keys and word bounds, and for each
    term that occurs the positions of its words, counted through the block.
    """
    ship_package(docs.sparkSession)
    door = np.zeros(1 << 16, bool)
    door[terms & np.uint64(0xFFFF)] = True

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, last in pieces(batch.column(1), BLOCK_BYTES):
                found = words(batch.column(1).slice(first, last - first), alphanumeric())
                at = np.flatnonzero(door[found.hashes & np.uint64(0xFFFF)])
                near = np.minimum(np.searchsorted(terms, found.hashes[at]), max(len(terms) - 1, 0))
                known = terms[near] == found.hashes[at] if len(terms) else np.zeros(0, bool)
                at, term = at[known], near[known]
                order = np.argsort(term, kind="stable")
                present, begin = np.unique(term[order], return_index=True)
                columns = [
                    pa.array(np.arange(row, row + last - first)),
                    batch.column(0).slice(first, last - first),
                    pa.array(found.rows, pa.int32()),
                    _signed(terms[present]),
                    pa.array(np.append(begin, len(at)), pa.int32()),
                    pa.array(at[order], pa.int32()),
                ]
                row += last - first
                yield pa.record_batch([pa.ListArray.from_arrays([0, len(x)], x) for x in columns], names=["rows", "keys", "bounds", "terms", "lists", "positions"])

    return stored(docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(index, _INDEX), "postings")


def passages(items: list[tuple[str, str | None]], size: int) -> list[tuple[str, np.ndarray]]:
    """Every run of ``size`` successive words of each item; a shorter item is one passage, one without words none."""
    found = words(pa.array([text for _, text in items], pa.string()), alphanumeric())
    made = []
    for (name, _), a, b in zip(items, found.rows[:-1].tolist(), found.rows[1:].tolist()):
        made += [(name, found.hashes[i : min(i + size, b)]) for i in range(a, max(b - size, a) + 1)] if b > a else []
    return made


def _starts(postings: dict[int, np.ndarray], passage: np.ndarray, order: np.ndarray, slop: int) -> np.ndarray:
    """Positions at which a passage begins: shifted lists, intersected in ``order``."""
    starts = None
    for place in order:
        held = postings.get(int(passage[place]))
        if held is None:
            return np.zeros(0, np.int64)
        shifted = held - place
        if starts is None:
            starts = shifted
            continue
        near = np.searchsorted(shifted, starts - slop)
        starts = starts[(near < len(shifted)) & (shifted[np.minimum(near, len(shifted) - 1)] <= starts + slop)]
        if not len(starts):
            return starts
    return starts


def find_passages(index: DataFrame, wanted: list[tuple[str, np.ndarray]], slop: int = 0) -> DataFrame:
    """All documents of the index, each with the items found in it and the word ranges that they cover.

    With ``slop`` 0 a passage must occur word for word. With a larger one it
    is a proximity match: every word lies within ``slop`` places of where the
    passage's rarest word says it should be.
    """
    frequency = index.select(F.explode(F.arrays_zip("terms", F.expr("transform(slice(lists, 2, size(terms)), (x, i) -> x - lists[i])").alias("n"))).alias("t"))
    frequency = {x["term"]: x["n"] for x in frequency.groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.n").alias("n")).collect()}
    # equal passages are looked up once for all their items
    names: dict[bytes, set[str]] = {}
    for name, passage in wanted:
        names.setdefault(passage.view(np.int64).tobytes(), set()).add(name)
    lookups = []
    for packed, owners in names.items():
        passage = np.frombuffer(packed, np.int64)
        counts = np.array([frequency.get(int(x), 0) for x in passage])
        if counts.min() > 0:
            lookups.append((passage, np.argsort(counts, kind="stable"), sorted(owners)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                rows, keys, bounds, terms, lists, positions = (batch.column(i)[at].values for i in range(6))
                bounds, lists, positions = (x.to_numpy().astype(np.int64) for x in (bounds, lists, positions))
                postings = {t: positions[a:b] for t, a, b in zip(terms.to_pylist(), lists[:-1].tolist(), lists[1:].tolist())}
                items: dict[int, set[str]] = {}
                hits: dict[int, list[tuple[int, int]]] = {}
                for passage, order, owners in lookups:
                    starts = _starts(postings, passage, order, slop)
                    if not len(starts):
                        continue
                    doc = np.searchsorted(bounds, starts, side="right") - 1
                    inside = (starts >= 0) & (starts + len(passage) <= bounds[np.minimum(doc + 1, len(bounds) - 1)])
                    for d, start in zip(doc[inside].tolist(), (starts - bounds[doc])[inside].tolist()):
                        items.setdefault(d, set()).update(owners)
                        hits.setdefault(d, []).append((start, start + len(passage)))
                out = {
                    "row": rows,
                    "doc_id": keys,
                    "n_words": pa.array(np.diff(bounds)),
                    "items": pa.array([sorted(items.get(d, ())) for d in range(len(rows))], pa.list_(pa.string())),
                    "hits": pa.array([[{"start": a, "end": b} for a, b in _merged(hits.get(d, []))] for d in range(len(rows))], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                }
                yield pa.record_batch(out)

    return index.mapInArrow(search, "row long, doc_id long, n_words long, items array<string>, hits array<struct<start:long,end:long>>")


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    made: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if made and start <= made[-1][1]:
            made[-1] = (made[-1][0], max(made[-1][1], end))
        else:
            made.append((start, end))
    return made


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, size: int = 10, slop: int = 0, key: str = "doc_id", text: str = "text", item: str = "item_id", items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """How much of every document is a passage of ``size`` words from the benchmark, and from which items.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any passage found), ``items`` (names of the items found, sorted)
    and ``hits`` (word ranges). Null and empty texts have no words and no hits;
    repeated items count once. A large benchmark is searched in passes of
    about ``items_per_pass`` items, and the passes add up.
    """
    tests = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    passes = max(1, -(-tests.count() // items_per_pass))
    found = None
    for nth in range(passes):
        some = tests.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == nth)
        wanted = passages([(x["item"], x["text"]) for x in some.collect()], size)
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(x for _, x in wanted)]))
        part = find_passages(build_index(docs, terms, key, text), wanted, slop)
        found = part if found is None else found.unionByName(part)
    if passes > 1:
        merged = found.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.flatten(F.collect_list("items")).alias("items"), F.flatten(F.collect_list("hits")).alias("hits"))
        found = merged.withColumn("items", F.array_sort(F.array_distinct("items"))).withColumn("hits", F.array_sort("hits"))
    beyond = lambda done, x: F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], done["end"]))
    add = lambda done, x: F.struct((done["n"] + beyond(done, x)).alias("n"), F.greatest(done["end"], x["end"]).alias("end"))
    covered = F.aggregate("hits", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")), add, lambda done: done["n"])
    return found.select("doc_id", "n_words", covered.alias("n_hit"), "items", "hits")
