"""Documents with nearly the same word sequences, by signature trees.

A document is the set of its shingles. Its signature is a bitmap of the set;
the bits that two signatures share bound the shingles that the documents can
share. Nodes above the documents hold the OR of the signatures below them and
the range of their set sizes, so one comparison of two nodes can rule out all
pairs of documents between them.

One tree over a corpus would not rule out anything: a few unrelated documents
fill any bitmap. So nodes are made of documents that belong together, and
only nodes that share a rare shingle meet at all:

1. Equal sets become one document.
2. With shingles ordered from rare to common, two similar documents share one
   among their first few. The rarer shingles before the first that they share
   are missing in the other one, so its place bounds the sizes of sets that a
   document can link with: its reach.
3. Of the documents with such a shingle in common, the one that has it earliest
   has the fewest changes of its own. The others are compared with it, and
   those that link form a node.
4. Nodes that still share a shingle within their reach are traversed in pairs:
   pruned by size range and signature, then opened, and their documents pruned
   and compared in the same way.

The first step links a large group of copies through a few of its members,
so no step lists all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shotline.llm.links import components
from shotline.llm.storage import stored
from shotline.llm.textarrays import mix, not_blank, pieces, shingles, words
from shotline.sources.workspace import ship_package

BUCKETS = 1 << 20
SLICE = 1 << 10
SIGNATURE_WORDS = 16
CLASS = ["n", "sum", "mixed"]


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, last in pieces(column):
        yield first, last, *shingles(words(column.slice(first, last - first), not_blank()), size)


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def bucket_counts(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """How many hashes of the whole table fall into each of ``BUCKETS`` buckets.

    The result has a fixed size. It only orders or preselects rows: hashes that
    share a bucket change the speed, not what is found.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.uint32)
        for batch in batches:
            for found in hashes(batch):
                total += np.bincount((found % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS).astype(np.uint32)
        parts = total.reshape(-1, SLICE)
        used = np.flatnonzero(parts.any(1))
        yield pa.record_batch({"slice": pa.array(used, pa.int32()), "counts": pa.array([parts[i].tobytes() for i in used], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total.setdefault(part, np.zeros(SLICE, np.int64)).__iadd__(np.frombuffer(counts.as_buffer(), np.uint32))
        yield pa.record_batch({"slice": pa.array(list(total), pa.int32()), "counts": pa.array([x.tobytes() for x in total.values()], pa.binary())})

    schema = "slice int, counts binary"
    made = np.zeros((BUCKETS // SLICE, SLICE), np.int64)
    for row in df.mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect():
        made[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return made.ravel()


def _described(docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Each document's set size, a digest and signature of the set, and its rarest shingles, as many as a similar set can't avoid."""
    counts = bucket_counts(docs.select(text), lambda batch: (found for _, _, found, _ in _sets(batch.column(0), size)))
    counts = docs.sparkSession.sparkContext.broadcast(counts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = counts.value
        for batch in batches:
            for first, last, found, bounds in _sets(batch.column(1), size):
                n = np.diff(bounds)
                rare = common[(found % np.uint64(BUCKETS)).astype(np.int64)]
                needed = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
                order = np.concatenate([np.zeros(0, np.int64), *(a + np.argsort(rare[a:b], kind="stable")[:k] for a, b, k in zip(bounds[:-1].tolist(), bounds[1:].tolist(), needed.tolist()))])
                first_ones = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(needed)]), pa.int32()), pa.array(found[order].view(np.int64)))
                signature, excess = _signatures(found, bounds)
                columns = [batch.column(0).slice(first, last - first), pa.array(n), pa.array(_row_sums(found, bounds)), pa.array(_row_sums(mix(found), bounds)), first_ones, signature, excess]
                yield pa.record_batch(columns, names=["key", *CLASS, "rare", "signature", "excess"])

    made = docs.select(F.col(key).cast("long"), text).mapInArrow(describe, "key long, n long, sum long, mixed long, rare array<long>, signature array<long>, excess long")
    return stored(made.withColumn("row", F.monotonically_increasing_id()), "shingle-sets")


def _signatures(found: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Bitmaps of sets, and how many shingles each set has beyond its bits."""
    rows, n, bits = len(bounds) - 1, np.diff(bounds), SIGNATURE_WORDS * 64
    marks = np.zeros((rows, bits), np.uint8)
    marks[np.repeat(np.arange(rows), n), (mix(found) % np.uint64(bits)).astype(np.int64)] = 1
    packed = np.packbits(marks, axis=1).view(np.int64).ravel()
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * SIGNATURE_WORDS, pa.int32()), pa.array(packed)), pa.array(n - marks.sum(1, dtype=np.int64))


def _read_sets(docs: DataFrame, wanted: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """The whole sets of the documents ``wanted``, read from their texts again."""
    # keys as floats, so that a missing key is a number too
    bucket = lambda keys: mix(keys.to_numpy(zero_copy_only=False).astype(np.float64).view(np.uint64))
    chosen = docs.sparkSession.sparkContext.broadcast(bucket_counts(wanted.select("key"), lambda batch: iter([bucket(batch.column(0))])) > 0)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).filter(pa.array(chosen.value[(bucket(batch.column(0)) % np.uint64(BUCKETS)).astype(np.int64)]))
            for _, _, found, bounds in _sets(texts, size):
                columns = [np.diff(bounds), _row_sums(found, bounds), _row_sums(mix(found), bounds), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found.view(np.int64)))]
                yield pa.record_batch(columns, names=[*CLASS, "shingles"])

    sets = docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(read, "n long, sum long, mixed long, shingles array<long>")
    return stored(sets.join(wanted.select(*CLASS, "row"), CLASS).select("row", "n", "shingles").dropDuplicates(["row"]), "whole-sets")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and signatures of two nodes leave room for a link between their documents."""
    x, y = (lambda c: F.col(f"{a}.{c}")), (lambda c: F.col(f"{b}.{c}"))
    shared = F.aggregate(F.zip_with(x("signature"), y("signature"), lambda p, q: F.bit_count(p.bitwiseAND(q))), F.lit(0), lambda s, v: s + v)
    sizes = (100 * x("most") >= percent * y("least")) & (100 * y("most") >= percent * x("least"))
    return sizes & ((100 + percent) * (shared + F.least(x("excess"), y("excess"))) >= percent * (x("least") + y("least")))


def _in_reach(a: str, b: str) -> Column:
    """Whether each of two documents or nodes is small enough for the other, by where their common shingle stands."""
    return (F.col(f"{a}.n") <= F.col(f"{b}.reach")) & (F.col(f"{b}.n") <= F.col(f"{a}.reach"))


def _room(pairs: DataFrame, single: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of documents whose sizes and signatures leave room for a link."""
    leaf = single.select("row", F.col("n").alias("least"), F.col("n").alias("most"), "signature", "excess")
    near = pairs.join(leaf.alias("x"), F.col("a") == F.col("x.row")).join(leaf.alias("y"), F.col("b") == F.col("y.row"))
    return stored(near.where(_may_link("x", "y", percent)).select("a", "b"), "near-pairs")


def _linked(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets overlap enough."""
    pairs = near.join(sets.alias("x"), F.col("a") == F.col("x.row")).join(sets.alias("y"), F.col("b") == F.col("y.row"))
    both = F.size(F.array_intersect("x.shingles", "y.shingles"))
    return stored(pairs.where((100 + percent) * both >= percent * (F.col("x.n") + F.col("y.n"))).select("a", "b"), "links")


def _members(single: DataFrame, links: DataFrame) -> DataFrame:
    """Each document with its node: the first document of its linked group, or itself."""
    found = components(links).withColumnRenamed("node", "row")
    return single.join(found, "row", "left").withColumn("node", F.coalesce("component", "row"))


def _open_shingles(postings: DataFrame, members: DataFrame) -> DataFrame:
    """The postings of shingles that two or more nodes share, without those that have no partner in reach."""
    placed = stored(postings.select("shingle", "row", "n", "reach").join(members.select("row", "node"), "row"), "placed-shingles")
    mixed = placed.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.min("n").alias("smallest"), F.max("reach").alias("furthest"))
    near = placed.join(mixed.where("low != high"), "shingle").where("reach >= smallest AND n <= furthest")
    return stored(near.select(*placed.columns), "open-shingles")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that a chain of links connects.

    Two documents link when their distinct ``size``-word shingles overlap by
    ``percent`` of their union at least. A text with fewer words is one
    shingle; a null, empty or blank text has none and links with nothing.
    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest key
    of the group) for every row. Rows may repeat.
    """
    ship_package(docs.sparkSession)
    described = _described(docs, key, text, size, percent)
    classes = stored(described.where("n > 0").groupBy(*CLASS).agg(F.min("row").alias("row")), "equal-sets")
    single = described.join(classes.select("row"), "row", "left_semi")
    postings = single.select("row", "n", F.posexplode("rare").alias("at", "shingle"))
    postings = postings.withColumn("reach", F.expr(f"{100 + percent} * (n - at) div {percent} - n"))
    shared = postings.groupBy("shingle").agg(F.min(F.struct("at", "row", "n", "reach")).alias("first"), F.count("*").alias("rows")).where("rows > 1")
    postings = stored(postings.join(shared.select("shingle", "first"), "shingle"), "shared-shingles")
    single = stored(single.drop("rare").join(postings.select("row").distinct(), "row", "left_semi"), "candidates")

    def link(pairs: DataFrame) -> DataFrame:
        near = _room(pairs, single, percent)
        wanted = single.join(near.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "row", "left_semi")
        return _linked(near, _read_sets(docs, wanted, key, text, size), percent)

    links = link(postings.alias("x").where((F.col("row") != F.col("first.row")) & _in_reach("x", "first")).select(F.least("row", "first.row").alias("a"), F.greatest("row", "first.row").alias("b")).distinct())

    # nodes of linked documents, and single documents as nodes of their own
    members = _members(single, links)
    union = F.array(*(F.bit_or(F.col("signature")[i]) for i in range(SIGNATURE_WORDS)))
    tree = stored(members.groupBy("node").agg(F.min("n").alias("least"), F.max("n").alias("most"), F.max("excess").alias("excess"), union.alias("signature")), "nodes")
    placed = _open_shingles(postings, members)
    at = placed.groupBy("shingle", "node").agg(F.min("n").alias("n"), F.max("reach").alias("reach"))
    both = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") < F.col("y.node")) & _in_reach("x", "y")
    met = at.alias("x").join(at.alias("y"), both).select("x.shingle", F.col("x.node").alias("p"), F.col("y.node").alias("q"), "y.n", "y.reach")
    met = stored(met, "common-shingles")
    meet = met.select("p", "q").distinct().join(tree.alias("x"), F.col("p") == F.col("x.node")).join(tree.alias("y"), F.col("q") == F.col("y.node"))
    meet = stored(meet.where(_may_link("x", "y", percent)).select("p", "q"), "node-pairs")
    # a node is opened only at the shingles where the other one is in reach
    opened = met.join(meet, ["p", "q"]).alias("y")
    both = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") == F.col("y.p")) & _in_reach("x", "y")
    left = placed.alias("x").join(opened, both).select("x.shingle", "x.row", "x.n", "x.reach", "y.q").alias("x")
    both = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.q") == F.col("y.node")) & _in_reach("x", "y")
    pairs = left.join(placed.alias("y"), both).select(F.col("x.row").alias("a"), F.col("y.row").alias("b")).distinct()
    groups = stored(components(links.unionByName(link(pairs))), "groups")

    found = described.join(classes.withColumnRenamed("row", "class"), CLASS, "left").join(groups.withColumnRenamed("node", "class"), "class", "left")
    found = found.select("key", "n", F.coalesce("component", "class").alias("group"))
    names = found.where("group IS NOT NULL").groupBy("group").agg(F.min("key").alias("name"))
    return found.join(names, "group", "left").select(F.col("key").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("name", "key").alias("component_id"))
