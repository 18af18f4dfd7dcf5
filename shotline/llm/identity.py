"""Exact duplicates by deterministic block naming.

Each text is cut into blocks of a fixed size. The distinct blocks are sorted
and numbered, so that a number stands for one block's full contents. Then
adjacent numbers are paired and the distinct pairs numbered in the same way,
again and again, until each text has a single number. Two texts have the same
number exactly when they are equal: block contents are compared themselves,
and their hashes only decide where.

Block contents cross the network once, merged before they leave a task, so a
text with very many copies is never gathered. Everything that follows moves
numbers only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shotline.llm.folding import lower_ascii
from shotline.llm.storage import stored

BLOCK_BYTES = 8192


def _blocks(text: Column, size: int) -> Column:
    """The bytes of a text in blocks of ``size``; an empty text is one empty block."""
    last = F.greatest(F.lit(0), F.floor((F.octet_length(text) - 1) / size)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(text.cast("binary"), i * size + 1, F.lit(size)))


def _numbered(values: DataFrame, keys: list[str], purpose: str) -> DataFrame:
    """Distinct rows of ``keys`` in sorted order within each partition, each with a ``name`` of its own."""
    return stored(values.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id()), purpose)


def _name_blocks(rows: DataFrame, texts: DataFrame, size: int, hashed) -> DataFrame:
    """Each text's blocks as ``row``, ``at`` and ``name``.

    The distinct blocks of one hash are listed and sorted. Nearly always that
    is one block, and then the hash finds its name; blocks that share a hash
    are looked up by their contents.
    """
    cut = texts.select("text", F.posexplode(_blocks(F.col("text"), size)).alias("at", "block")).withColumn("hash", hashed(F.col("block")))
    alike = cut.groupBy("hash").agg(F.array_sort(F.collect_set("block")).alias("blocks"))
    listed = alike.select("hash", F.explode("blocks").alias("block"), (F.size("blocks") > 1).alias("shared"))
    names = _numbered(listed.select("hash", F.when(F.col("shared"), F.col("block")).alias("block")), ["hash", "block"], "block-names")
    places = rows.select("row", "sha", F.posexplode("hashes").alias("at", "hash"))
    found = places.join(names.where("block IS NULL").select("hash", "name"), "hash").select("row", "at", "name")
    shared = names.where("block IS NOT NULL")
    if shared.isEmpty():
        return found
    by_contents = cut.join(shared, ["hash", "block"]).select(_digest(F.col("text")).alias("sha"), "at", "name").distinct()
    return found.unionByName(places.join(by_contents, ["sha", "at"]).select("row", "at", "name"))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def same_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES, hashed=F.xxhash64) -> DataFrame:
    """Group rows whose texts are equal once A-Z are lower-cased; the largest key of a group is kept.

    Returns one row per input row: ``key``, ``keep`` (the key that stays),
    ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text. A
    null text is an empty one. Of rows that share the largest key and the
    text, exactly one is kept; a row without a key is kept only if its group
    has no key. An empty table gives no rows.
    """
    folded = lower_ascii(F.coalesce(F.col(text), F.lit("")))
    texts = docs.select(F.col(key).cast("long").alias("key"), folded.alias("text"))
    hashes = F.transform(_blocks(F.col("text"), block_bytes), lambda block: hashed(block))
    rows = stored(texts.select(F.monotonically_increasing_id().alias("row"), "key", _digest(F.col("text")).alias("sha"), hashes.alias("hashes")), "text-rows")
    level = stored(_name_blocks(rows, texts, block_bytes, hashed), "names")
    rows = rows.select("row", "key", "sha", F.size("hashes").alias("blocks"))
    longest = rows.agg(F.max("blocks")).first()[0] or 1
    whole, step = [level.join(rows.where("blocks = 1").select("row"), "row", "left_semi").select("row", F.lit(0).alias("step"), "name")], 0
    while 2**step < longest:
        names = level if step else level.join(rows.where("blocks > 1").select("row"), "row", "left_semi")
        side = lambda odd: F.max(F.when(F.col("at") % 2 == odd, F.col("name")))
        pairs = names.groupBy("row", F.expr("at div 2").cast("int").alias("at")).agg(side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right"))
        pairs = stored(pairs, "name-pairs")
        step += 1
        level = stored(pairs.join(_numbered(pairs.select("left", "right").distinct(), ["left", "right"], "pair-names"), ["left", "right"]).select("row", "at", "name"), "names")
        done = rows.where((F.col("blocks") > 2 ** (step - 1)) & (F.col("blocks") <= 2**step)).select("row")
        whole.append(level.join(done, "row", "left_semi").select("row", F.lit(step).alias("step"), "name"))
        level = level.join(rows.where(F.col("blocks") > 2**step).select("row"), "row", "left_semi")
    named = whole[0]
    for more in whole[1:]:
        named = named.unionByName(more)
    named = stored(rows.join(named, "row"), "text-names")
    groups = named.groupBy("step", "name").agg(F.count("*").alias("group_size"), F.max(F.struct("key", "row")).alias("last"))
    found = named.join(stored(groups, "text-groups"), ["step", "name"])
    return found.select("key", F.col("last.key").alias("keep"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))
