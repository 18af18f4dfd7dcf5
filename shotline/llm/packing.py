"""Best-fit packing of token pieces into sequences of a fixed length.

The longest pieces go first, and each goes where it leaves the least room.
The work runs in supersteps, one for each length: all pieces of that length
look up their successor, the smallest gap that still takes them; where many
pieces want the same gap, their rank among pieces of equal length decides;
then the gaps shrink and the next length follows.

Sequences with equal contents so far differ in nothing but their number, so
the gaps are kept as runs (first sequence, how many, room left). One length
splits at most two runs and a filled gap shrinks below half, so there are
fewer than ``4 * capacity * log2(capacity)`` matches of ranks with runs,
whatever the number of pieces. That plan is made from the counts of each
length and sent to all tasks; ranking the pieces and placing them is
distributed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shotline.llm.storage import stored
from shotline.llm.textarrays import pieces
from shotline.llm.tokens import encoder
from shotline.sources.workspace import ship_package

BUCKET_ROWS = 20_000


def token_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int = 2048, key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Token ids of every text with ``end_id`` behind them, cut into pieces of ``capacity`` ids.

    Only the last piece of a text can be shorter. An empty or null text is the
    end id alone. ``with_ids`` adds the ids themselves.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition)
        for batch in batches:
            for first, last in pieces(batch.column(1), 1 << 21):
                ids, bounds = coder.encode(batch.column(1).slice(first, last - first), end_id)
                count = -(-np.diff(bounds) // capacity)
                row = np.repeat(np.arange(last - first), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                begin = bounds[row] + piece * capacity
                end = np.minimum(begin + capacity, bounds[row + 1])
                parts = [ids[a:b].astype("<u4") for a, b in zip(begin.tolist(), end.tolist())]
                columns = [
                    batch.column(0).slice(first, last - first).take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    pa.array(piece * capacity, pa.int64()),
                    pa.array(end - begin, pa.int64()),
                    pa.array([zlib.crc32(x) for x in parts], pa.int64()),
                ]
                columns += [pa.array([x.tolist() for x in parts], pa.list_(pa.int32()))] if with_ids else []
                yield pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(cut, schema)


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Match ranks with runs of sequences, from the number of pieces of each length.

    Each row says: pieces of ``length`` from rank ``rank`` on go to the
    sequences from ``sequence`` on, ``each`` of them per sequence, the first
    at ``offset``. Rows are sorted by length and rank.
    """
    runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    opened, rows = 0, []
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        for gap in range(length, capacity + 1):
            each = gap // length
            while left and (runs[gap] or gap == capacity):
                if runs[gap]:
                    first, many = runs[gap].pop()
                else:
                    first, many = opened, -(-left // each)
                    opened += many
                full = min(many, left // each)
                last = left - full * each if full < many else 0
                for start, some, items in ((first, full, each), (first + full, 1, last)):
                    if some and items:
                        rows.append((length, rank, start, items, capacity - gap))
                        runs[gap - items * length].append((start, some))
                        rank, left = rank + some * items, left - some * items
                used = full + (last > 0)
                if used < many:
                    runs[gap].append((first + used, many - used))
            if not left:
                break
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(items: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Every row gets a place, equal rows too. No length is ranked in one task:
    its rows are numbered within hashed buckets, and the buckets' counts shift
    those numbers. An empty table stays empty.
    """
    columns = items.columns
    items = stored(items, "pieces")
    total = items.count()
    order = [c for c, kind in items.dtypes if not kind.startswith(("array", "map"))]
    bucketed = items.withColumn("__bucket", F.pmod(F.xxhash64(*order), F.lit(total // BUCKET_ROWS + 1)))
    sizes = bucketed.groupBy("length", "__bucket").agg(F.count("*").alias("__rows"))
    before = Window.partitionBy("length").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "__bucket", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__shift"))
    within = F.row_number().over(Window.partitionBy("length", "__bucket").orderBy(*order)) - 1
    ranked = bucketed.withColumn("__rank", within).join(shifts, ["length", "__bucket"])
    ranked = ranked.select(*columns, (F.col("__rank") + F.col("__shift")).alias("__rank"))
    counts = {x["length"]: x["count"] for x in items.groupBy("length").count().collect()}
    steps = plan(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # length and rank as one number, so that one search finds the match
        key = lambda length, rank: length * (total + 1) + rank
        keys = key(steps[:, 0], steps[:, 1])
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["__rank"].to_numpy()
            _, first, sequence, each, offset = steps[np.searchsorted(keys, key(length, rank), side="right") - 1].T
            nth = rank - first
            added = [pa.array(sequence + nth // each), pa.array(offset + nth % each * length)]
            yield pa.record_batch([*(batch[c] for c in columns), *added], names=[*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{c}` {kind}" for c, kind in items.dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")
