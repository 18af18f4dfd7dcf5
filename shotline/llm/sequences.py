"""Token files: Arrow files of equal-length sequences.

A token file holds one stream of token ids, cut into rows of ``length`` ids.
Its record batches have fixed-size lists and the same number of rows each, so
sequence i is found by arithmetic and read as a view of the file's memory.
The mask tells real ids from the filling at the end of a file. Each row also
lists the documents that begin in it and where, so texts can be taken out
again.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shotline.llm.storage import stored
from shotline.llm.textarrays import pieces
from shotline.llm.tokens import encoder
from shotline.sources.workspace import new_folder, ship_package

ROWS = 256


def layout(length: int, vocabulary: int) -> pa.Schema:
    """Columns of a token file; ids take two bytes where the vocabulary allows it."""
    return pa.schema(
        [
            ("ids", pa.list_(pa.uint16() if vocabulary <= 1 << 16 else pa.uint32(), length)),
            ("mask", pa.list_(pa.bool_(), length)),
            ("documents", pa.list_(pa.int64())),
            ("offsets", pa.list_(pa.int32())),
        ]
    )


class SequenceFile:
    """Random access to the sequences of one token file."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        if isinstance(system, fs.LocalFileSystem):
            system = fs.LocalFileSystem(use_mmap=True)
        self.file = ipc.open_file(system.open_input_file(path))
        self.length = self.file.schema.field("ids").type.list_size

    def __len__(self) -> int:
        last = self.file.num_record_batches - 1
        return last * ROWS + self.file.get_batch(last).num_rows

    def __getitem__(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of one sequence, without a copy, and which of them are real."""
        batch, row = self.file.get_batch(at // ROWS), at % ROWS
        return batch["ids"][row].values.to_numpy(), batch["mask"][row].values.to_numpy(zero_copy_only=False)

    def texts(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Every document's id and token ids, in order; one record batch is in memory beside the document."""
        open_id, held = None, []
        begun = False
        for k in range(self.file.num_record_batches):
            batch = self.file.get_batch(k)
            ids = batch["ids"].flatten().to_numpy()[: batch["mask"].flatten().true_count]
            rows = np.repeat(np.arange(batch.num_rows), batch["documents"].value_lengths().to_numpy())
            cuts = (rows * self.length + batch["offsets"].flatten().to_numpy()).tolist()
            last = 0
            for cut, document in zip(cuts, batch["documents"].flatten().to_pylist()):
                if begun:
                    yield open_id, np.concatenate([*held, ids[last:cut]])
                open_id, held, last, begun = document, [], cut, True
            held.append(ids[last:].copy())
        if begun:
            yield open_id, np.concatenate(held)


class _Writer:
    """Gathers ids and writes a record batch whenever ``ROWS`` sequences are full."""

    def __init__(self, sink, schema: pa.Schema):
        self.schema, self.length = schema, schema.field("ids").type.list_size
        self.kind = schema.field("ids").type.value_type
        self.out = ipc.new_file(sink, schema)
        self.ids = np.zeros(0, self.kind.to_pandas_dtype())
        self.documents, self.starts = np.zeros(0, object), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, bounds: np.ndarray, documents: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.ids) + bounds[:-1]])
        self.documents = np.concatenate([self.documents, documents])
        self.ids = np.concatenate([self.ids, ids.astype(self.ids.dtype)])
        full = ROWS * self.length
        for first in range(0, len(self.ids) - full + 1, full):
            self._write(self.ids[first : first + full], first)
        rest = len(self.ids) // full * full
        kept = self.starts >= rest
        self.ids, self.documents, self.starts = self.ids[rest:], self.documents[kept], self.starts[kept] - rest

    def _write(self, ids: np.ndarray, first: int) -> None:
        rows = -(-len(ids) // self.length)
        mask = np.arange(rows * self.length) < len(ids)
        begin, end = np.searchsorted(self.starts, [first, first + len(ids)])
        at = self.starts[begin:end] - first
        per_row = pa.array(np.searchsorted(at, np.arange(rows + 1) * self.length), pa.int32())
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(np.pad(ids, (0, len(mask) - len(ids))), self.kind), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.ListArray.from_arrays(per_row, pa.array(self.documents[begin:end], pa.int64())),
            pa.ListArray.from_arrays(per_row, pa.array(at % self.length, pa.int32())),
        ]
        self.out.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if len(self.ids):
            self._write(self.ids, 0)
        self.out.close()


def write_sequences(docs: DataFrame, definition: str, end_id: int, length: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write all texts as token files in ascending ``key`` order; return the list of files.

    Each range of keys becomes one file in a new shared folder. ``end_id``
    follows every text, so an empty or null text is that id alone. Rows with
    equal keys stay together in any order; rows without a key come first. The
    list has one row per file (``part`` in key order, ``uri``, ``documents``,
    ``tokens``, and ``first``: the tokens in all files before it). A task that
    is repeated writes a new file, and only the file of the attempt that
    succeeded is listed.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_folder(spark, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, writer, documents, tokens = encoder(definition), None, 0, 0
        part = TaskContext.get().partitionId()
        uri = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for first, last in pieces(batch.column(1), 1 << 21):
                if writer is None:
                    system, path = fs.FileSystem.from_uri(uri)
                    system.create_dir(path.rpartition("/")[0])
                    sink = system.open_output_stream(path)
                    writer = _Writer(sink, layout(length, coder.vocabulary))
                ids, bounds = coder.encode(batch.column(1).slice(first, last - first), end_id)
                writer.add(ids, bounds, np.array(batch.column(0).slice(first, last - first).to_pylist(), object))
                documents, tokens = documents + last - first, tokens + len(ids)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.record_batch({"part": [part], "uri": [uri], "documents": [documents], "tokens": [tokens]})

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    files = stored(ordered.mapInArrow(write, "part long, uri string, documents long, tokens long"), "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_documents(files: DataFrame) -> DataFrame:
    """Each document of the listed token files: id, tokens before it, its count and CRC-32 of its ids as 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys, counts, sums = [], [], []
                for key, ids in SequenceFile(uri).texts():
                    keys.append(key)
                    counts.append(len(ids))
                    sums.append(zlib.crc32(ids.astype("<u4")))
                starts = first + np.cumsum([0, *counts[:-1]])
                yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("uri", "first").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
