"""Keyed tables: upsert and insert-if-absent that touch only the buckets of their keys.

A table is a folder of Parquet parts, each split into hash buckets of the key,
and of manifests. The newest manifest names, for every bucket, the parts that
hold it now. A write first lands the new rows by bucket, reads the same
buckets of the table, writes what these become as a new part and then commits
a manifest. Until that moment readers see the table as it was, so a write that
is cut off changes nothing and can simply run again.

A batch of a stream passes its stream's name and number; the manifest
remembers the last one, and a batch that comes twice is left out. One writer
at a time is assumed for each table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

#: Buckets of a new table. One bucket is rewritten by one task, so it should stay below a few gigabytes.
BUCKETS = 32
_NEW = {"buckets": None, "key": None, "schema": None, "parts": {}, "streams": {}}


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    return [x.getPath().getName() for x in fs.listStatus(p)] if fs.exists(p) else []


def _manifest(spark: SparkSession, path: str) -> tuple[int, dict]:
    """The newest manifest and its number; -1 and an empty one for a table that does not exist yet."""
    numbers = [int(name[2:-5]) for name in _names(spark, f"{path}/manifest") if name.startswith("v=") and name.endswith(".json")]
    if not numbers:
        return -1, _NEW
    fs, p = _fs(spark, f"{path}/manifest/v={max(numbers)}.json")
    stream = fs.open(p)
    try:
        return max(numbers), json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _commit(spark: SparkSession, path: str, number: int, manifest: dict) -> None:
    fs, draft = _fs(spark, f"{path}/manifest/{uuid.uuid4().hex}.draft")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(manifest).encode()))
    stream.close()
    target = _fs(spark, f"{path}/manifest/v={number}.json")[1]
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"another writer committed version {number} of {path}")


def _write_part(rows: DataFrame, path: str) -> tuple[str, list[str]]:
    """Write ``rows``, which have a ``bucket``, as a new part; returns its name and the buckets that it has."""
    part = uuid.uuid4().hex
    rows.write.partitionBy("bucket").parquet(f"{path}/data/part={part}")
    return part, [name[7:] for name in _names(rows.sparkSession, f"{path}/data/part={part}") if name.startswith("bucket=")]


def _read_parts(spark: SparkSession, path: str, schema: T.StructType, parts: dict[str, list[str]]) -> DataFrame:
    """The rows of the given parts of each bucket, with ``bucket``."""
    folders = [f"{path}/data/part={part}/bucket={bucket}" for bucket, held in sorted(parts.items()) for part in held]
    if not folders:
        return spark.createDataFrame([], schema).withColumn("bucket", F.lit(0))
    return spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*folders).select(*schema.names, "bucket")


def _bucketed(rows: DataFrame, path: str, key: list[str], manifest: dict, buckets: int) -> tuple[DataFrame, dict]:
    """``rows`` with their ``bucket``, one bucket to a task, and the manifest with the table's key."""
    if manifest["key"] not in (None, list(key)):
        raise ValueError(f"{path} is keyed by {manifest['key']}")
    manifest = manifest | {"key": list(key), "buckets": manifest["buckets"] or buckets}
    bucket = F.pmod(F.xxhash64(*key), F.lit(manifest["buckets"])).cast("int")
    return rows.withColumn("bucket", bucket).repartition("bucket"), manifest


def _merged(rows: DataFrame, key: list[str], order: list[str], complete: bool, supplied: list[str]) -> DataFrame:
    """One row per key of ``rows``, whose ``__update`` tells updates (1) from stored rows (0); see ``upsert``."""
    rank = F.struct(*order, "__update")
    rest = [c for c in rows.columns if c not in (*key, "bucket", "__update")]
    whole = [c for c in rest if not complete and c in supplied]
    best = F.max_by(F.struct(F.lit(0), *whole), rank).alias("__best")
    # what updates do not have is as stored; what may be completed is as last known
    counts = lambda c: F.col(c).isNotNull() if complete else F.col("__update") == 0
    apart = [F.max_by(c, F.when(counts(c), rank)).alias(c) for c in rest if c not in whole]
    found = rows.groupBy("bucket", *key).agg(best, *apart)
    return found.select(*[F.col(f"__best.{c}") if c in whole else F.col(c) for c in rows.columns if c != "__update"])


def read(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of the table as last committed, or None when there is none."""
    number, manifest = _manifest(spark, path)
    if number < 0:
        return None
    return _read_parts(spark, path, T.StructType.fromJson(manifest["schema"]), manifest["parts"]).drop("bucket")


def upsert(updates: DataFrame, path: str, key: list[str], order: list[str] = (), complete: bool = False, batch: tuple[str, int] | None = None, buckets: int = BUCKETS) -> int:
    """Merge ``updates`` into the table, one row per key; returns the table's version.

    The row with the greatest ``order`` wins, and an update wins a tie, so old
    batches can be replayed in any order. Its missing values count as such,
    but columns that ``updates`` does not have keep what is stored. With
    ``complete``, a missing value takes the newest known one instead, so rows
    whose fields arrive apart fill up. Keys may hold nulls.
    """
    spark = updates.sparkSession
    number, old = _manifest(spark, path)
    if batch and old["streams"].get(batch[0], -1) >= batch[1]:
        return number
    rows, manifest = _bucketed(updates.withColumn("__update", F.lit(1)), path, key, old, buckets)
    landed, touched = _write_part(_merged(rows, key, order, complete, updates.columns), path)
    held = {b: old["parts"][b] for b in touched if b in old["parts"]}
    if old["schema"] is None:
        return _replace(spark, path, number, manifest, updates.schema, {b: [landed] for b in touched}, batch, None)
    stored = _read_parts(spark, path, T.StructType.fromJson(old["schema"]), held).withColumn("__update", F.lit(0))
    fresh = _read_parts(spark, path, updates.schema, {b: [landed] for b in touched}).withColumn("__update", F.lit(1))
    rows = stored.unionByName(fresh, allowMissingColumns=True).repartition("bucket")
    merged = _merged(rows, key, order, complete, updates.columns)
    part, _ = _write_part(merged, path)
    return _replace(spark, path, number, manifest, merged.drop("bucket").schema, {b: [part] for b in touched}, batch, landed)


def _replace(spark: SparkSession, path: str, number: int, manifest: dict, schema: T.StructType, parts: dict, batch: tuple[str, int] | None, landed: str | None) -> int:
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in schema])
    streams = manifest["streams"] | ({batch[0]: batch[1]} if batch else {})
    _commit(spark, path, number + 1, manifest | {"schema": nullable.jsonValue(), "parts": manifest["parts"] | parts, "streams": streams})
    if landed:
        # this write's own landing area, which no manifest names
        fs, p = _fs(spark, f"{path}/data/part={landed}")
        fs.delete(p, True)
    return number + 1


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` (a partial hash aggregate, no sort)."""
    rest = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__v_{c}") for c in rest])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.__v_{c}").alias(c) for c in rest])


def insert_if_absent(new: DataFrame, path: str, key: list[str], order: list[str] = (), batch: tuple[str, int] | None = None, buckets: int = BUCKETS) -> int:
    """Add the rows of ``new`` whose key the table lacks; returns the table's version.

    Within ``new`` the first row per key by ``order`` wins. Of the table only
    the keys in the same buckets are read, and nothing is rewritten.
    """
    spark = new.sparkSession
    number, old = _manifest(spark, path)
    if batch and old["streams"].get(batch[0], -1) >= batch[1]:
        return number
    rows = first_per_key(new, key, list(order)) if order else new.dropDuplicates(key)
    rows, manifest = _bucketed(rows, path, key, old, buckets)
    landed, touched = _write_part(rows, path)
    rows = rows.drop("bucket")
    known = {b: old["parts"][b] for b in touched if b in old["parts"]}
    if not known:
        return _replace(spark, path, number, manifest, rows.schema, {b: [landed] for b in touched}, batch, None)
    stored_type = T.StructType.fromJson(old["schema"])
    stored = _read_parts(spark, path, stored_type, known).select("bucket", *key).alias("s")
    fresh = _read_parts(spark, path, rows.schema, {b: [landed] for b in touched}).alias("n")
    same = [F.col("n.bucket") == F.col("s.bucket"), *[F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in key]]
    part, added = _write_part(fresh.join(stored, same, "left_anti").repartition("bucket"), path)
    names = [*stored_type, *(f for f in rows.schema if f.name not in stored_type.names)]
    return _replace(spark, path, number, manifest, T.StructType(names), {b: [*old["parts"].get(b, []), part] for b in added}, batch, landed)


def replicate(source: DataFrame, path: str, key: list[str], drop: list[str] = ("_id",)) -> int:
    """Copy to a second site the rows it lacks, without storage ids."""
    return insert_if_absent(source.select(*[c for c in source.columns if c not in drop]), path, key)
