"""Keyed tables: what a write touches, replays, cut-off writes and changing columns."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shotline.plans import shots
from shotline.sources import keyed


@pytest.fixture
def target():
    return os.path.join(tempfile.mkdtemp(prefix="keyed-"), "t")


def rows_of(spark, target, *columns):
    return sorted((tuple(r) for r in keyed.read(spark, target).select(*columns).collect()), key=str)


def files(target):
    return {os.path.join(at, name) for at, _, names in os.walk(os.path.join(target, "data")) for name in names if name.endswith(".parquet")}


def live(spark, target):
    return {path.removeprefix("file://") for path in (r[0] for r in keyed.read(spark, target).select(F.input_file_name()).distinct().collect())}


def test_upsert_keeps_columns_that_updates_lack(spark, target):
    keyed.upsert(spark.createDataFrame([(1, 1, 2), (None, 7, 7)], "k long, a int, b int"), target, key=["k"])
    keyed.upsert(spark.createDataFrame([(1, None, "x"), (2, 5, "y"), (None, 8, "z")], "k long, a int, c string"), target, key=["k"])
    assert rows_of(spark, target, "k", "a", "b", "c") == [(1, None, 2, "x"), (2, 5, None, "y"), (None, 8, 7, "z")]


def test_a_batch_that_touches_one_bucket_rewrites_only_that_bucket(spark, target):
    keyed.upsert(spark.range(1000).select(F.col("id").alias("k"), F.lit(0).alias("v")), target, key=["k"])
    before = live(spark, target)
    keyed.upsert(spark.createDataFrame([(5, 1)], "k long, v int"), target, key=["k"])
    after = live(spark, target)
    assert len(before) == keyed.BUCKETS and len(before - after) == len(after - before) == 1
    assert rows_of(spark, target, "k", "v") == sorted(((k, int(k == 5)) for k in range(1000)), key=str)
    # nothing but the two live parts is left behind
    assert files(target) == before | after


def test_newest_row_wins_and_a_repeated_batch_is_left_out(spark, target):
    write = lambda v, t, batch: keyed.upsert(spark.createDataFrame([(1, v, t)], "k long, v string, t int"), target, key=["k"], order=["t"], batch=("stream", batch))
    assert [write("new", 5, 0), write("old", 3, 1), write("newer", 9, 1), write("same", 5, 2)] == [0, 1, 1, 2]
    assert rows_of(spark, target, "v") == [("same",)]


def test_fields_that_come_apart_complete_their_row(spark, target):
    write = lambda a, b: keyed.upsert(spark.createDataFrame([(1, a, b)], "k long, a int, b int"), target, key=["k"], complete=True)
    write(1, None), write(None, 2), write(3, None)
    assert rows_of(spark, target, "a", "b") == [(3, 2)]


def test_a_write_that_is_cut_off_changes_nothing(spark, target, monkeypatch):
    keyed.upsert(spark.createDataFrame([(1, 1)], "k long, v int"), target, key=["k"])

    def lost(*args):
        raise RuntimeError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(keyed, "_commit", lost)
        with pytest.raises(RuntimeError, match="lost"):
            keyed.upsert(spark.createDataFrame([(1, 2), (2, 2)], "k long, v int"), target, key=["k"])
    assert rows_of(spark, target, "k", "v") == [(1, 1)]
    keyed.upsert(spark.createDataFrame([(1, 2), (2, 2)], "k long, v int"), target, key=["k"])
    assert rows_of(spark, target, "k", "v") == [(1, 2), (2, 2)]


def test_insert_if_absent_adds_only_new_keys(spark, target):
    write = lambda rows, **more: keyed.insert_if_absent(spark.createDataFrame(rows, "k long, v string"), target, ["k"], **more)
    write([(1, "b"), (1, "a"), (None, "n")], order=["v"])
    before = files(target)
    write([(1, "c"), (2, "d"), (None, "m")], batch=("s", 0))
    write([(3, "e")], batch=("s", 0))
    assert rows_of(spark, target, "k", "v") == [(1, "a"), (2, "d"), (None, "n")]
    assert before <= live(spark, target)


def test_copies_to_a_second_site_without_storage_ids(spark, target):
    source = spark.createDataFrame([(1, "x"), (2, "y")], "idx long, _id string")
    keyed.replicate(source, target, ["idx"])
    keyed.replicate(source.unionByName(spark.createDataFrame([(3, "z")], "idx long, _id string")), target, ["idx"])
    assert keyed.read(spark, target).columns == ["idx"] and rows_of(spark, target, "idx") == [(1,), (2,), (3,)]


def test_shots_keep_apart_by_their_key_as_landed(spark, target, monkeypatch, sf001):
    landed = shots.landed(spark, sf001).where("idx <> 'idx'").limit(1)
    # made-up keys: one that is no number, and one number spelled in two ways
    keys = ["7", "007", "x9", "12", "12"]
    rows = landed.crossJoin(spark.createDataFrame([(k, str(i)) for i, k in enumerate(keys)], "key string, nth string"))
    rows = rows.withColumns({"idx": F.col("key"), "_id": F.col("nth")}).drop("key", "nth")
    monkeypatch.setattr(shots, "landed", lambda *_: rows)
    shots.ingest(spark, sf001, target)
    shots.ingest(spark, sf001, target)
    assert sorted((r["idx"] for r in shots.read_clean_table(spark, target).collect()), key=str) == [12, 7, 7, None]
