"""Streams over pulls split into many files: equal to the batch job, stable across restarts."""

import os
import tempfile

import pandas as pd
from pyspark.sql import Window, functions as F

from shotline.operators import changes, clean, weights
from shotline.plans import shots as shot_jobs, streams
from shotline.sources import keyed, tables
from shotline.streaming import jobs


def _split(df, folder, key, parts):
    """Write ``df`` as ``parts`` files in ``key`` order, so a stream sees them one after another."""
    rows = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(key)))
    for p in range(1, parts + 1):
        rows.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(os.path.join(folder, f"part-{p:03d}"))


def _as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_stream_equals_batch_across_restart(spark, odd):
    src = tempfile.mkdtemp(prefix="landed-")
    base = tempfile.mkdtemp(prefix="stream-")
    raw = tables.read_landed(spark, odd)
    _split(raw, src, "landed_at", 6)
    target, ckpt = os.path.join(base, "t"), os.path.join(base, "c")
    # first run sees three pulls' files, then the job stops
    first = tempfile.mkdtemp(prefix="landed-first-")
    for p in sorted(os.listdir(src))[:3]:
        os.symlink(os.path.join(src, p), os.path.join(first, p))
    jobs.stream_clean_shots(spark, first + "/*", target, ckpt, files_per_batch=1)
    # the restart reads every file; the first three are already in the checkpoint
    for p in sorted(os.listdir(src))[3:]:
        os.symlink(os.path.join(src, p), os.path.join(first, p))
    jobs.stream_clean_shots(spark, first + "/*", target, ckpt, files_per_batch=1)
    got = shot_jobs.read_clean_table(spark, target)
    want = shot_jobs.shots(spark, odd)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_clean_batch_replay_changes_nothing(spark, odd):
    base = tempfile.mkdtemp(prefix="replay-")
    target = os.path.join(base, "t")
    raw = clean.drop_header_echo(tables.read_landed(spark, odd))

    upsert = lambda rows: keyed.upsert(clean.versioned_shots(rows), target, key=["shot_key"], order=clean.VERSION_COLS)
    upsert(raw)
    before = _as_set(shot_jobs.read_clean_table(spark, target))
    # an old batch processed again as a later batch must not overwrite newer landings
    old = raw.where(F.col("landed_at") == raw.agg(F.min("landed_at")).first()[0])
    upsert(old)
    assert _as_set(shot_jobs.read_clean_table(spark, target)) == before


def _late_rule(spark, tables_dir):
    """Exact lateness by message order, computed in batch on the driver for the small test table."""
    msgs = changes.decode_changes(tables.read_changes(spark, tables_dir)).select("msg_offset", "idx", "ts").toPandas()
    msgs = msgs.sort_values("msg_offset")
    prev_max = msgs["ts"].cummax().shift(1)
    late = msgs["ts"] < prev_max - pd.Timedelta(minutes=30)
    return msgs, late


def test_score_once_stream(spark, odd):
    src = tempfile.mkdtemp(prefix="changes-")
    base = tempfile.mkdtemp(prefix="once-")
    _split(tables.read_changes(spark, odd), src, "msg_offset", 8)
    target, ckpt = os.path.join(base, "t"), os.path.join(base, "c")
    jobs.stream_score_once(spark, src + "/*", target, ckpt, files_per_batch=2)
    jobs.stream_score_once(spark, src + "/*", target, ckpt, files_per_batch=2)
    got = jobs.read_scored(spark, target).toPandas()
    assert got["idx"].is_unique
    msgs, late = _late_rule(spark, odd)
    on_time = msgs[~late & msgs["idx"].notna()]
    must = set(on_time["idx"].astype("int64"))
    assert must <= set(got["idx"])
    known = msgs.dropna(subset=["idx"]).groupby("idx")
    for r in got.itertuples():
        g = known.get_group(r.idx)
        assert r.first_offset in set(g["msg_offset"])
        assert r.ts == g.loc[g["msg_offset"] == r.first_offset, "ts"].iloc[0]


def test_weight_stream_completes_points_across_a_restart(spark, odd):
    src, base = tempfile.mkdtemp(prefix="points-"), tempfile.mkdtemp(prefix="weights-")
    points = tables.read_weight_points(spark, odd)
    # each field of a point comes in a pull of its own
    for i, field in enumerate(["Tare", "Weight"]):
        points.where(F.col("_field") == field).coalesce(1).write.parquet(os.path.join(src, f"pull-{i}"))
    target, ckpt = os.path.join(base, "t"), os.path.join(base, "c")
    jobs.stream_clean_weights(spark, src + "/pull-0", target, ckpt, files_per_batch=1)
    first = keyed.read(spark, target)
    assert first.where("weight IS NOT NULL").count() == 0
    jobs.stream_clean_weights(spark, src + "/pull-*", target, os.path.join(base, "c2"), files_per_batch=1)
    got, want = keyed.read(spark, target), weights.pivot_fields(points)
    assert _as_set(got.select("measurement", "time", "weight", "tare")) == _as_set(want)


def test_streams_read_tables_that_are_folders_of_files(spark, odd, tmp_path):
    for name, read in (("weight_points", tables.read_weight_points), ("molding_landed", tables.read_landed), ("shot_changes", tables.read_changes)):
        read(spark, odd).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert _as_set(streams.stream_clean_weights(spark, str(tmp_path))) == _as_set(streams.stream_clean_weights(spark, odd)) != []
    assert streams.stream_clean_shots(spark, str(tmp_path)).count() == streams.stream_clean_shots(spark, odd).count() > 0
    assert streams.stream_score_once(spark, str(tmp_path)).count() == streams.stream_score_once(spark, odd).count() > 0
