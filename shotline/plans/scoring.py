"""Scheduled scoring: route, score change-log shots with the stored model, store once, replicate."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from shotline import schema as S
from shotline.operators import changes, clean, detect, registry, reports
from shotline.plans.label import change_shots
from shotline.plans.shots import shots
from shotline.sources import keyed, tables, workspace
from shotline.sources.workspace import cut_lineage
from shotline.streaming.sources import read_stream, run_available

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("idx", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("anomaly", T.BooleanType()),
        T.StructField("score_standard", T.DoubleType()),
        T.StructField("score_minmax", T.DoubleType()),
    ]
)


def current_route(spark: SparkSession, tables_dir: str, as_of: Column | None = None) -> str | None:
    """'main' or 'vari' from the most frequent product of the seven days before ``as_of`` (default: the newest shot); None without shots."""
    s = clean.with_stripped_product(shots(spark, tables_dir))
    row = reports.route(s, reports.as_of_after_latest(s) if as_of is None else as_of).first()
    return None if row is None else row["route"]


def score_frame(rows: DataFrame, route: str | None, models: DataFrame) -> DataFrame | None:
    """Score typed shot rows with the routed stored model; None when that model is missing."""
    if route == "main":
        params = registry.load_params(models, "autoencoder")
        if params is None:
            return None
        rec = detect.score_reconstruction(rows, params, threshold=0.1)
        cov = detect.covariance_score(rec, detect.ERROR_COLUMNS)
        return rec.join(cov.select("idx", "score_standard", "score_minmax"), "idx", "left").select(
            "idx", "ts", F.lit("main").alias("route"), F.col("loss_mae").alias("score"), "anomaly", "score_standard", "score_minmax"
        )
    if route == "vari":
        params = registry.load_params(models, "ocsvm")
        if params is None:
            return None
        oc = detect.score_one_class(rows, params)
        return oc.select(
            "idx", "ts", F.lit("vari").alias("route"), F.col("decision").alias("score"), "anomaly",
            F.lit(None).cast("double").alias("score_standard"), F.lit(None).cast("double").alias("score_minmax"),
        )
    return None


def change_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shot of the change log scored with the routed model (scoring windows of 30 minutes)."""
    out = score_frame(change_shots(spark, tables_dir), current_route(spark, tables_dir), tables.read_models(spark, tables_dir))
    return out if out is not None else spark.createDataFrame([], RESULT_SCHEMA)


def score_moment(spark: SparkSession, tables_dir: str, as_of: dt.datetime, primary: str, replica: str) -> int:
    """One scheduled run: score the shots of the 30 minutes up to ``as_of`` (UTC) and replicate what is new.

    The run knows only what there was at ``as_of``: the messages received and
    the model versions published by then. Results are inserted once per shot,
    so overlapping and repeated runs add nothing. Returns the number of shots
    scored.
    """
    moment = F.timestamp_micros(F.lit(round(as_of.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)))
    messages = changes.decode_changes(tables.read_changes(spark, tables_dir).where(F.col("msg_ts") <= moment))
    recent = messages.where(F.col("idx").isNotNull() & reports.in_lookback(F.col("ts"), moment, "30m"))
    newest = recent.groupBy("idx").agg(F.max_by(F.struct(*S.SHOT_COLUMNS), "msg_offset").alias("shot")).select("shot.*")
    models = tables.read_models(spark, tables_dir).where(F.col("inserted_time").isNull() | (F.col("inserted_time") <= moment))
    scored = score_frame(newest, current_route(spark, tables_dir, moment), models)
    if scored is None:
        return 0
    scored = cut_lineage(scored)
    keyed.insert_if_absent(scored, primary, ["idx"], order=["ts"])
    keyed.replicate(scored, replica, ["idx"])
    return scored.count()


def score_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled runs at the newest shot and a quarter of an hour before it, into a fresh result table, which is returned."""
    base = workspace.new_folder(spark, "scores")
    primary, replica = os.path.join(base, "primary"), os.path.join(base, "replica")
    newest = shots(spark, tables_dir).agg(F.unix_seconds(F.max("ts"))).first()[0]
    for minutes in (15, 0) if newest is not None else ():
        score_moment(spark, tables_dir, dt.datetime.fromtimestamp(newest - 60 * minutes, dt.timezone.utc), primary, replica)
    stored = keyed.read(spark, primary)
    return spark.createDataFrame([], RESULT_SCHEMA) if stored is None else stored


def replicate_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results the second site lacks copied from the primary table, keyed by idx; a second copy adds nothing."""
    base = workspace.new_folder(spark, "replicate")
    primary, replica = os.path.join(base, "primary"), os.path.join(base, "replica")
    keyed.insert_if_absent(change_scores(spark, tables_dir), primary, ["idx"], order=["ts"])
    stored = keyed.read(spark, primary)
    keyed.replicate(stored, replica, ["idx"])
    keyed.replicate(stored, replica, ["idx"])
    return keyed.read(spark, replica)


# ---------------------------------------------------------------- streaming
WINDOW, SLIDE, LATENESS = "30 minutes", "15 minutes", "30 minutes"


def stream_windows(spark: SparkSession, source: str, target: str, checkpoint: str, route: str | None, models: DataFrame, pattern: str | None = None, files_per_batch: int | None = None) -> None:
    """Score the change-log stream in sliding event-time windows, emitting each window when it closes.

    Windows of 30 minutes slide by 15; the watermark closes a window 30
    minutes after its end. Every shot is scored in the earlier of its two
    windows and inserted once into ``target``.
    """
    msgs = read_stream(spark, source, S.CHANGES_SCHEMA, pattern, files_per_batch)
    rows = changes.decode_changes(msgs).where(F.col("idx").isNotNull() & F.col("ts").isNotNull())
    rows = rows.withWatermark("ts", LATENESS)
    packed = F.struct("msg_offset", *[F.col(c) for c in S.SHOT_COLUMNS])
    closed = rows.groupBy(F.window("ts", WINDOW, SLIDE).alias("w")).agg(F.collect_list(packed).alias("shots"))

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        flat = batch.select(F.col("w.start").alias("window_start"), F.explode("shots").alias("s")).select("window_start", "s.*")
        earlier = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 900) * 900 - 900)
        own = flat.where(F.col("window_start") == earlier).select("idx").distinct()
        # a shot counts once, as its newest message has it, and every shot of a window takes part in its scores
        newest = flat.groupBy("idx").agg(F.max_by(F.struct(*S.SHOT_COLUMNS), "msg_offset").alias("shot")).select("shot.*")
        scored = score_frame(newest, route, models)
        if scored is not None:
            scored = scored.join(own, "idx", "left_semi")
            keyed.insert_if_absent(scored, target, ["idx"], order=["ts"], batch=(checkpoint, batch_id))

    run_available(closed.writeStream.outputMode("append").foreachBatch(score_batch), checkpoint)


def stream_score_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the windowed scoring stream over the change log and return the stored results."""
    base = workspace.new_folder(spark, "stream-windows")
    target, ckpt = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    stream_windows(spark, tables_dir, target, ckpt, current_route(spark, tables_dir), tables.read_models(spark, tables_dir), pattern="shot_changes*.parquet")
    parts = keyed.read(spark, target)
    return parts if parts is not None else spark.createDataFrame([], RESULT_SCHEMA)
