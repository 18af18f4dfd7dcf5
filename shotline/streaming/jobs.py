"""Streaming jobs: keep the shot and weight tables current, and pass each shot to scoring once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shotline import schema as S
from shotline.operators import changes, clean, weights
from shotline.sources import keyed
from shotline.streaming.sources import read_stream, run_available

# Spark also drops rows exactly at the watermark; shot times are whole seconds
LATENESS = "30 minutes 1 second"


def stream_clean_shots(spark: SparkSession, source: str, target: str, checkpoint: str, pattern: str | None = None, files_per_batch: int | None = None) -> None:
    """Upsert every micro-batch of landed pulls into the cleaned table at ``target``.

    Newer landings win by (landed_at, _id), and the table remembers the last
    batch of each checkpoint, so replays and restarts leave it unchanged.
    """
    rows = clean.drop_header_echo(read_stream(spark, source, S.LANDED_SCHEMA, pattern, files_per_batch))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        keyed.upsert(clean.versioned_shots(batch), target, key=["shot_key"], order=clean.VERSION_COLS, batch=(checkpoint, batch_id))

    run_available(rows.writeStream.foreachBatch(upsert_batch), checkpoint)


def stream_clean_weights(spark: SparkSession, source: str, target: str, checkpoint: str, pattern: str | None = None, files_per_batch: int | None = None) -> None:
    """Upsert every micro-batch of point pulls into the weight table at ``target``.

    A point's weight and tare can come in different pulls, in either order:
    the later one completes the row and blanks nothing.
    """
    points = read_stream(spark, source, S.WEIGHT_POINTS_SCHEMA, pattern, files_per_batch)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        keyed.upsert(weights.pivot_fields(batch), target, key=["measurement", "time"], complete=True, batch=(checkpoint, batch_id))

    run_available(points.writeStream.foreachBatch(upsert_batch), checkpoint)


def stream_score_once(spark: SparkSession, source: str, target: str, checkpoint: str, pattern: str | None = None, files_per_batch: int | None = None, lateness: str = LATENESS) -> None:
    """Insert into ``target`` every shot the first time a message for it arrives on time.

    The watermark (newest shot time minus ``lateness``) drops late messages;
    redelivered offsets inside the watermark are dropped as duplicates, and the
    sink inserts an idx only when no earlier batch stored it.
    """
    msgs = read_stream(spark, source, S.CHANGES_SCHEMA, pattern, files_per_batch)
    shots = changes.decode_changes(msgs).select("msg_offset", "idx", "ts").where(F.col("idx").isNotNull())
    on_time = shots.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["msg_offset"])

    def insert_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("idx", "ts", F.col("msg_offset").alias("first_offset"))
        keyed.insert_if_absent(rows, target, ["idx"], order=["first_offset"], batch=(checkpoint, batch_id))

    run_available(on_time.writeStream.foreachBatch(insert_batch), checkpoint)


def read_scored(spark: SparkSession, target: str) -> DataFrame:
    parts = keyed.read(spark, target)
    if parts is None:
        return spark.createDataFrame([], "idx bigint, ts timestamp, first_offset bigint")
    return parts.select("idx", "ts", "first_offset")
