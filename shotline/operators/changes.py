"""Decoding of change-log messages into typed shot rows.

A message is JSON whose ``payload`` field is itself JSON text holding the
operation and, for inserts, the ``fullDocument`` with the source field names.
Both levels are parsed with ``from_json`` against declared schemas; a message
that fails either level, a delete without a document and a header echo are
skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from shotline import schema as S
from shotline.operators.clean import typed_shot_columns

ENVELOPE_SCHEMA = T.StructType([T.StructField("payload", T.StringType())])
_OID = T.StructType([T.StructField("$oid", T.StringType())])
DOCUMENT_SCHEMA = T.StructType([T.StructField("_id", _OID)] + [T.StructField(k, T.StringType()) for k in S.SOURCE_FIELDS])
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("operationType", T.StringType()),
        T.StructField("documentKey", T.StructType([T.StructField("_id", _OID)])),
        T.StructField("fullDocument", DOCUMENT_SCHEMA),
    ]
)

DECODED_COLUMNS = ["msg_offset", "oid"] + S.SHOT_COLUMNS


def parse_messages(msgs: DataFrame) -> DataFrame:
    """Add ``__doc`` (the decoded document or NULL) and ``__reason`` (why a message is unusable)."""
    parsed = msgs.withColumn("__payload", F.from_json(F.col("message"), ENVELOPE_SCHEMA)["payload"])
    parsed = parsed.withColumn("__p", F.from_json(F.col("__payload"), PAYLOAD_SCHEMA))
    doc = F.col("__p")["fullDocument"]
    reason = (
        F.when(F.col("__payload").isNull(), F.lit("bad_envelope"))
        .when(F.col("__p")["operationType"].isNull() & doc.isNull(), F.lit("bad_payload"))
        .when(doc.isNull(), F.lit("no_document"))
        .when(doc["idx"].eqNullSafe(S.HEADER_IDX), F.lit("header_echo"))
    )
    return parsed.withColumn("__doc", doc).withColumn("__reason", reason)


def decode_changes(msgs: DataFrame, keep: tuple = ()) -> DataFrame:
    """One typed shot row per usable message, with its offset and document id (plus ``keep`` columns)."""
    parsed = parse_messages(msgs).where(F.col("__reason").isNull())
    renamed = parsed.select(
        "msg_offset",
        *keep,
        F.col("__doc")["_id"]["$oid"].alias("oid"),
        *[F.col("__doc")[src].alias(dst) for src, dst in S.SOURCE_FIELDS.items()],
    )
    return renamed.select("msg_offset", *keep, "oid", *typed_shot_columns())


def skipped_counts(msgs: DataFrame) -> DataFrame:
    """How many messages were skipped, by reason."""
    return parse_messages(msgs).where(F.col("__reason").isNotNull()).groupBy(F.col("__reason").alias("reason")).count()
