"""Change-log replay, the model registry and scoring with stored models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from shotline import schema as S
from shotline.operators import changes, clean, detect, registry
from shotline.plans.shots import landed, shots
from shotline.plans.sqlparts import CLEAN_SHOTS_SQL, SHOT_LABELS_SQL, decimal_sql, digits_sql
from shotline.sources import sinks, tables, workspace

log = logging.getLogger(__name__)


# ------------------------------------------------------------ change log
def replay_changes(spark: SparkSession, tables_dir: str, count_skipped: bool = True) -> DataFrame:
    """Replay the whole change-log topic (earliest to latest) as typed shot rows; skipped messages are counted."""
    msgs = tables.read_changes(spark, tables_dir)
    if count_skipped:
        for r in changes.skipped_counts(msgs).collect():
            log.info("change log: skipped %d messages (%s)", r["count"], r["reason"])
    return changes.decode_changes(msgs)


def decode_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed shot rows of every usable change message."""
    return replay_changes(spark, tables_dir).select(*changes.DECODED_COLUMNS)


def _decode_sql() -> str:
    doc = "json_extract_string(message, '$.payload')"
    fields = ", ".join(
        f"json_extract_string(p, '$.fullDocument.{src}') AS {dst}" for src, dst in S.SOURCE_FIELDS.items()
    )
    typed = ", ".join(
        [digits_sql("idx") + " AS idx", "machine", "product", "product_info", digits_sql("shot_number") + " AS shot_number",
         "try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS ts"]
        + [decimal_sql(c) + f" AS {c}" for c in S.SENSORS]
    )
    return f"""
WITH m AS (SELECT msg_offset, CASE WHEN json_valid(message) THEN {doc} END AS p FROM shot_changes),
d AS (SELECT msg_offset, json_extract_string(p, '$.fullDocument._id."$oid"') AS oid, {fields}
      FROM m WHERE p IS NOT NULL AND json_valid(p) AND json_extract(p, '$.fullDocument') IS NOT NULL
        AND json_type(json_extract(p, '$.fullDocument')) = 'OBJECT')
SELECT msg_offset, oid, {typed} FROM d WHERE idx IS DISTINCT FROM 'idx'
"""


DECODE_CHANGES_SQL = _decode_sql()


# -------------------------------------------------------------- registry
def latest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest registered version of each model name."""
    return registry.latest_model(tables.read_models(spark, tables_dir)).select("model_name", "model_id", "version", "inserted_time")


LATEST_MODEL_SQL = """
SELECT model_name, model_id, version, inserted_time FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version DESC, inserted_time DESC NULLS LAST, model_id DESC) AS r
  FROM model_versions) WHERE r = 1
"""


def publish_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the newest autoencoder again as a new version in a registry snapshot and return the registry."""
    models = tables.read_models(spark, tables_dir)
    params = registry.load_params(models, "autoencoder")
    target = workspace.new_folder(spark, "registry")
    if params is not None:
        registry.publish_model(models, target, "autoencoder", params)
    snap = sinks.read_snapshot(spark, target, S.MODEL_SCHEMA)
    return snap if snap is not None else models


# --------------------------------------------------------------- scoring
def _one_class_scores(spark: SparkSession, tables_dir: str) -> DataFrame | None:
    params = registry.load_params(tables.read_models(spark, tables_dir), "ocsvm")
    if params is None:
        return None
    return detect.score_one_class(shots(spark, tables_dir), params)


def score_one_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shots scored with the newest one-class boundary; negative decision values are anomalies."""
    out = _one_class_scores(spark, tables_dir)
    if out is None:
        return spark.createDataFrame([], "idx bigint, ts timestamp, decision double, anomaly boolean")
    return out


LATEST_OCSVM_SQL = "(" + LATEST_MODEL_SQL.replace("SELECT model_name, model_id, version, inserted_time FROM (", "SELECT * FROM (", 1) + ")"
SCORE_ONE_CLASS_SQL = f"""
WITH shots AS ({CLEAN_SHOTS_SQL}),
m AS (SELECT params FROM {LATEST_OCSVM_SQL} WHERE model_name = 'ocsvm'),
sv AS (SELECT params['support_vectors'][2 * i - 1] AS a, params['support_vectors'][2 * i] AS b, params['dual_coef'][i] AS c,
              params['gamma'][1] AS g, params['intercept'][1] AS b0
       FROM m, range(1, len(params['dual_coef']) + 1) AS r(i))
SELECT idx, ts, sum(c * exp(-g * ((cycle_time - a) ^ 2 + (cushion_position - b) ^ 2))) + any_value(b0) AS decision,
       sum(c * exp(-g * ((cycle_time - a) ^ 2 + (cushion_position - b) ^ 2))) + any_value(b0) < 0 AS anomaly
FROM shots, sv WHERE cycle_time IS NOT NULL AND cushion_position IS NOT NULL GROUP BY idx, ts
"""


def labelled_one_class(spark: SparkSession, tables_dir: str) -> DataFrame | None:
    scores = _one_class_scores(spark, tables_dir)
    if scores is None:
        return None
    labels = clean.shot_labels(landed(spark, tables_dir))
    return scores.join(labels, "idx").withColumn("prediction", F.col("anomaly").cast("int"))


def confusion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and rates of the one-class flags against reject-mark labels."""
    rows = labelled_one_class(spark, tables_dir)
    if rows is None:
        rows = spark.createDataFrame([], "label int, prediction int")
    return detect.confusion_report(rows).select("tn", "fp", "fn", "tp", "precision", "recall", "specificity", "g_mean")


CONFUSION_REPORT_SQL = f"""
WITH s AS ({SCORE_ONE_CLASS_SQL}), l AS ({SHOT_LABELS_SQL}),
c AS (SELECT count(*) FILTER (WHERE label = 0 AND NOT anomaly) AS tn, count(*) FILTER (WHERE label = 0 AND anomaly) AS fp,
             count(*) FILTER (WHERE label = 1 AND NOT anomaly) AS fn, count(*) FILTER (WHERE label = 1 AND anomaly) AS tp
      FROM s JOIN l USING (idx))
SELECT tn, fp, fn, tp,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
  CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity,
  sqrt((CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END) * (CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END)) AS g_mean
FROM c
"""


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the one-class flag (as a 0/1 score) against reject-mark labels."""
    rows = labelled_one_class(spark, tables_dir)
    if rows is None:
        rows = spark.createDataFrame([], "label int, prediction int")
    return detect.roc_auc(rows.withColumn("score", F.col("prediction")), score="score")


ROC_AUC_SQL = f"""
WITH s AS ({SCORE_ONE_CLASS_SQL}), l AS ({SHOT_LABELS_SQL}),
c AS (SELECT count(*) FILTER (WHERE label = 0 AND NOT anomaly) AS tn, count(*) FILTER (WHERE label = 0 AND anomaly) AS fp,
             count(*) FILTER (WHERE label = 1 AND NOT anomaly) AS fn, count(*) FILTER (WHERE label = 1 AND anomaly) AS tp
      FROM s JOIN l USING (idx))
SELECT CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp * tn + 0.5 * (tp * fp + fn * tn)) / ((tp + fn) * (tn + fp)) END AS auc FROM c
"""


def _reconstruction(spark: SparkSession, tables_dir: str) -> DataFrame | None:
    params = registry.load_params(tables.read_models(spark, tables_dir), "autoencoder")
    if params is None:
        return None
    return detect.score_reconstruction(shots(spark, tables_dir), params, threshold=0.1)


def score_reconstruction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconstruction errors of the newest autoencoder; mean absolute error above 0.1 is an anomaly."""
    out = _reconstruction(spark, tables_dir)
    return out if out is not None else spark.createDataFrame([], detect.RECON_SCHEMA)


def covariance_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window-relative covariance score of the reconstruction errors."""
    rec = score_reconstruction(spark, tables_dir)
    return detect.covariance_score(rec, detect.ERROR_COLUMNS)


def loss_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of the reconstruction loss in 20 equal bins."""
    return detect.loss_distribution(score_reconstruction(spark, tables_dir), "loss_mae", 20)
