"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. ``run`` writes the
result of every stage to the shared folder and reads it again, so a lost
executor never sends the work back to an earlier stage. All stages but the
last return documents with all their columns.

A stage's result still reads its working tables, which are deleted when the
next stage begins. So store the result of a stage before calling another one.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shotline.llm import contamination, identity, packing, queries, similarity, toxicity
from shotline.llm.storage import listed, remove, stored
from shotline.llm.tokens import read_definition
from shotline.sources.tables import read_table, table_path


ROW = "__row"

#: Working tables of the stage that ran last.
_working: list[str] = []


def _stage(function):
    """Delete what the stage before left behind, then run this one."""

    @functools.wraps(function)
    def run(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        remove(spark, _working)
        with listed(_working):
            return function(spark, docs, tables)

    return run


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number of their own each, since ids can be missing or repeated."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    return rows.join(dropped.select(ROW), ROW, "left_anti").drop(ROW)


def _one_of_each(rows: DataFrame, groups: DataFrame, first: Column) -> DataFrame:
    """Keep one row of each ``group``: the one that the aggregate ``first`` of (``doc_id``, row number) picks."""
    members = stored(groups.join(rows.select(ROW, "doc_id"), ROW), "group-members")
    stays = members.groupBy("group").agg(first.alias("first")).select(F.col(f"first.{ROW}").alias(ROW))
    return _without(rows, members.join(stays, ROW, "left_anti"))


@_stage
def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that score below 0.3, by a lexicon learned from the labelled ones."""
    labels = read_table(spark, table_path(tables, "labels")).where(~queries.held_out_labels())
    score = toxicity.toxicity_score(toxicity.learn(docs, labels))
    return docs.where(score("text") < 0.3)


@_stage
def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    rows = _numbered(docs)
    groups = identity.same_texts(rows, key=ROW).where("group_size > 1").select(F.col("key").alias(ROW), F.col("keep").alias("group"))
    return _one_of_each(rows, groups, F.max(F.struct("doc_id", ROW)))


@_stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    rows = _numbered(docs)
    groups = similarity.similar_groups(rows, key=ROW).select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group"))
    return _one_of_each(rows, groups, F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW)))


@_stage
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without any passage of ten words from the benchmark."""
    benchmark = read_table(spark, table_path(tables, "benchmark"))
    rows = _numbered(docs)
    found = contamination.contaminated_documents(rows, benchmark, key=ROW).where("n_hit > 0")
    return _without(rows, found.select(F.col("doc_id").alias(ROW)))


@_stage
def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    tokenizer = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack(packing.token_pieces(docs, tokenizer, end_id=0))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs, results = read_table(spark, table_path(tables, "documents")), []
    for name, stage in STAGES:
        before, results = results, []
        with listed(results):
            docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
        remove(spark, before)
    remove(spark, _working)
    return docs
