"""The corpus jobs: each applies one operator to the whole ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shotline.llm import boilerplate, contamination, identity, infilling, neighbours, packing, privacy, ranking, sequences, sharding, similarity, toxicity
from shotline.llm.tokens import read_definition
from shotline.sources.tables import read_table, table_path


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, table_path(tables, "documents"))


def _tokenizer() -> str:
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as token files and describe every document as read back from them."""
    return sequences.read_documents(sequences.write_sequences(_documents(spark, tables), _tokenizer(), end_id=2))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Place every piece of every document in a sequence of 2,048 tokens."""
    return packing.pack(packing.token_pieces(_documents(spark, tables), _tokenizer(), end_id=0))


def mixed_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Deal all documents out to 24 shards with the same source mixture and row counts one apart at most."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    rows = _documents(spark, tables).select("doc_id", "source", size.alias("size"), checksum.alias("text_crc32"))
    dealt = sharding.interleaved_shards(rows, 24, "source", "doc_id")
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def duplicate_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are copies of another one, and which copy stays."""
    return identity.same_texts(_documents(spark, tables)).withColumnsRenamed({"key": "doc_id", "keep": "keep_id"})


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Count and locate the personal data in every document."""
    found = privacy.personal_data(_documents(spark, tables).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(kind.name) for kind in privacy.BASE),
        F.sha2(privacy.span_list(F.col("base_spans")), 256).alias("base_sha256"),
        privacy.span_list(F.concat("base_spans", "more_spans")).alias("spans"),
    )


def lines_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Take the lines that ten sources or more share out of every document."""
    return boilerplate.remove_boilerplate(_documents(spark, tables)).select("doc_id", "n_lines", "n_removed", "text")


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Find passages of ten benchmark words in every document."""
    benchmark = read_table(spark, table_path(tables, "benchmark"))
    found = contamination.contaminated_documents(_documents(spark, tables), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_lexicon(spark: SparkSession, tables: str) -> toxicity.Lexicon:
    """Learn from the labelled documents, without the quarter that is held out for tests."""
    labels = read_table(spark, table_path(tables, "labels")).where(~held_out_labels())
    return toxicity.learn(_documents(spark, tables), labels)


def held_out_labels() -> Column:
    """The quarter of all documents whose labels only serve tests."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for toxicity."""
    score = toxicity.toxicity_score(toxicity_lexicon(spark, tables))
    scored = _documents(spark, tables).select("doc_id", held_out_labels().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents whose four-word shingles overlap by 85 percent or more."""
    return similarity.similar_groups(_documents(spark, tables), size=4, percent=85)


def middle_filling(spark: SparkSession, tables: str) -> DataFrame:
    """Make fill-in-the-middle training texts and rebuild every document from its own."""
    made = infilling.fill_in_middle(_documents(spark, tables))
    back = infilling.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return ranking.rank_documents(_documents(spark, tables), read_table(spark, table_path(tables, "benchmark")))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = read_table(spark, table_path(tables, "embeddings"))
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
