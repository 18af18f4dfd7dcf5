"""The stages drop exactly the rows that they reject, whatever the ids of the documents are."""

import os
from collections import Counter

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string"


def kept(docs):
    return Counter(tuple(row) for row in docs.collect())


def test_one_of_each_text_stays(spark):
    # invented rows: a repeated row, one id on two texts, and rows without an id
    rows = [(1, "same"), (1, "same"), (2, "twice"), (3, "TWICE"), (2, "other"), (None, "no id"), (None, "no id"), (None, "single"), (4, "with id"), (None, "with id")]
    found = kept(pipeline.drop_copies(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), ""))
    assert found == Counter([(1, "same"), (3, "TWICE"), (2, "other"), (None, "no id"), (None, "single"), (4, "with id")])


def test_one_of_each_group_of_near_copies_stays(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    near = lambda name: text(name) + " more"
    # invented rows: near copies with one id, with two, and without
    rows = [(1, text("a")), (1, near("a")), (2, text("b")), (3, near("b")), (3, text("c")), (None, text("d")), (None, near("d")), (5, None)]
    found = kept(pipeline.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), ""))
    groups = Counter((key, text and text.split()[0]) for key, text in found.elements())
    assert groups == Counter([(1, "a0"), (2, "b0"), (3, "c0"), (None, "d0"), (5, None)])


def test_only_rows_with_a_benchmark_passage_go(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(10))
    spark.createDataFrame([("1", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    # invented rows: one id on a clean text and on one with the passage, and rows without an id
    rows = [(1, f"so {passage}"), (1, "clean"), (None, passage), (None, "clean too")]
    found = kept(pipeline.drop_benchmark_passages(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)))
    assert found == Counter([(1, "clean"), (None, "clean too")])


def test_a_run_ends_in_packed_pieces_and_leaves_only_its_result(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr("shotline.sources.workspace.checkpoint_root", lambda _: str(tmp_path))
    packed = pipeline.run(spark, sf001)
    pieces = packed.select("doc_id", "piece").collect()
    assert len(pieces) == len(set(pieces)) > 0
    left = {path.name.rsplit("-", 1)[0] for path in (tmp_path / "shotline").iterdir()}
    assert left - {"package"} == {"packing"}


def test_toxic_documents_go(spark):
    # the smaller tables have too few toxic texts to learn from
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    left = {row["doc_id"] for row in pipeline.drop_toxic(spark, docs, tables).select("doc_id").collect()}
    toxic, clean = ({row["doc_id"] for row in labels.where(f"toxic = {x}").collect()} for x in (1, 0))
    assert len(left & toxic) < 0.2 * len(toxic) and len(left & clean) > 0.9 * len(clean)
