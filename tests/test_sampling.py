"""Split sizes, disjointness and draw rules of the seeded samplers."""

from pyspark.sql import functions as F

from shotline.operators import sample
from shotline.plans import sampling


def test_seeded_rank_is_a_permutation(spark):
    df = spark.range(5000).withColumnRenamed("id", "idx").withColumn("g", (F.col("idx") % 3).cast("int"))
    r = sample.seeded_rank(df, "idx", 7, by=["g"], bits=6).toPandas()
    for g, part in r.groupby("g"):
        assert sorted(part["rank"]) == list(range(1, len(part) + 1))
        assert (part["group_size"] == len(part)).all()


def test_normal_holdout_counts(spark, odd):
    out = sampling.normal_holdout(spark, odd).toPandas()
    assert out["idx"].is_unique
    n0 = (out["label"] == 0).sum()
    train = out[out["split"] == "train"]
    assert len(train) == (50000 if n0 > 50000 else (n0 // 5) * 4)
    assert (train["label"] == 0).all()


def test_normal_holdout_cap(spark):
    df = spark.range(60000).select(F.col("id").alias("idx"), F.lit(0).alias("label"))
    out = sample.normal_holdout(df, max_train=50000)
    assert out.where("split = 'train'").count() == 50000


def test_stratified_split_counts(spark, odd):
    out = sampling.stratified_split(spark, odd).toPandas()
    for _, part in out.groupby("label"):
        assert abs((part["split"] == "test").sum() - 0.3 * len(part)) <= 1


def test_balanced_batches(spark, odd):
    out = sampling.balanced_batches(spark, odd).toPandas()
    assert len(out) == 1600
    assert set(out["step"]) == set(range(50)) and set(out["slot"]) == set(range(32))
    assert (out.loc[out["slot"] < 8, "label"] == 1).all() and (out.loc[out["slot"] >= 8, "label"] == 0).all()
    assert not out.duplicated(["step", "slot"]).any()


def test_balanced_batches_empty_class(spark):
    df = spark.range(100).select(F.col("id").alias("idx"), F.lit(0).alias("label"))
    assert sample.balanced_batches(df).count() == 0
