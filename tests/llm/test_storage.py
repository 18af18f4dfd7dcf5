"""Intermediate tables: texts reach Python in small batches, and only while a table is stored."""

import pyarrow as pa
from pyspark.sql import functions as F

from shotline.llm import storage


def test_long_texts_are_stored_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": pa.array([batch.nbytes])})

    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    texts = spark.range(0, 1200, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    found = [row["bytes"] for row in storage.stored(texts.mapInArrow(sizes, "bytes long"), "sizes").collect()]
    assert sum(found) >= 12_000_000 and max(found) < storage.BATCH_BYTES + 100_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
