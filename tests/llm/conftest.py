import os

import pytest

from shotline.llm.tokens import read_definition


@pytest.fixture(scope="session")
def tokenizer():
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="session")
def odd_texts():
    """Invented rows: nulls, blanks, repeated rows, near copies, and a long text."""
    base = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", "  ", "Ab", "aB", "É x", "é x", base, base + " more", base.replace("word30", "other"), "x y z", "long " * 9000, "~ a~b <|endoftext|> 3.4's"]
    return [(i, t) for i, t in enumerate(texts)] + [(7, base), (None, "no key")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [(k, t, 1, "x") for k, t in odd_texts]
    # columns named like those that the operators add
    return spark.createDataFrame(rows, "doc_id long, text string, shard int, score string").repartition(3)
