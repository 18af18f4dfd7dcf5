"""Fill-in-the-middle texts against plain Python."""

import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shotline.llm import infilling


def expected(key, text, percent=90):
    """(n, form, output, prefix_chars, middle_chars), worked out unit by unit."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", text, None, None
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


@pytest.fixture(scope="module")
def rows(odd_texts):
    # invented texts with signs beyond the basic plane, near marks, line ends and what means something to a matcher
    extra = ["a\nb\r\n c", "𝒳y 😀 z", "<P", "S> <M", "a <S> b", "$1 \\2 ${x} \\E", ">P<", "Aé" * 40]
    return odd_texts + [(100 + i, text) for i, text in enumerate([*extra * 12, *["word 7. " * 100_000, "x" * 300_000] * 2])]


def test_texts_are_cut_as_worked_out_by_hand_and_come_back(spark, rows):
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, n int, output string").repartition(8)
    made = infilling.fill_in_middle(docs)
    back = made.withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert Counter(row[:6] for row in back) == Counter((k, *expected(k, t)) for k, t in rows)
    assert Counter((row["doc_id"], row["back"]) for row in back) == Counter((k, t or "") for k, t in rows)
    assert {row["form"] for row in back} == {"plain", "psm", "spm"}


def test_no_rows_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.fill_in_middle(empty).collect() == []
