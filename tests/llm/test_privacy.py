"""Personal data against Python's own matcher, on random and very long texts."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from shotline.llm import privacy, queries

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def good(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(x) <= 255 for x in match.split(".")),
        "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def expected(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text or "") if good(kind, m[0])]


@pytest.fixture(scope="module")
def texts(odd_texts):
    """Invented texts: addresses and numbers, whole and in pieces, in random order."""
    draw = random.Random(4)
    bits = ["a.b@c.de", "@", "x@y", "1.2.3.4", "300.1.2.3", ".", "5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+", "-", " ", " ", "é", "😀", "mail", "card ", "\n", "0"]
    return [text for _, text in odd_texts] + ["".join(draw.choices(bits, k=draw.randint(1, 25))) for _ in range(1500)]


def test_base_spans_equal_those_of_a_plain_matcher(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["base_spans"]] for r in privacy.personal_data(rows).collect()}
    assert found == {i: expected(text) for i, text in enumerate(texts)}


def test_a_span_stands_where_its_match_is_and_not_where_its_string_comes_first(spark):
    # invented numbers: the same string stands inside a longer word first
    text = "A123-45-6789 social security 123-45-6789, 123-45-6789"
    (row,) = privacy.personal_data(spark.createDataFrame([(text,)], "text string")).collect()
    assert [(s["kind"], s["start"]) for s in row["more_spans"]] == [("ssn", 29), ("ssn", 42)]


def test_time_grows_with_the_length_of_a_text(spark):
    text = "".join(f"user{i}@mail.example.org, " for i in range(100_000))
    start = time.time()
    found = privacy.personal_data(spark.createDataFrame([(text,)], "text string")).select(F.size("base_spans"), F.element_at("base_spans", -1)["end"]).first()
    assert tuple(found) == (100_000, len(text) - 2)
    assert time.time() - start < 60


def test_the_job_counts_and_names_spans(spark, texts, tmp_path):
    spark.createDataFrame(list(enumerate(texts[:200])), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for row in queries.personal_data(spark, str(tmp_path)).collect():
        spans = expected(texts[row["doc_id"]])
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [sum(k == kind for k, _, _ in spans) for kind in PATTERNS]
        assert row["spans"].startswith(",".join(f"{k}:{a}:{b}" for k, a, b in spans))
