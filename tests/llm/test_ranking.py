"""Ranked search against scores worked out document by document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from shotline.llm import ranking


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(docs, items, k):
    held = [(key, Counter(terms(text))) for key, text in docs if terms(text)]
    total, words = len(held), sum(sum(count.values()) for _, count in held)
    frequency = Counter(term for _, count in held for term in count)
    rows = []
    for name, text in items:
        scores = []
        for key, count in held:
            length = 25 + 75 * sum(count.values()) * total // words
            score = 0
            for term in terms(text):
                if count[term]:
                    weight = math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[term] + 1)))
                    score += weight * (1_000_000_000 * count[term] // (1000 * count[term] + 8 * length))
            if score:
                scores.append((-score, key is None, key))
        rows += [(name, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.fixture(scope="module")
def corpus(odd_texts):
    """Invented documents: odd rows, and texts over few words, so that many scores are equal."""
    draw = np.random.default_rng(5)
    made = [" ".join(f"t{min(x, 60)}" for x in draw.zipf(1.3, draw.integers(1, 40))) for _ in range(1500)]
    return odd_texts + [(100 + i, text) for i, text in enumerate(made)] + [(5000 + i, made[i]) for i in range(40)]


ITEMS = [(1, "t1 t2 t3 T1"), (2, "x, y; word7 nowhere"), (3, None), (4, ""), (5, "t60 t59 t58 t1"), (6, "É"), (7, "nowhere at all"), (8, "ab LONG a b")]


@pytest.mark.parametrize("passes", [1, 3])
def test_best_documents_equal_a_search_by_hand(spark, corpus, monkeypatch, passes):
    monkeypatch.setattr(ranking, "SEGMENT_BYTES", 4000)
    docs = spark.createDataFrame([(key, text, 1, 2) for key, text in corpus], "doc_id long, text string, score int, terms int").repartition(4)
    # repeated rows are asked once
    items = spark.createDataFrame([*ITEMS, ITEMS[0]], "item_id long, text string")
    found = ranking.rank_documents(docs, items, k=7, queries_per_pass=-(-len(ITEMS) // passes)).collect()
    assert sorted(map(tuple, found)) == sorted(expected(corpus, ITEMS, 7))


def test_empty_tables_have_no_answers(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.rank_documents(docs.limit(0), items).collect() == []
    assert ranking.rank_documents(docs, items.limit(0)).collect() == []
    assert [tuple(x) for x in ranking.rank_documents(docs, items).collect()] == expected([(1, "a")], [(1, "a")], 10)


def test_reading_stops_before_the_end_of_the_lists():
    members = np.arange(100_000)
    falling = np.arange(100_000, 0, -1)
    found, scores, read = ranking.read_by_impact([(members, falling, 2), (members, falling, 3)], 100_000, k=10, bar=1)
    best = np.argsort(-scores, kind="stable")[:10]
    assert found[best].tolist() == list(range(10)) and scores[best].tolist() == [5 * x for x in falling[:10]]
    assert read < 2_000
