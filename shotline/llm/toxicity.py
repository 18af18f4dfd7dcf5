"""Toxicity by a weighted lexicon.

Texts are folded first, so that disguised spellings read alike: look-alike
letters of other scripts become Latin ones, digits and signs used as letters
become those letters. One Aho-Corasick automaton then finds all terms of the
lexicon in one pass. A term is the beginning of a word, so it covers the
word's endings. The sum of the matched weights is set against the length of
the text and turned into a probability.

Lexicon, exception phrases and the last step are learned from labelled texts.
An exception phrase is a term with its next word that clean texts use as
well; it takes the term's weight back.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shotline.llm.folding import lower_ascii
from shotline.sources.workspace import ship_package

LABELLED_ROWS = 20_000
STEM = range(4, 9)

# Cyrillic and Greek letters that look like Latin ones, and the Latin letters
_ALIKE = str.maketrans("аеорсухіјѕԁһкмтвнαορνικτυχ", "aeopcyxijsdhkmtbhaopviktux")
# signs that stand for letters
_SIGNS = "013457@$"
_LEET = str.maketrans(_SIGNS, "oieastas")
_WORD = re.compile(r"[\w@$]+")


def _latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def fold(text: str) -> str:
    """A text's words in lower case with one blank before each, disguises removed."""
    text = text.lower()
    if not text.isascii() and not _latin(text):
        text = text.translate(_ALIKE)
    words = _WORD.findall(text)
    if any(sign in text for sign in _SIGNS):
        # signs are letters only beside letters; numbers stay as they are
        words = [w if w.isalpha() or w.isdigit() else w.translate(_LEET) for w in words]
    return f" {' '.join(words)} "


@dataclass(frozen=True)
class Lexicon:
    """Terms and exception phrases with their weights, and the weights of the last step."""

    terms: dict[str, float] = field(default_factory=dict)
    scale: tuple[float, float, float] = (-4.0, 1.0, 1.0)

    def automaton(self):
        import ahocorasick

        made = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            made.add_word(term, weight)
        if self.terms:
            made.make_automaton()
        return made

    def features(self, folded: str, automaton) -> tuple[float, float]:
        """Matched weight in all, and matched weight per 100 words."""
        total = max(0.0, sum(weight for _, weight in automaton.iter(folded))) if self.terms else 0.0
        return math.log1p(total), math.log1p(100 * total / (folded.count(" ") + 10))

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale[0] + features @ np.array(self.scale[1:]))))


def _stems(folded: str) -> set[str]:
    words = set(folded.split())
    return {f" {w[:n]}" for w in words for n in STEM if len(w) >= n} | {f" {w} " for w in words if len(w) < STEM[0]}


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    clean, toxic = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            (toxic if label else clean).update(_stems(fold(text or "")))
    terms = list(toxic)
    yield pa.record_batch({"term": pa.array(terms, pa.string()), "toxic": pa.array([toxic[t] for t in terms], pa.int64()), "clean": pa.array([clean[t] for t in terms], pa.int64())})
    rest = [t for t in clean if t not in toxic]
    yield pa.record_batch({"term": pa.array(rest, pa.string()), "toxic": pa.array(np.zeros(len(rest), np.int64)), "clean": pa.array([clean[t] for t in rest], pa.int64())})


def _chosen(counts: list, toxic: int, clean: int) -> dict[str, float]:
    """Weights of the terms that tell toxic texts: log odds, the shortest beginning of those that say the same."""
    weights: dict[str, float] = {}
    for term, bad, good in sorted(counts, key=lambda x: len(x[0])):
        weight = math.log((bad + 0.5) / (toxic + 1)) - math.log((good + 0.5) / (clean + 1))
        if all(weights.get(term[:n], -9.0) < weight - 1 for n in range(2, len(term))):
            weights[term] = weight
    return weights


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = LABELLED_ROWS) -> Lexicon:
    """Learn a lexicon from at most ``rows`` labelled texts, equal texts counting once.

    Half of them yield the terms, the other half the exception phrases and the
    last step. Without toxic or without clean texts the lexicon is empty.
    """
    ship_package(docs.sparkSession)
    chosen = labels.where(F.col(label).isNotNull()).select(F.col(key), F.col(label).cast("int").alias("__label"))
    chosen = chosen.orderBy(F.xxhash64(key), key).limit(rows)
    texts = docs.select(key, F.col(text).alias("__text")).join(F.broadcast(chosen), key)
    texts = texts.groupBy(F.xxhash64(lower_ascii(F.col("__text"))).alias("same")).agg(F.first("__text").alias("text"), F.max("__label").alias("label"))
    # copies with few changes would make each of their words a term: texts that begin alike go to the same half
    half = F.pmod(F.xxhash64(F.substring("text", 1, 20)), F.lit(2))
    texts = texts.select("text", "label", half.alias("half")).persist()
    sizes = {x["label"]: x["count"] for x in texts.where("half = 0").groupBy("label").count().collect()}
    counts = texts.where("half = 0").select("text", "label").mapInArrow(_count_stems, "term string, toxic long, clean long")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    least = max(3, sizes.get(1, 0) // 200)
    counts = counts.where((F.col("toxic") >= least) & (F.col("toxic") * sizes.get(0, 0) > 8 * F.col("clean") * sizes.get(1, 0))).collect()
    lexicon = Lexicon(_chosen([tuple(x) for x in counts], sizes.get(1, 0), sizes.get(0, 0)))
    lexicon = _tuned(lexicon, texts.where("half = 1").select("text", "label"))
    texts.unpersist()
    return lexicon


def _tuned(lexicon: Lexicon, texts: DataFrame) -> Lexicon:
    """Add exception phrases and fit the last step by logistic regression."""
    terms = sorted(lexicon.terms, key=len, reverse=True)
    if not terms:
        return lexicon
    phrase = re.compile(f"(?=({'|'.join(map(re.escape, terms))})(\\w* \\w+))")

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [({(m[1], m[1] + m[2]) for m in phrase.finditer(fold(t or ""))}, y) for t, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            flat = [(a, b, y) for pairs, y in found for a, b in pairs]
            yield pa.record_batch([pa.array([x[i] for x in flat], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int64()))], ["term", "phrase", "label"])

    used = texts.mapInArrow(phrases, "term string, phrase string, label long").groupBy("term", "phrase").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    used = used.where("n >= 5 AND toxic < 0.2 * n").collect()
    lexicon = Lexicon(lexicon.terms | {x["phrase"]: -lexicon.terms[x["term"]] for x in used})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            values = np.array([lexicon.features(fold(t or ""), automaton) for t in batch.column(0).to_pylist()]).reshape(-1, 2)
            yield pa.record_batch([pa.array(values[:, 0]), pa.array(values[:, 1]), batch.column(1)], ["total", "density", "label"])

    data = np.array([tuple(x) for x in texts.mapInArrow(measure, "total double, density double, label int").collect()], float).reshape(-1, 3)
    return Lexicon(lexicon.terms, _logistic(data[:, :2], data[:, 2]) if 0 < data[:, 2].sum() < len(data) else lexicon.scale)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Newton's method with a small ridge."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * w
        w = w + np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(3), slope)
        if abs(slope).max() < 1e-6 * len(x):
            break
    return tuple(w.tolist())


def toxicity_score(lexicon: Lexicon) -> Callable[[Column], Column]:
    """A column function that gives texts a score from 0 to 1; a null text counts as empty."""

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = lexicon.automaton()
        for batch in texts:
            values = np.array([lexicon.features(fold(t.as_py() or ""), automaton) for t in batch]).reshape(-1, 2)
            yield pa.array(lexicon.score(values))

    return F.arrow_udf(score, "double")
