"""The corpus operators against plain Python on small invented rows."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shotline.llm import attention, contamination, identity, packing, privacy, sequences, sharding, similarity, toxicity
from shotline.llm.tokens import encoder


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def ids_of(tokenizer, text):
    return encoder(tokenizer).tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("hashed", [F.xxhash64, lambda block: F.pmod(F.xxhash64(block), F.lit(2))])
def test_equal_texts_share_a_name_even_when_block_hashes_collide(odd_docs, odd_texts, hashed):
    groups = defaultdict(list)
    for key, text in odd_texts:
        groups[lower(text)].append(key)
    found = identity.same_texts(odd_docs, block_bytes=16, hashed=hashed).collect()
    assert len(found) == len(odd_texts)
    assert sum(row["kept"] for row in found) == len(groups)
    sizes = {key: (len(keys), max((k for k in keys if k is not None), default=None)) for keys in groups.values() for key in keys}
    assert {row["key"]: (row["group_size"], row["keep"]) for row in found} == sizes


def test_token_files_give_every_text_back(odd_docs, odd_texts, tokenizer):
    files = sequences.write_sequences(odd_docs, tokenizer, end_id=2, length=64)
    found = sequences.read_documents(files).orderBy("start").collect()
    wanted = Counter((k, zlib.crc32(np.array([*ids_of(tokenizer, t), 2], "<u4"))) for k, t in odd_texts)
    assert Counter((row["doc_id"], row["ids_crc32"]) for row in found) == wanted
    assert [row["start"] for row in found] == np.cumsum([0, *(row["n_tokens"] for row in found[:-1])]).tolist()
    first = sequences.SequenceFile(files.first()["uri"])
    ids, mask = first[0]
    assert len(ids) == len(mask) == 64


def test_packing_places_every_piece_once_and_wastes_little(odd_docs, tokenizer):
    pieces = packing.pack(packing.token_pieces(odd_docs, tokenizer, end_id=0, capacity=128), 128).collect()
    rows = defaultdict(list)
    for row in pieces:
        rows[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in rows.values():
        places.sort()
        assert [at for at, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()
        assert sum(n for _, n in places) <= 128
    assert len(rows) <= -(-sum(row["length"] for row in pieces) // 128) + 1


def test_shards_have_equal_sizes_and_the_mixture(spark):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "small").alias("source"))
    found = sharding.interleaved_shards(rows, 8, "source", "doc_id").collect()
    shards = defaultdict(list)
    for row in found:
        shards[row["shard"]].append(row)
    assert len(found) == 1000 and {len(x) for x in shards.values()} == {125}
    for members in shards.values():
        assert sorted(x["slot"] for x in members) == list(range(125))
        assert abs(sum(x["source"] == "big" for x in members) - 87.5) <= 2


def test_slots_stay_right_beyond_32_bits(spark):
    # the last shard's number times the row count is over 2 ** 31
    rows = spark.range(50_000).select(F.col("id").alias("doc_id"), F.lit("one").alias("source"))
    found = sharding.interleaved_shards(rows, 50_000, "source", "doc_id")
    assert found.agg(F.count_distinct("shard"), F.min("slot"), F.max("slot")).first()[:] == (50_000, 0, 0)


def test_personal_data_spans(spark):
    # invented addresses and numbers
    text = "é ann@a.example.org 1.2.3.4 999.1.1.1 card 4111 1111 1111 1111 +1 (555) 010-9999. GB82 WEST 1234 5698 7654 32"
    row = privacy.personal_data(spark.createDataFrame([(text,), (None,)], "text string")).collect()
    assert [text[s["start"] : s["end"]] for s in row[0]["base_spans"]] == ["ann@a.example.org", "1.2.3.4", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert [s["kind"] for s in row[0]["more_spans"]] == ["iban"]
    assert row[1]["base_spans"] == row[1]["more_spans"] == []


def test_account_numbers_end_where_their_country_says(spark):
    # published sample numbers, in invented sentences
    belgian, austrian, british = "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "GB82WEST12345698765432"
    texts = [f"{belgian} BIC", f"to {belgian} {austrian} 2024 or {british} NOW", "BE68 5390 0754 7035 BIC"]
    rows = privacy.personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")).orderBy("n").collect()
    found = [[row["text"][s["start"] : s["end"]] for s in row["more_spans"]] for row in rows]
    assert found == [[belgian], [belgian, austrian, british], []]


@pytest.mark.parametrize("per_pass", [100, 1])
def test_benchmark_passages(spark, per_pass):
    docs = spark.createDataFrame([(1, "x A b C d y"), (2, "a b x c d"), (3, None), (4, "q r")], "doc_id long, text string")
    tests = spark.createDataFrame([(1, "a b c d"), (2, "b c d y z"), (3, "Q, r"), (4, None)], "item_id long, text string")
    found = contamination.contaminated_documents(docs, tests, size=4, items_per_pass=per_pass).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in found] == [(6, 5, ["1", "2"]), (5, 0, []), (0, 0, []), (2, 2, ["3"])]
    near = contamination.contaminated_documents(docs, tests, size=4, slop=1).where("doc_id = 2").first()
    assert near["items"] == ["1"]


def test_short_benchmark_items_end_with_their_own_words(spark):
    docs = spark.createDataFrame([(1, "so a b it is"), (2, "b c d e f")], "doc_id long, text string")
    tests = spark.createDataFrame([(1, "a b"), (2, "c d e f g")], "item_id long, text string").coalesce(1)
    found = contamination.contaminated_documents(docs, tests, size=4).orderBy("doc_id").collect()
    assert [(r["n_hit"], r["items"]) for r in found] == [(2, ["1"]), (4, ["2"])]


def test_similar_groups_match_all_pairs(odd_docs, odd_texts):
    sets = []
    for key, text in odd_texts:
        words = lower(text).split()
        sets.append((key, {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    names = {g: min((k for (k, _), h in zip(sets, group) if h == g and k is not None), default=None) for g in group}
    wanted = Counter((key, len(s), names[g]) for (key, s), g in zip(sets, group))
    assert Counter(tuple(row) for row in similarity.similar_groups(odd_docs).collect()) == wanted


def test_disguised_words_are_found():
    # an invented insult
    lexicon = toxicity.Lexicon({" grumpf": 5.0, " grumpf fish": -5.0})
    total = lambda text: lexicon.features(toxicity.fold(text), lexicon.automaton())[0]
    assert total("You GRUMPF!") == total("you grumрf") > 0
    assert total("a grumpf fish") == total("") == total("ungrumpf") == 0


def test_attention_gradient_and_windows():
    random = np.random.default_rng(1)
    ids, bounds = random.integers(0, 20, 90), np.array([0, 0, 70, 90])
    made = attention.windows(ids, bounds, 21)
    assert Counter(made.targets[made.scored].tolist()) == Counter(ids.tolist())
    model = attention.Model(22)
    model.w = {k: v.astype(np.float64) for k, v in model.w.items()}
    model.experts = random.dirichlet(np.ones(22), attention.EXPERTS).T
    loss = lambda: -np.log(model.explain(made, slice(None))[1]).mean()
    _, _, chosen, share, kept = model.explain(made, slice(None))
    slopes = model.gradient(chosen, share, kept)
    for name in ("query", "value", "mix", "choose"):
        value, slope = model.w[name], slopes[name][1, 2]
        value[1, 2] += 1e-5
        up = loss()
        value[1, 2] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(slope, rel=1e-2, abs=1e-6)
        value[1, 2] += 1e-5


def test_empty_tables(spark, tokenizer):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert identity.same_texts(none).count() == 0
    assert similarity.similar_groups(none).count() == 0
    assert packing.pack(packing.token_pieces(none, tokenizer, end_id=0)).count() == 0
    assert sequences.read_documents(sequences.write_sequences(none, tokenizer, end_id=2)).count() == 0
