"""Corpus operators on small hand-made tables; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starlathe.llm import (decontamination, exact_dedup, language, line_dedup, near_dedup, packing, sharding,
                           token_counts, toxicity)
from tests.compare import assert_same

SCHEMA = "doc_id long, text string, lang string, source string, digest string, key string, row string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """A null text, an empty one, a very long one, copies and columns named like the operators' own."""
    texts = [None, "", " \n ", "12 34", prose(1, 40), prose(1, 40), "x" * 200_000, prose(2, 30_000), "a\n" * 3000]
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, None, "d", "k", "r") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_match_sql(spark, odd):
    assert_same(exact_dedup.document_copies(spark, odd), odd, exact_dedup.DOCUMENT_COPIES_SQL)


def test_exact_copies_of_odd_rows(odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in exact_dedup.exact_copies(odd_docs).collect()}
    assert (rows[1]["keep_id"], rows[1]["group_size"], rows[0]["kept"]) == (0, 2, True)  # null and empty are equal
    assert rows[2]["text_sha256"] == hashlib.sha256(b" ").hexdigest() and rows[5]["keep_id"] == 4
    assert exact_dedup.exact_copies(no_docs).count() == 0


def test_a_null_id_does_not_keep_all_copies(spark):
    docs = spark.createDataFrame([(7, "same"), (None, "same"), (5, "same"), (None, "alone")], "doc_id long, text string")
    rows = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_copies(docs).collect()}
    assert rows == {(7, 5, 3, False), (None, 5, 3, False), (5, 5, 3, True), (None, None, 1, True)}


def test_token_counts_at_every_prefix():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        counts = token_counts.PieceCounts(f.read())
    full = Tokenizer.from_file(path)
    size = lambda text: len(full.encode(text, add_special_tokens=False).ids)
    for text in ["", "it's 42 unbelievable words!! don't", "été ½ 日本 x<|endoftext|>y", "a\tb\n\nc"]:
        table = token_counts.PrefixCounts(counts, text)
        assert table.total() == size(text)
        if "<|" not in text:
            assert [table.at(i) for i in range(len(table.text) + 1)] == [size(table.text[:i]) for i in range(len(table.text) + 1)]
        cut = table.whole_pieces_within(4)
        assert table.at(cut) <= 4


def test_cuckoo_filter_never_loses_a_key():
    keys = np.random.default_rng(1).integers(0, 2 ** 63, 5000, dtype=np.uint64)
    own = line_dedup.CuckooFilter.for_keys(1000)  # far too small: the rest overflows
    own.add(keys)
    assert own.holds(keys).all()
    own.remove(keys[:2500])
    assert own.holds(keys[2500:]).all()


def dropped(docs, index):
    return {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in line_dedup.drop_repeated_lines(docs, index).collect()}


def test_repeated_lines_and_their_return(spark, odd_docs, no_docs):
    line = "This Line is repeated and has over forty characters"
    docs = spark.createDataFrame([(i, f"own {i}\n  {line.upper() if i % 2 else line}\t\nshort") for i in range(6)], "doc_id long, text string")
    index = line_dedup.build_index(docs)
    found = dropped(docs, index)
    assert found[5][1] == 0 and all(found[i] == (3, 1, f"own {i}\nshort") for i in range(5))
    fewer = line_dedup.change_index(index, docs.where("doc_id >= 4"), insert=False)
    assert all(n == 0 for _, n, _ in dropped(docs.where("doc_id < 4"), fewer).values())
    again = line_dedup.change_index(fewer, docs.where("doc_id >= 4"), insert=True)
    assert dropped(docs, again) == found
    assert dropped(odd_docs, line_dedup.build_index(odd_docs))[0] == (1, 0, "")
    assert dropped(no_docs, line_dedup.build_index(no_docs)) == {}


def test_shards_are_even_and_numbered_without_gaps(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, prose(i, 5 + i % 90), "en", "hot" if i % 3 else str(i % 7)) for i in range(2000)],
                                 "doc_id long, text string, lang string, source string")
    shards = (sharding.shard_documents(docs, 10).groupBy("shard").agg(
        F.sum("size").alias("size"), F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).collect())
    assert len(shards) == 10 and all(s["n"] == s["slots"] == s["last"] + 1 for s in shards)
    sizes = [s["size"] for s in shards]
    assert max(sizes) - min(sizes) < 0.03 * sum(sizes) / 10 + 600
    assert sharding.shard_documents(odd_docs).where("shard BETWEEN 0 AND 39").count() == 9
    assert sharding.shard_documents(no_docs).count() == 0


def test_language_of_held_out_texts(spark, tiny, odd_docs, no_docs):
    truth = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "lang")
    found = language.predicted_languages(spark, tiny).where("held_out").join(truth, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    model = language.learn_languages(odd_docs)
    rows = {r["doc_id"]: r["p"]["lang"] for r in odd_docs.select("doc_id", language.language_of(spark, model).alias("p")).collect()}
    assert [rows[i] for i in range(5)] == ["und", "und", "und", "und", "en"]
    assert language.learn_languages(no_docs).languages == []


def test_disguised_insults_are_restored_and_scored(spark, odd_docs):
    rng = random.Random(3)
    texts = [(i, prose(i, 30) + (f" you {rng.choice(['idiot', 'moron'])} and idiot moron " if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert toxicity.Restorer(model.characters).text("an 1d10t, so m o r o n") == "an idiot, so moron"
    new = spark.createDataFrame([(1, prose(900, 30) + " 1d10t m0r0n id!ot"), (2, prose(901, 30)), (3, None)], "doc_id long, text string")
    scores = {r[0]: r[1] for r in new.select("doc_id", toxicity.toxicity_of(spark, model)).collect()}
    assert scores[1] >= 0.5 > max(scores[2], scores[3])
    nothing = toxicity.learn_toxicity(odd_docs, docs.limit(0))
    assert odd_docs.where(toxicity.toxicity_of(spark, nothing) < 0.5).count() == 9


# insults written in disguise, made up for the test
DISGUISED = {"a$$": "ass", "sh17": "shit", "m 0 r 0 n": "moron", "stuupid": "stupid", "idiiot": "idiot", "a s s": "ass", "st*pid": "stupid",
             "such a s t u p i d": "such a stupid", "i-d-i-o-t": "idiot", "good book": "good book", "1 2 3 4": "1 2 3 4"}


def test_common_disguises_are_restored(spark):
    text = "such a stupid idiot and a moron with an ass full of shit took a good book so see if you need all of it a day on"
    docs = spark.createDataFrame([(i, text) for i in range(3)], "doc_id long, text string")
    restorer = toxicity.Restorer(toxicity.character_model(docs))
    for written, meant in DISGUISED.items():
        assert toxicity.WORD.sub(lambda m: restorer.word(m[0]), restorer.text(written)) == meant


def test_near_copies_and_odd_rows(spark, odd_docs, no_docs):
    base = prose(5, 300).split()
    edited = [" ".join(base[:i * 20] + ["changed"] + base[i * 20 + 1:]) for i in range(1, 10)]
    rows = [(i, t) for i, t in enumerate([" ".join(base), *edited, *(prose(100 + i, 200) for i in range(10))])]
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == 0 for i in range(10)) and all(found[i] == i for i in range(10, 20))
    odd_found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_copies(odd_docs).collect()}
    assert [odd_found[i] for i in range(6)] == [0, 0, 0, 3, 4, 4] and len(odd_found) == 9
    assert near_dedup.near_copies(no_docs).count() == 0


def test_copies_meet_through_an_original_in_the_middle_of_the_ids(spark):
    base, rng = prose(6, 400).split(), random.Random(6)
    rows = [(20, " ".join(base))]
    for i in [*range(20), *range(21, 41)]:  # each about 0.85 similar to the original, and 0.73 to each other
        changed = set(rng.sample(range(5, 395, 6), 6))
        rows.append((i, " ".join(f"new{i}" if at in changed else word for at, word in enumerate(base))))
    found = near_dedup.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 41 and {r["class_id"] for r in found} == {0}


def test_no_link_is_lost_among_many_texts_of_one_template(spark):
    base, rng = prose(7, 400).split(), random.Random(7)

    def changed(words: list[str], times: int, mark: str) -> list[str]:
        at = set(rng.sample(range(5, 395, 6), times))
        return [mark if i in at else word for i, word in enumerate(words)]

    rows = []
    for i in range(0, 200, 2):  # about 0.7 similar to the others; every fifth has a partner that is 0.8 or more similar to it alone
        own = changed(base, 7, f"new{i}")
        rows += [(i, " ".join(own)), (i + 1, " ".join(changed(own if i % 10 == 0 else base, 6 if i % 10 == 0 else 8, f"new{i + 1}")))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words = near_dedup.WordHashes(near_dedup.common_words(docs))
    parts = [near_dedup.elements(np.fromiter(map(words.__getitem__, text.split()), np.uint64)) for _, text in rows]
    classes = list(range(len(rows)))
    for b in range(len(rows)):
        for a in range(b):
            if classes[a] != classes[b] and near_dedup.weighted_jaccard(parts[a], parts[b]) >= 0.8:
                low, high = sorted((classes[a], classes[b]))
                classes = [low if c == high else c for c in classes]
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_copies(docs).collect()}
    assert 100 < len(set(classes)) < 200 and [found[i] for i in range(len(rows))] == classes


def test_texts_of_a_bucket_meet_without_a_leader(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 2)
    near = prose(12, 300)
    rows = [(1, prose(11, 300)), (2, near), (3, near + " end"), (4, prose(13, 300)), (5, prose(14, 300))]
    texts = spark.createDataFrame([(i, text, [7, i]) for i, text in rows], "doc_id long, text string, bands array<long>")
    buckets = texts.selectExpr("doc_id", "0 AS band", "7L AS key", "5L AS n")
    apart = spark.createDataFrame([], "node long, root long")
    found = near_dedup.remaining_pairs(buckets, texts, texts, apart, {}, 0.8).collect()
    assert [tuple(r) for r in found] == [(3, 2)]
    linked = spark.createDataFrame([(3, 2)], "node long, root long")
    assert near_dedup.remaining_pairs(buckets, texts, texts, linked, {}, 0.8).count() == 0


def test_sampling_agrees_with_weighted_jaccard():
    words = near_dedup.WordHashes({"a": 2})
    parts = lambda text: near_dedup.elements(np.fromiter(map(words.__getitem__, text.split()), np.uint64))
    base = prose(8, 400).split()
    a, b = parts(" ".join(base)), parts(" ".join(base[:300] + prose(9, 100).split()))
    sampler, agreed = near_dedup.WeightedSampler(), []
    for turn in range(30):
        sampler.turns = np.random.default_rng(turn).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
        keys = sampler.bands(np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]]), np.array([0, len(a[0])]))
        agreed.append((keys[0] == keys[1]).mean())
    assert abs(np.mean(agreed) - near_dedup.weighted_jaccard(a, b) ** near_dedup.ROWS) < 0.05


def test_edited_benchmark_items_are_found(spark, odd_docs, no_docs):
    items = [(i, prose(50 + i, 30)) for i in range(5)]
    words = items[2][1].split()
    edited = " ".join(words[:9] + ["new"] + words[10:20] + words[21:])
    docs = spark.createDataFrame([(1, f"{prose(1, 80)} {items[0][1].upper()}! {prose(2, 80)}"), (2, f"{prose(3, 50)} {edited}"),
                                  (3, prose(4, 200)), (4, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (8, None), (9, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.leaked_items(docs, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 2)} and found[1, 0] == 1 and 0.8 < found[2, 2] < 1
    assert decontamination.leaked_items(odd_docs, benchmark).count() == decontamination.leaked_items(no_docs, benchmark).count() == 0
    assert decontamination.leaked_items(docs, benchmark.limit(0)).count() == 0


def test_copies_of_an_edited_item_do_not_hide_each_other(spark):
    item = prose(70, 40)
    edited = " ".join("new" if i % 5 == 4 else word for i, word in enumerate(item.split()))
    docs = spark.createDataFrame([(0, item), *((i, f"{prose(i, 50)} {edited} {prose(100 + i, 50)}") for i in range(1, 9))], "doc_id long, text string")
    found = decontamination.leaked_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == set(range(9))


def test_packing_covers_every_token(odd_docs, no_docs):
    ranks = packing.read_ranks()
    pieces = packing.pack_documents(odd_docs, ranks).orderBy("sequence_id", "offset").collect()
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sizes = {r["doc_id"]: len(full.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in odd_docs.collect()}
    ends, covered = {}, dict.fromkeys(sizes, 0)
    for p in pieces:
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
        covered[p["doc_id"]] += p["length"]
    assert covered == sizes and all(n <= 2048 and n & (n - 1) == 0 for n in ends.values())
    assert packing.pack_documents(no_docs, ranks).count() == 0


def test_large_ids_beside_a_null_and_repeated_rows(spark):
    line, big = "a line that is repeated and has over forty characters", 2 ** 60
    ids = [None, big + 1, big + 3, big + 3, big + 3, big + 3]
    docs = spark.createDataFrame([(i, f"{line}\nown") for i in ids], "doc_id long, text string").coalesce(1)
    packed = packing.pack_documents(docs, packing.read_ranks()).collect()
    assert {p["doc_id"] for p in packed} == set(ids)
    cleaned = line_dedup.drop_repeated_lines(docs, line_dedup.build_index(docs)).collect()
    assert {(r["doc_id"], r["n_dropped"]) for r in cleaned} == {(i, 0) for i in ids}  # two documents hold the line, not five


def test_hilbert_neighbours_are_adjacent():
    points = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_keys(points, bits=3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()
