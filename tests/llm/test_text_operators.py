"""Each operator against a plain version of itself on small rows, odd ones among them. All texts are made up for the tests."""

import os
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from canopy.llm import decontamination, language, licenses, packing, personal_data, simhash, toxicity
from canopy.llm.boosting import BoostedTrees, packed
from canopy.llm.common import map_batches, sample
from canopy.llm.tokens import word_tokenizer
from canopy.operators.components import connected_components

SCHEMA = "doc_id long, text string, source string, node string, part string, b string"
WORDS = "river stone lamp cloud paper green winter signal copper garden violet engine harbor candle meadow silver".split()


def prose(seed: int, n: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choice(WORDS)[:4] + chance.choice(WORDS)[-3:]) for _ in range(n))


def rows_of(spark, texts, source="a"):
    """Documents with extra columns whose names clash with those that operators use inside."""
    rows = [(i, t, source if isinstance(source, str) else source[i], "x", "y", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t", "one", prose(1, 40), prose(1, 40), "Ünï çødé ΣΑΣ it's 3.5!", prose(2, 30000)]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("length", [8, 4096])
def test_packing_holds_every_id_once(spark, tokenizer_path, length):
    texts = [*ODD[:7], *(prose(i, i % 60) for i in range(60))]
    sources = ["abc"[i % 3] if i % 7 else None for i in range(len(texts))]
    out = packing.pack(rows_of(spark, texts, sources).repartition(3), tokenizer_path, length=length).collect()
    plain = Tokenizer.from_file(tokenizer_path)
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        pieces = sorted((p for p in out if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(p.ids for p in pieces) == ids
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)]).tolist()[:-1]
        assert all(p.ids_crc32 == zlib.crc32(p.ids) and p.doc_tokens == len(ids) // 4 and p.source == sources[i] for p in pieces)
    sizes = []
    for sequence in range(max(p.sequence_id for p in out) + 1):
        pieces = sorted((p for p in out if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in pieces] == np.cumsum([0, *(p.length for p in pieces)]).tolist()[:-1]
        sizes.append(sum(p.length for p in pieces))
    assert all(n == length or n & (n - 1) == 0 for n in sizes)


def test_packing_follows_targets(spark, tokenizer_path):
    texts = [prose(i, 200) for i in range(40)]
    docs = rows_of(spark, texts, ["a" if i % 2 else "b" for i in range(40)])
    out = packing.pack(docs, tokenizer_path, length=512, targets={"a": 3.0, "b": 1.0}, unit=1).where("sequence_id < 10").groupBy("sequence_id", "source").sum("length").collect()
    assert all(abs(r[2] - (384 if r.source == "a" else 128)) <= 2 for r in out)


def test_packing_keeps_documents_whole(spark, tokenizer_path):
    """Twenty sources fill every sequence to their shares, and yet only long documents and ends of sequences are cut."""
    texts = [prose(i, 20 + i % 50) for i in range(1000)]
    docs = rows_of(spark, texts, [f"s{(i * i) % 20}" for i in range(1000)])
    pieces = packing.pack(docs, tokenizer_path).drop("ids").collect()
    sequences = max(p.sequence_id for p in pieces)
    assert len(pieces) <= len(texts) + sequences
    full = [p for p in pieces if p.sequence_id < sum(p.length for p in pieces) // 4096]
    total, longest = sum(p.length for p in full), max(p.doc_tokens for p in pieces)
    for source in {p.source for p in full}:
        share, sent = sum(p.length for p in full if p.source == source) / total, 0
        for sequence in range(full[-1].sequence_id):
            sent += sum(p.length for p in full if p.source == source and p.sequence_id == sequence)
            assert abs(sent - share * 4096 * (sequence + 1)) < 3 * longest


def test_special_tokens_and_control_characters(spark, tokenizer_path):
    plain = Tokenizer.from_file(tokenizer_path)
    for text in ("a<|endoftext|>b <|startoftext|>", "a\x1cb\x1f c", "İ. x", "A, b. C"):
        assert word_tokenizer(tokenizer_path).encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_known_words_are_coded_in_a_few_times_what_it_takes_to_split_them(tokenizer_path):
    coder, text = word_tokenizer(tokenizer_path), f"{prose(3, 40)}. " * 2000

    def seconds(work) -> float:
        begun = time.process_time()
        work(text)
        return time.process_time() - begun

    assert min(seconds(coder.encode) for _ in range(7)) < 7 * min(seconds(str.split) for _ in range(7))


def test_packing_of_nothing(spark, tokenizer_path):
    assert packing.pack(rows_of(spark, []), tokenizer_path).count() == 0


def test_many_sources_of_a_queue_are_ordered_in_several_tasks(spark):
    rows = [(part, f"s{i:03d}" if i else None, part + i, 0) for part in range(20) for i in range(50)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        placed = spark.createDataFrame(rows, "part int, source string, n long, queue int")
        found = packing.queue_bases(placed).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    before = np.cumsum([0, *(n for _, _, n, _ in rows)])
    assert {(r.part, r.source): r.base for r in found} == {row[:2]: b for row, b in zip(rows, before.tolist())}
    assert len({r.task for r in found}) > 1


def reachable(links, nodes):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_chains_and_hubs(spark):
    chance = random.Random(3)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(chance.randrange(200, 260), chance.randrange(200, 260)) for _ in range(40)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert found == reachable([x for x in links if x[0] != x[1]], nodes)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_close_fingerprints_match_all_pairs(spark, distance):
    chance = random.Random(distance)
    fps = [chance.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    fps += [fp ^ sum(1 << chance.randrange(64) for _ in range(k)) % 2**64 for fp in fps[:30] for k in (1, 2, 3)]
    fps = sorted({fp % 2**64 for fp in fps})
    signed = [fp - 2**64 if fp >> 63 else fp for fp in fps]
    found = {(r.a, r.b) for r in simhash.close_pairs(spark.createDataFrame([(s,) for s in signed], "fp long"), distance).collect()}
    wanted = {(min(a, b), max(a, b)) for i, a in enumerate(signed) for j, b in enumerate(signed[:i]) if (fps[i] ^ fps[j]).bit_count() <= distance}
    assert found == wanted


def test_near_duplicate_documents(spark):
    docs = rows_of(spark, ODD)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [found[i].component_id for i in range(8)] == [0, 0, 0, 3, 4, 4, 6, 7]
    assert found[0].fingerprint == "0" * 16
    assert sorted(r.doc_id for r in simhash.without_near_duplicates(docs.union(docs)).collect()) == [0, 3, 4, 6, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_decontamination_finds_reworded_items(spark):
    item = "A train leaves for Oslo at 9 and covers 120 km before the driver named Ingrid stops near the old bridge to rest for 15 min in all"
    changed = item.replace("Oslo", "Turin").replace("120 km", "75 miles").replace("Ingrid", "Marco").replace("15", "40")
    # The name is a different one each time it should be the same: chance, not a copy.
    twice = "we saw Oslo today and then walked from Oslo to the quiet northern shore near Oslo where small boats wait"
    mixed = twice.replace("Oslo", "Turin", 1).replace("Oslo", "Lyon", 1)
    texts = [f"{prose(5, 30)} {item} {prose(6, 30)}", f"{prose(7, 50)}. {changed}", prose(8, 90), None, "", mixed, item[:40]]
    benchmark = spark.createDataFrame([(1, item, 0), (2, twice, 0), (3, None, 0), (4, "", 0)], "item_id long, text string, doc_id int")
    found = {(r.doc_id, r.item_id): r.reworded for r in decontamination.contamination(rows_of(spark, texts), benchmark).collect()}
    assert found == {(0, 1): False, (1, 1): True}
    kept = decontamination.without_contamination(rows_of(spark, texts), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5, 6]
    assert decontamination.contamination(rows_of(spark, texts), benchmark.limit(0)).count() == 0


def test_decontamination_finds_changed_sums(spark):
    item = "Tom buys 3 pens, 4 cups and 5 hats for 6 dollars each and then gives half of them to Anna. How many are left?"
    changed = item.replace("Tom", "Lena").replace("Anna", "Karl").replace("3", "13").replace("4", "7").replace("5", "9").replace("6", "2")
    one_name = "near the old mill Anna met Boris and later Anna and Boris walked home along the quiet river"
    texts = [f"{prose(1, 30)}. {changed} {prose(2, 30)}", f"{prose(3, 30)} {one_name.replace('Anna', 'Carl').replace('Boris', 'Carl')} {prose(4, 30)}"]
    texts += [f"{prose(3, 30)} {one_name.replace('Anna', 'Carl').replace('Boris', 'Dora')} {prose(4, 30)}", "Tom buys 3 pens, 4 cups and goes home"]
    benchmark = spark.createDataFrame([(1, item), (2, one_name)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.reworded for r in decontamination.contamination(rows_of(spark, texts), benchmark).collect()}
    assert found == {(0, 1): True, (2, 2): True}


def test_phrases_of_many_items_bring_no_pairs(spark):
    stock = "which of the following statements about this text is true"
    items = [(i, f"{prose(i, 20)} {stock}") for i in range(300)]
    texts = [f"{prose(1000 + i, 20)} {stock} {prose(2000 + i, 20)}" for i in range(30)] + [items[7][1]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(rows_of(spark, texts), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.coverage) for r in found] == [(30, 7, 1.0)]
    windows = map_batches(benchmark.withColumnRenamed("item_id", "id"), decontamination.Windows(None, 8), decontamination.WINDOW_SCHEMA)
    telling = decontamination.telling_windows(windows, 8, 0.5, 6)
    assert telling.groupBy("template").agg(F.count_distinct("item_id").alias("n")).agg(F.max("n")).first()[0] == 1


def test_windows_that_no_item_has_take_little_memory():
    text, seen = " ".join(WORDS * 20_000), np.zeros(decontamination.FILTER_BITS // 8, np.uint8)
    windows = decontamination.Windows([8], 8, seen)
    tracemalloc.start()
    found = windows({"id": [1], "text": [text]})
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["id"] == [] and peak < 180 * len(text.split())


def test_plain_words_are_not_searched_for_marks(monkeypatch):
    class Edges:
        searched = []

        def sub(self, new, word):
            self.searched.append(word)
            return word.strip("(.)")

    monkeypatch.setattr(decontamination, "EDGES", Edges())
    rows = decontamination.word_properties(["River", "stone", "(stone).", "3.5", "miles", "..."])
    assert Edges.searched == ["(stone).", "3.5", "..."] and rows["text"][1] == rows["text"][2] != rows["text"][0]
    assert [rows[c].nonzero()[0].tolist() for c in ("number", "capital", "unit", "ends")] == [[3], [0], [4], [2, 5]]


def test_decontamination_finds_copies_with_few_literal_words(spark):
    sums = "What is 12 + 34 + 56 + 78 ?"
    german = "Am Montag brachte Herr Krause den Kindern der Schule in Bremen Äpfel, Birnen, Brot und Käse aus Holland mit"
    texts = [f"{prose(1, 20)} {item} {prose(2, 20)}" for item in (sums, german, sums.replace("56", "57"))]
    benchmark = spark.createDataFrame([(1, sums), (2, german)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.coverage, r.reworded) for r in decontamination.contamination(rows_of(spark, texts), benchmark).collect()}
    assert found == {(0, 1): (1.0, False), (1, 2): (1.0, False)}


def test_decontamination_finds_passages_of_long_items(spark):
    item = prose(1, 100).split()
    texts = [" ".join([*prose(2, 30).split(), *item[at : at + n], *prose(3, 30).split()]) for at, n in ((20, 50), (87, 13), (40, 12))]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.coverage for r in decontamination.contamination(rows_of(spark, texts), benchmark).collect()}
    assert found == {0: 43 / 93, 1: 6 / 93}


def test_decontamination_lets_equal_numbers_change_apart(spark):
    item = "the farmer puts 3 apples into every basket and then lays 3 pears on top before the baskets go to the market"
    text = f"{prose(1, 20)} {item.replace('3', '4', 1).replace('3', '7')} {prose(2, 20)}"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.contamination(rows_of(spark, [text]), benchmark).collect()
    assert [(r.item_id, r.coverage, r.reworded) for r in found] == [(1, 1.0, True)]


def test_personal_data_rules():
    text = "x ann@mail.example.com, 10.0.0.300 10.0.0.30, 4539 1488 0343 6467 +1 (555) 010-0199. a@b @c.d 4539148803436468"
    spans = [(text[a:b], kind) for a, b, kind in personal_data.rule_spans(text)]
    assert spans == [("ann@mail.example.com", "email"), ("10.0.0.30", "ip"), ("4539 1488 0343 6467", "card"), ("+1 (555) 010-0199", "phone")]
    assert personal_data.redact(text, personal_data.rule_spans(text)).startswith("x [EMAIL], 10.0.0.300 [IP], [CARD] [PHONE].")


def test_personal_data_model_adds_other_spellings(spark):
    # Invented numbers and addresses.
    texts = [f"{prose(i, 8)} +1 (555) 01{i % 10}-0{i:03d} {prose(i, 3)} bob{i}@mail.example.com, order {i:03d}-{i} of 20{i % 90 + 10}-01-02" for i in range(300)]
    model = personal_data.learn(rows_of(spark, texts))
    unseen = "write to kim (at) mail.example.com or 1 (555) 019-0456 soon"
    assert {kind for _, _, kind in model.spans(unseen)} == {"email", "phone"}
    out = {r.doc_id: r for r in personal_data.find_spans(rows_of(spark, ODD), model).collect()}
    assert len(out) == len(ODD) and not any(r.spans for r in out.values())
    docs = rows_of(spark, ODD)
    assert personal_data.redacted(docs, model).collect() == docs.collect()
    assert personal_data.learn(docs.limit(0)).spans("a@b.example 1") == [(0, 11, "email")]


def test_personal_data_is_learned_from_every_document(spark):
    # Invented addresses, in 12 of 80,000 documents.
    docs = spark.range(80000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 7000 == 0, F.concat(F.lit("write to bob"), "id", F.lit("@example.com or 12 34 56 78"))).otherwise("no data").alias("text"))
    assert personal_data.learn(docs).trees is not None


def test_trees_do_not_depend_on_how_examples_are_dealt(spark):
    rows = [(x, y, (x > 4) != (y > 2)) for x in range(9) for y in range(6)]
    examples = spark.createDataFrame([(bytes(f), t, 1 + i % 3) for i, (f, t) in enumerate(zip(packed([r[:2] for r in rows]), (r[2] for r in rows)))], "features binary, truth boolean, n long")
    one, many = (BoostedTrees.fit(examples.repartition(n), trees=8) for n in (1, 7))
    # As many single examples are the same as their number.
    single = BoostedTrees.fit(examples.select("features", "truth", F.explode(F.expr("array_repeat(1L, int(n))")).alias("n")), trees=8)
    values = np.array([r[:2] for r in rows])
    assert ((one.probability(values) > 0.5) == [r[2] for r in rows]).all()
    assert (one.probability(values) == many.probability(values)).all() and (one.probability(values) == single.probability(values)).all()


def test_written_out_addresses_end_before_the_next_sentence(spark):
    # Invented addresses.
    texts = [f"{prose(i, 8)} bob{i}@{'mail.' * (i % 2)}example.{'com' if i % 3 else 'org'}{'. ' if i % 4 else ', '}{prose(i, 3)} a.b and 3.5" for i in range(400)]
    model = personal_data.learn(rows_of(spark, texts))
    for text, wanted in {"kim (at) mail.example.com. Please reply": "kim (at) mail.example.com", "ask lee (at) example.org. We wait": "lee (at) example.org"}.items():
        assert [text[a:b] for a, b, _ in model.spans(text)] == [wanted]


def test_rare_labels_are_in_every_sample(spark):
    rows = spark.range(40000).select("id", F.when(F.col("id") < 30, "rare").otherwise("usual").alias("kind"))
    found = {r.kind: r["count"] for r in sample(rows, "id", 1000, "kind").groupBy("kind").count().collect()}
    assert 10 <= found["rare"] <= 30 and 700 < found["usual"] < 1000


def test_numbers_in_lists_are_proposed_one_by_one():
    # Invented numbers and addresses.
    for text, wanted in {
        "555-010-0199, 555-010-0200, 555-010-0201": ["555-010-0199", "555-010-0200", "555-010-0201"],
        "2024-01-05 (555) 010-0199": ["(555) 010-0199"],
        "at 10 . 0 . 0 . 1 or 10[.]0[.]0[.]2": ["10 . 0 . 0 . 1", "10[.]0[.]0[.]2"],
    }.items():
        assert set(wanted) <= {text[a:b] for a, b, _ in personal_data.candidates(text)}


def test_phone_numbers_in_lists_are_found(spark):
    # Invented numbers.
    texts = [f"{prose(i, 8)} +{200 + i}-01{i % 10}-0{i:03d} {prose(i, 3)} order {i:03d}-{i} of 20{i % 90 + 10}-01-02" for i in range(300)]
    model = personal_data.learn(rows_of(spark, texts))
    text = "call 555-010-0199, 555-010-0200, 555-010-0201 today"
    assert [text[a:b] for a, b, _ in model.spans(text)] == ["555-010-0199", "555-010-0200", "555-010-0201"]


def test_language_held_out(spark):
    english, german = "the of and that with from this have".split(), "der und nicht eine mit sich auch über".split()
    chance = random.Random(0)
    texts = [" ".join(chance.choice((english, german)[i % 2]) for _ in range(30)) for i in range(200)]
    docs = rows_of(spark, texts, ["en" if i % 2 == 0 else "de" for i in range(200)]).withColumnRenamed("source", "lang")
    model = language.learn(docs.where("doc_id < 100"))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(found[i].lang_pred == ("en", "de")[i % 2] and 0.5 < found[i].score <= 1 for i in range(100, 200))
    odd = language.identify(rows_of(spark, [None, "", "12 ?!", " ".join(english * 3000), " ".join(english * 3 + german)]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd] == ["und", "und", "und", "en", "en"] and odd[4].score < 0.9
    nothing = language.learn(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs.limit(3), nothing).collect()} <= {"und"}


def test_texts_in_several_languages_are_kept(spark):
    words = {"en": "the of and that with from this have", "de": "der und nicht eine mit sich auch über", "fr": "les des est dans pour que une sur"}
    chance = random.Random(0)
    texts = [" ".join(chance.choice(words[lang].split()) for _ in range(30)) for _ in range(40) for lang in words]
    model = language.learn(rows_of(spark, texts, [*words] * 40).withColumnRenamed("source", "lang"))
    mixed = rows_of(spark, [" ".join(texts[:3]), " ".join(texts[:2]), texts[0], "12 ?!", None])
    kept = lambda model: sorted(r.doc_id for r in language.in_known_language(mixed, model).collect())
    assert kept(model) == [0, 1, 2]
    assert kept(language.LanguageModel([], {}, np.zeros((language.BUCKETS, 0)), np.zeros((0, 0)))) == [0, 1, 2]
    # Words that could as well be of any language.
    assert kept(language.LanguageModel([*words], {}, np.zeros((language.BUCKETS + 3, 3)), np.zeros((3, 3)))) == []


def test_marginals_match_all_labellings():
    chance = np.random.default_rng(1)
    potentials, change = chance.random((4, 1, 3)) + 0.1, chance.random((3, 3)) + 0.1
    wanted = np.zeros((4, 3))
    for labels in np.ndindex(3, 3, 3, 3):
        weight = np.prod([potentials[t, 0, k] for t, k in enumerate(labels)]) * np.prod([change[a, b] for a, b in zip(labels, labels[1:])])
        wanted[np.arange(4), labels] += weight
    found, _ = language.forward_backward(potentials, change, np.ones(4, int))
    assert np.allclose(found[:, 0], wanted / wanted.sum(1, keepdims=True))


def test_toxicity_held_out(spark):
    texts = [prose(i, 30) + (" grumblefoo zap" if i % 3 == 0 else " fine day") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(250, None)], "doc_id long, toxic int")
    docs = rows_of(spark, texts)
    weights = toxicity.learn(toxicity.labelled_sample(docs, labels))
    found = {r.doc_id: r for r in toxicity.score(docs, weights).collect()}
    assert all(found[i].predicted == (i % 3 == 0) for i in range(200, 300))
    assert len(weights) < 2000
    odd = toxicity.score(rows_of(spark, ODD), weights).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.learn(toxicity.labelled_sample(docs, labels.limit(0))) == {}
    assert {r.score for r in toxicity.score(docs.limit(2), {}).collect()} == {0.0}


def test_license_notices(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0.",
        f"{prose(1, 50)}\nALL rights--reserved; all rights reserved",
        f"{prose(2, 200)} released under the MIT license {prose(3, 200)}",
        "the license of this general public building by version 2",
        *ODD,
    ]
    found = [r for r in licenses.scan(rows_of(spark, texts)).orderBy("doc_id").collect()]
    assert [",".join(r.labels) for r in found] == ["apache", "reserved", "mit", "", *[""] * len(ODD)]
    assert (found[1].n_phrases, found[1].first_word, found[1].last_word, found[1].score) == (2, 50, 53, 1.0)
    assert found[4].n_words == 0 and found[-1].n_words == 30000
    assert licenses.scan(rows_of(spark, [])).count() == 0


@pytest.mark.parametrize("text,labels", [
    ("Creative Commons Attribution-NonCommercial 4.0", "cc-by-nc"),
    ("This work is licensed under a Creative Commons Attribution - Non Commercial - No Derivatives licence", "cc-by-nc-nd"),
    ("a Creative Commons Attribution 4.0 International License. Commercial use is fine.", "cc-by"),
    ("CC BY-NC-SA 4.0", "cc-by,cc-by-nc-sa"),  # the phrase cc by always counts
    ("Creative Commons Attribution-ShareAlike 3.0", "cc-by-sa"),
    ("The MIT team released its new paper under an open license", ""),
    ("under the GNU Lesser General Public License", "gpl,lgpl"),
])
def test_only_the_own_label_of_a_notice(spark, text, labels):
    assert ",".join(licenses.scan(rows_of(spark, [text])).first().labels) == labels


def test_licences_equal_a_plain_search(spark):
    chance, templates = random.Random(6), licenses.TEMPLATES
    words = lambda text: [w for w in re.split(licenses.GAPS, text.lower()) if w]
    texts = []
    for i in range(250):
        parts = []
        for _ in range(chance.randrange(1, 9)):
            notice = words(chance.choice(templates)[1])
            for _ in range(chance.randrange(3)):
                notice.insert(chance.randrange(len(notice) + 1), chance.choice(["x", "nc", "the", "lesser"]))
            if chance.random() < 0.3:
                notice.pop(chance.randrange(len(notice)))
            parts += notice + prose(chance.random(), chance.randrange(12)).split()
        texts.append(" ".join(parts))
    for r in licenses.scan(rows_of(spark, texts)).collect():
        found, own = words(texts[r.doc_id]), set(r.phrase_labels)
        for label, text, others in templates:
            wanted = words(text)
            span, need = len(wanted) * 5 // 4, 0.9 * len(set(wanted)) - 1e-9
            for at in range(len(found)):
                if len(set(found[at : at + span]) & set(wanted)) >= need and found[at] in wanted and not set(found[at : at + span + 3]) & set(others.split()):
                    own.add(label)
        assert r.labels == sorted(own)


def test_wrapped_license_notices(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files"
    bsd = "Redistribution and use in source and binary forms, with or without\r\n * modification, are permitted provided that"
    # At any place in the text, so also across the cuts between blocks.
    texts = [f"{prose(i, i)}\n# {notice}\n{prose(i, 70)}" for notice in (mit, bsd) for i in range(0, 140, 7)]
    found = licenses.scan(rows_of(spark, texts)).orderBy("doc_id").collect()
    assert [r.labels for r in found] == [["mit"]] * 20 + [["bsd"]] * 20
    assert all(r.score == 1 for r in found)
