"""The whole way from raw documents to training sequences, on documents that the test makes up."""

import os
import random
import tempfile

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from canopy.llm import jobs

WORDS = {
    "en": "the of and that with from this have river stone lamp cloud paper green winter signal copper garden".split(),
    "de": "der und nicht eine mit sich auch über Fluss Stein Lampe Wolke Papier grün Winter Garten Kupfer".split(),
}


def prose(seed, lang, n=60):
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS[lang]) + (chance.choice("abcdefgh") if chance.random() < 0.5 else "") for _ in range(n))


def folder_of(spark, documents):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{d}/documents.parquet")
    question = "Which of these two lamps was lit first when the caravan reached the northern well after 3 days of rain?"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{d}/benchmark.parquet")
    return d, question


def test_every_stage_takes_effect(spark):
    documents = [(i, prose(i, "de" if i % 3 == 0 else "en"), "de" if i % 3 == 0 else "en", "ab"[i % 2], 1) for i in range(120)]
    d, question = folder_of(spark, documents)
    special = {
        500: documents[5][1],  # a copy
        501: f"{prose(501, 'en')} {question} {prose(502, 'en')}",
        502: f"{prose(503, 'en')} mail ann@mail.example.com now",  # an invented address
        503: "12 ?! 77",
        504: None,
    }
    d, _ = folder_of(spark, documents + [(i, text, None, None, None) for i, text in special.items()])
    kept = corpus_pipeline.run(spark, d).collect()
    assert {p.doc_id for p in kept} == {*range(120), 502}
    pieces = sorted((p for p in kept if p.doc_id == 502), key=lambda p: p.start)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    clean = special[502].replace("ann@mail.example.com", "[EMAIL]")
    assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == [*tokenizer.encode(clean, add_special_tokens=False).ids, 2]


def test_pipeline_of_nothing(spark):
    assert corpus_pipeline.run(spark, folder_of(spark, [])[0]).count() == 0


def test_reports_of_the_jobs(spark):
    """Columns of the reports, and values that follow from the texts alone."""
    d, _ = folder_of(spark, [(1, "Write to ann@mail.example.com, CC BY", "en", "a", 3), (2, None, None, None, None)])
    spans = {r.doc_id: r for r in jobs.personal_data_spans(spark, d).collect()}
    assert (spans[1].n_email, spans[1].spans, spans[2].spans) == (1, "email:9:29", "")
    notices = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.score) for r in jobs.license_notices(spark, d).collect()}
    assert notices == {1: (8, 1, 6, 6, "cc-by", 1.0), 2: (0, 0, None, None, "", 0.0)}
    shards = {r.doc_id: (r.size, r.text_crc32, r.law, 0 <= r.shard < 16) for r in jobs.document_shards(spark, d).collect()}
    assert shards[2] == (1, 0, "key", True) and shards[1][0] == 37
    checked = jobs.verified_documents(spark, d).collect()
    assert len(checked) == 2 and len({r.root for r in checked}) == 1 and all(r.verified == (r.folded_root == r.root) for r in checked)
