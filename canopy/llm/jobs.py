"""Jobs over a folder of tables: each applies one operator with production settings and returns its report."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import clusters, decontamination, hosts, language, licenses, manifest, neighbours, packing, personal_data, sharding, simhash, toxicity, warc
from canopy.llm.common import table


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which piece of each document lies where in the training sequences."""
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer_file()).drop("ids")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and how much of it they hold."""
    return decontamination.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: a fixed share of the ids."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a third of them is kept from training, to measure accuracy on."""
    docs = table(spark, tables_dir, "documents")
    model = language.learn(docs.where(~held_out(3, 1)))
    return language.identify(docs, model).select("doc_id", F.coalesce(held_out(3, 1), F.lit(False)).alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of them is kept from training, to measure accuracy on."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    weights = toxicity.learn(toxicity.labelled_sample(docs, labels.where(~held_out(5, 0))))
    return toxicity.score(docs, weights).select("doc_id", F.coalesce(held_out(5, 0), F.lit(False)).alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: how much of each kind the exact rules find, and all spans as text."""
    docs = table(spark, tables_dir, "documents")
    found = personal_data.find_spans(docs, personal_data.learn(docs))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"cast(size(filter(rules, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(line(F.col("rules")), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    found = licenses.scan(table(spark, tables_dir, "documents"))
    joined = {c: F.array_join(c, ",") for c in ("phrase_labels", "labels")}
    return found.withColumns(joined).withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """The shard and slot of every document, and the shard it would have if there were one more."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign(docs, "doc_id", shards).withColumn("grown_shard", sharding.jump_hash(F.col("doc_id"), shards + 1))


#: Which pages are known to be wanted or not.
PAGE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page, by rule or by its host."""
    return hosts.judge(table(spark, tables_dir, "pages"), PAGE_RULES)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near-duplicates each vector has, and the group it belongs to."""
    return neighbours.near_duplicates(table(spark, tables_dir, "embeddings"))


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest of all documents, checked against a copy in which a seventh of them has one character more in ``n_chars``."""
    docs = table(spark, tables_dir, "documents")
    row = lambda n_chars: manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    leaf = row(F.col("n_chars"))
    found = F.when(changed, row(F.col("n_chars") + 1)).otherwise(leaf)
    return manifest.prove(docs.select("doc_id", F.col("lang").alias("part"), leaf.alias("leaf"), found.alias("found")))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with exact distances."""
    return clusters.cluster(table(spark, tables_dir, "embeddings"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back: what each record holds or refers to."""
    path = warc.new_archive(table(spark, tables_dir, "pages"), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.read(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
