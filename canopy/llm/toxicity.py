"""Toxicity of texts by logistic regression, fitted with FTRL-proximal."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.common import Vocabulary, map_batches, sample
from canopy.llm.language import letters

BUCKETS = 1 << 20


def word_hashes(words: list[str]) -> np.ndarray:
    """A hash of each word's letters in lower case; of the word itself if it has none."""
    return np.fromiter((zlib.crc32((letters(w) or w).encode()) for w in words), np.uint64, len(words))


def grams(vocabulary: Vocabulary, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every word, word pair, and pair with one word between, of every text."""
    codes, counts = vocabulary.read(texts)
    words, text = vocabulary.rows[codes], np.repeat(np.arange(len(texts)), counts)
    found = [(text, words * np.uint64(0x9E3779B97F4A7C15))]
    for apart in (1, 2):
        same = text[apart:] == text[:-apart]
        pair = (words[:-apart] * np.uint64(0xC2B2AE3D27D4EB4F) ^ words[apart:] + np.uint64(apart)) * np.uint64(0x9E3779B97F4A7C15)
        found.append((text[apart:][same], pair[same]))
    return np.concatenate([t for t, _ in found]), (np.concatenate([h for _, h in found]) >> np.uint64(44)).astype(np.int64)


def fit_ftrl(examples: list[np.ndarray], truth: list[int], passes: int = 4, rate: float = 1.0, smooth: float = 1.0, l1: float = 2.0, l2: float = 1.0) -> tuple[np.ndarray, np.ndarray, float]:
    """(buckets, weights, bias): each bucket learns at its own rate, and L1 keeps all but the telling ones at zero."""
    pull, squares, bias, bias_squares = np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 1.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((smooth + np.sqrt(squares[at])) / rate + l2))

    for _ in range(passes):
        for example, label in zip(examples, truth):
            now = weights(example)
            gradient = 1 / (1 + np.exp(-np.clip(now.sum() + bias, -35, 35))) - label
            before = squares[example]
            squares[example] = before + gradient**2
            pull[example] += gradient - (np.sqrt(squares[example]) - np.sqrt(before)) / rate * now
            bias_squares += gradient**2
            bias -= rate * gradient / np.sqrt(bias_squares)
    final = weights(slice(None))
    return np.flatnonzero(final), final[final != 0], bias


def learn(labelled: DataFrame, most_documents: int = 12000) -> dict[int, float]:
    """Weights by bucket (bias: -1) from ``labelled`` (doc_id, text, toxic 0/1), fitted on a sample of at most ``most_documents`` rows.

    FTRL goes through its examples in turn, so the sample is fitted in one task. Rows with a null label
    teach nothing; without any labelled row there are no weights.
    """

    class Fit:
        """Gathers the task's rows; the last batch is a single marker row."""

        def __init__(self):
            self.examples, self.truth, self.vocabulary = [], [], None

        def __call__(self, rows: dict[str, list]) -> dict[str, list]:
            self.vocabulary = self.vocabulary or Vocabulary(word_hashes)
            out = {"bucket": [], "weight": []}
            ends = rows["toxic"][-1] is None
            n = len(rows["text"]) - ends
            text, bucket = grams(self.vocabulary, rows["text"][:n])
            both = np.unique(text * BUCKETS + bucket)
            self.examples += np.split(both % BUCKETS, np.searchsorted(both // BUCKETS, np.arange(1, n))) if n else []
            self.truth += rows["toxic"][:n]
            if ends and self.truth:
                buckets, weights, bias = fit_ftrl(self.examples, self.truth)
                out = {"bucket": [-1, *buckets.tolist()], "weight": [bias, *weights.tolist()]}
            return out

    spark = labelled.sparkSession
    rows = labelled.where("toxic IS NOT NULL").select(F.xxhash64("doc_id").alias("turn"), "text", F.col("toxic").cast("int").alias("toxic"))
    marker = spark.range(1).select(F.lit(None).cast("long").alias("turn"), F.lit("").alias("text"), F.lit(None).cast("int").alias("toxic"))
    ordered = rows.union(marker).repartition(1).sortWithinPartitions(F.col("turn").asc_nulls_last(), F.col("toxic").asc_nulls_last())
    return {r.bucket: r.weight for r in map_batches(ordered.select("text", "toxic"), Fit(), "bucket long, weight double").collect()}


def labelled_sample(docs: DataFrame, labels: DataFrame, most_documents: int = 12000) -> DataFrame:
    """(doc_id, text, toxic) of at most ``most_documents`` labelled documents; the bound allows for a broadcast of their ids."""
    chosen = sample(labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic"), "doc_id", most_documents, "toxic")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")


def score(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs`` (doc_id, text, any other columns).

    score is the probability of a toxic text from all its words; predicted is 1 from 0.5 on. A null text counts as an
    empty one, whose score is that of the bias alone; without weights every score is 0. No documents give no rows.
    """

    class Scorer:
        dense = vocabulary = None

        def __call__(self, rows: dict[str, list]) -> dict[str, list]:
            if self.dense is None:
                self.dense, self.vocabulary = np.zeros(BUCKETS), Vocabulary(word_hashes)
                known = [b for b in weights if b >= 0]
                self.dense[known] = [weights[b] for b in known]
            text, bucket = grams(self.vocabulary, rows["text"])
            telling = self.dense[bucket] != 0
            both = np.unique(text[telling] * BUCKETS + bucket[telling])
            total = np.bincount(both // BUCKETS, self.dense[both % BUCKETS], len(rows["text"])) + weights.get(-1, -np.inf)
            chance = (1 / (1 + np.exp(-np.clip(total, -700, 700)))) * (total > -np.inf)
            return {"doc_id": rows["doc_id"], "score": chance.tolist(), "predicted": (chance >= 0.5).astype(int).tolist()}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), Scorer(), "doc_id long, score double, predicted int")
