"""Language of texts, also of those that switch language, by a linear-chain conditional random field."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.common import Vocabulary, map_batches, sample

BUCKETS = 1 << 15
#: Words in a row that a document gives to the training sample, and how many such runs it gives.
RUN, RUNS = 12, 4
#: A longer text is read as consecutive sequences of so many words.
SEQUENCE = 1024
#: Scores (words times labels) that are held at once, so that memory does not grow with the number of labels.
SCORES = 1 << 19


def letters(word: str) -> str:
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word)).lower()


def word_features(core: str) -> list[int]:
    """Hashed affixes and character trigrams of a word in lower case."""
    marked = f"^{core}$".encode()
    grams = {marked[:2], marked[:3], marked[:4], marked[-2:], marked[-3:], marked[-4:], *(marked[i : i + 3] for i in range(len(marked) - 2))}
    return [zlib.crc32(g) % BUCKETS for g in grams]


def forward_backward(potentials: np.ndarray, change: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of every word's label (time, sequence, label), and the expected number of each label change.

    Sequences are sorted from long to short; ``active`` says how many still run at each step.
    """
    forward, backward = potentials.copy(), np.ones_like(potentials)
    expected = np.zeros_like(change)
    for t in range(len(potentials)):
        n = active[t]
        if t:
            forward[t, :n] *= forward[t - 1, :n] @ change
        forward[t, :n] /= forward[t, :n].sum(1, keepdims=True)
    for t in range(len(potentials) - 1, 0, -1):
        n = active[t]
        ahead = potentials[t, :n] * backward[t, :n]
        back = ahead @ change.T
        scale = (forward[t - 1, :n] * back).sum(1, keepdims=True)
        backward[t - 1, :n] = back / scale
        expected += change * (forward[t - 1, :n].T @ (ahead / scale))
    marginals = forward * backward
    return marginals / np.maximum(marginals.sum(2, keepdims=True), 1e-300), expected


@dataclass
class LanguageModel:
    labels: list[str]
    lexicon: dict[str, int]  # words that nearly always belong to one label
    weights: np.ndarray  # (BUCKETS + labels, labels)
    change: np.ndarray  # (labels, labels), log potentials of a change from word to word

    def features(self, core: str) -> list[int]:
        found = word_features(core)
        return [*found, BUCKETS + self.lexicon[core]] if core in self.lexicon else found

    def word_properties(self, words: list[str]) -> np.ndarray:
        """Label scores of each word, and 1 in the last column if it has a letter."""
        rows, cores = np.zeros((len(words), len(self.labels) + 1), np.float32), [letters(w) for w in words]
        which = [i for i, core in enumerate(cores) if core]
        if which:
            features = [self.features(cores[i]) for i in which]
            starts = np.cumsum([0, *map(len, features[:-1])])
            rows[which, :-1] = np.add.reduceat(self.weights[np.concatenate(features)], starts)
            rows[which, -1] = 1
        return rows

    def predict(self, vocabulary: Vocabulary, texts: list[str | None]) -> tuple[list[str], list[float], list[float]]:
        """Main language of each text, its share, and how certain the words' own labels are on average."""
        if not self.labels:
            return ["und"] * len(texts), [0.0] * len(texts), [0.0] * len(texts)
        codes, counts = vocabulary.read(texts)
        rows, labels = vocabulary.rows, len(self.labels)
        codes = codes[(heard := rows[codes, -1] > 0)]
        text = np.repeat(np.arange(len(texts)), counts)[heard]
        counts = np.bincount(text, minlength=len(texts))
        # Sequences of at most SEQUENCE words, from long to short, each within one text.
        pieces = np.concatenate([np.arange(0, n, SEQUENCE) for n in counts]).astype(np.int64) if len(codes) else np.zeros(0, np.int64)
        of = np.repeat(np.arange(len(texts)), -(-counts // SEQUENCE))
        starts, sizes = (np.cumsum(counts) - counts)[of] + pieces, np.minimum(SEQUENCE, counts[of] - pieces)
        order, mass = np.argsort(-sizes, kind="stable"), np.zeros((len(texts), labels))
        certain = np.zeros(len(texts))
        first = 0
        while first < len(order):
            group = order[first : first + max(1, SCORES // (labels * int(sizes[order[first]])))]
            first += len(group)
            steps = np.arange(sizes[group[0]])[:, None]
            inside = steps < sizes[group]
            score = rows[codes[np.where(inside, starts[group] + steps, 0)], :-1].astype(np.float64)
            potentials = np.exp(np.clip(score - score.max(2, keepdims=True), -50, 0))
            marginals, _ = forward_backward(potentials, np.exp(self.change), inside.sum(1))
            np.add.at(mass, of[group], (marginals * inside[:, :, None]).sum(0))
            np.add.at(certain, of[group], (marginals.max(2) * inside).sum(0))
        total = mass.sum(1)
        best = mass.argmax(1)
        return (
            [self.labels[b] if n else "und" for b, n in zip(best, total)],
            [min(1.0, float(mass[i, b] / n)) if n else 0.0 for i, (b, n) in enumerate(zip(best, total))],
            (certain / np.maximum(total, 1e-300)).tolist(),
        )


def learn(labelled: DataFrame, most_documents: int = 6000, rounds: int = 60) -> LanguageModel:
    """Fit the model on ``labelled`` (doc_id, text, lang); rows with a null text or lang teach nothing.

    A sample of at most ``most_documents`` rows is read, a few runs of words from each, spread over the whole text.
    Runs of different documents are joined to sequences, so that the model also learns how
    seldom the language changes from one word to the next.
    """
    chosen = sample(labelled.where("text IS NOT NULL AND lang IS NOT NULL"), "doc_id", most_documents, "lang").select("text", F.col("lang").cast("string"))

    def runs(rows: dict[str, list]) -> dict[str, list]:
        out = {"lang": [], "words": []}
        for text, lang in zip(rows["text"], rows["lang"]):
            cores = [c for c in map(letters, text.split()) if c]
            if cores:
                for k in range(RUNS):
                    at = k * max(0, len(cores) - RUN) // (RUNS - 1)
                    # Short texts are repeated, since all runs have one length.
                    out["words"].append((cores[at : at + RUN] * RUN)[:RUN])
                    out["lang"].append(lang)
        return out

    found = sorted((r.lang, r.words) for r in map_batches(chosen, runs, "lang string, words array<string>").toLocalIterator())
    labels = sorted({lang for lang, _ in found})
    model = LanguageModel(labels, {}, np.zeros((BUCKETS + len(labels), len(labels))), np.zeros((len(labels), len(labels))))
    if len(labels) < 2:
        return model
    of = {lang: i for i, lang in enumerate(labels)}
    seen: dict[str, Counter] = defaultdict(Counter)
    for lang, words in found:
        for word in words:
            seen[word][of[lang]] += 1
    for word, by in seen.items():
        label, n = by.most_common(1)[0]
        if n >= 20 and n >= 0.95 * by.total():
            model.lexicon[word] = label
    cores = {word: i for i, word in enumerate(seen)}
    features = [model.features(word) for word in cores]
    flat, starts = np.concatenate(features), np.cumsum([0, *map(len, features[:-1])])
    lengths = np.array(list(map(len, features)))
    chance = np.random.default_rng(0)
    order = chance.permutation(len(found))[: len(found) // 4 * 4].reshape(-1, 4) if len(found) >= 4 else np.arange(len(found))[None]
    words = np.array([[cores[w] for k in row for w in found[k][1]] for row in order]).T
    truth = np.array([[of[found[k][0]] for k in row for _ in range(RUN)] for row in order]).T
    given, active, count = np.eye(len(labels))[truth], np.full(len(words), words.shape[1]), words.size
    changes = np.zeros_like(model.change)
    np.add.at(changes, (truth[:-1], truth[1:]), 1)
    squares = [np.full_like(model.weights, 1e-8), np.full_like(model.change, 1e-8)]
    for _ in range(rounds):
        scores = np.add.reduceat(model.weights[flat], starts)[words]
        marginals, expected = forward_backward(np.exp(np.clip(scores - scores.max(2, keepdims=True), -50, 0)), np.exp(model.change), active)
        by_word = np.stack([np.bincount(words.ravel(), (given - marginals)[:, :, k].ravel(), len(cores)) for k in range(len(labels))], 1)
        by_feature = np.stack([np.bincount(flat, np.repeat(by_word[:, k], lengths), len(model.weights)) for k in range(len(labels))], 1)
        for value, gradient, square in ((model.weights, by_feature / count - 1e-6 * model.weights, squares[0]), (model.change, (changes - expected) / count - 1e-6 * model.change, squares[1])):
            square += gradient**2
            value += 0.3 * gradient / np.sqrt(square)
    return model


class Reader:
    """Reads batches of texts in a task, with one vocabulary for all of them."""

    def __init__(self, shared: Broadcast[LanguageModel]):
        self.shared, self.vocabulary = shared, None

    def __call__(self, texts: list[str | None]) -> tuple[list[str], list[float], list[float]]:
        self.vocabulary = self.vocabulary or Vocabulary(self.shared.value.word_properties)
        return self.shared.value.predict(self.vocabulary, texts)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text, any other columns).

    Every word gets a probability for each language from the whole sequence around it; lang_pred has the
    largest sum over the text, and score is its share. A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learned.
    """
    reader = Reader(docs.sparkSession.sparkContext.broadcast(model))  # its size is set by BUCKETS

    def named(rows: dict[str, list]) -> dict[str, list]:
        names, scores, _ = reader(rows["text"])
        return {"doc_id": rows["doc_id"], "lang_pred": names, "score": scores}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), named, "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, model: LanguageModel, least_certainty: float = 0.5) -> DataFrame:
    """``docs`` without the rows that have no letter, or whose words get labels of less than ``least_certainty`` on average.

    A text may mix any number of languages. If no language was learned, all rows with a letter are kept.
    """
    reader, learned = Reader(docs.sparkSession.sparkContext.broadcast(model)), bool(model.labels)

    def kept(rows: dict[str, list]) -> dict[str, list]:
        if not learned:
            known = [i for i, text in enumerate(rows["text"]) if any(map(str.isalpha, text or ""))]
        else:
            known = [i for i, (name, _, certainty) in enumerate(zip(*reader(rows["text"]))) if name != "und" and certainty >= least_certainty]
        return {column: [values[i] for i in known] for column, values in rows.items()}

    return map_batches(docs, kept, docs.schema)
