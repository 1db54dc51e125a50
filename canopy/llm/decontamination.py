"""Finds benchmark items in a corpus, also where their numbers, names or units were changed."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.common import Vocabulary, map_batches
from canopy.sources.storage import saved

#: Units of measure that stand for each other after a number.
UNITS = frozenset(
    "mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg lb lbs pound pounds oz ml l litre litres liter liters "
    "s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent % degrees mph kmh watt watts volt volts".split()
)
EDGES = re.compile(r"^\W+|\W+$")
LITERAL, NUMBER, NAME, UNIT = range(4)
#: Bits of the filter that drops windows of documents which no benchmark item has: 2 MB at any size of benchmark.
FILTER_BITS = 1 << 24
WORD = np.dtype([("text", "u8"), ("number", "?"), ("capital", "?"), ("unit", "?"), ("ends", "?")])


def word_properties(words: list[str]) -> np.ndarray:
    # Column by column, and most words are plain letters: a corpus has very many distinct words.
    rows, plain = np.zeros(len(words), WORD), list(map(str.isalpha, words))
    cores = [word if letters else EDGES.sub("", word) or word for word, letters in zip(words, plain)]
    lower = list(map(str.lower, cores))
    rows["text"] = np.fromiter(map(xxhash.xxh64_intdigest, lower), np.uint64, len(words))
    rows["number"] = [not letters and any(map(str.isdigit, core)) for core, letters in zip(cores, plain)]
    rows["capital"] = [core[0].isupper() and core[1:].islower() for core in cores]
    rows["unit"] = list(map(UNITS.__contains__, lower))
    rows["ends"] = [word[-1] in ".!?:" for word in words]
    return rows


def template_windows(vocabulary: Vocabulary, texts: list[str | None], sizes: list[int], longest: int, wanted: Callable[[np.ndarray, int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, ...]:
    """The ``wanted`` windows of each size in ``sizes``: text number, position, size, hash, position of its first word overall, whether the hash is of the exact words; and each word's type and hash.

    A word with a digit is a number, a unit word after a number is a unit, and a capitalised word inside a sentence is
    a name. In a template these stand for any other of their type. With fewer than three literal words in four a template
    says too little. A window of the size ``longest`` then grows to half as much again or to twice its size until it has as many
    literal words as it would need, so sums and lists of things are found too; other windows are left out. Every window also has a hash of its words as they stand, so a verbatim copy is
    found whatever its words are, and whatever stands before it.

    ``wanted`` says by text number, size and hash which windows to keep. It is asked size by size, since all windows of long
    texts take many times the memory of the few that count.
    """
    codes, counts = vocabulary.read(texts)
    words, first = vocabulary.rows[codes], np.cumsum(counts) - counts
    begins = np.zeros(len(words), bool)
    begins[first[counts > 0]] = True
    after_number, after_end = (np.append(False, words[k][:-1])[: len(words)] & ~begins for k in ("number", "ends"))
    kind = np.select([words["number"], words["unit"] & after_number, words["capital"] & ~after_end & ~begins], [NUMBER, UNIT, NAME], LITERAL)
    canonical = np.where(kind == LITERAL, words["text"], kind.astype("u8"))
    literal, text = np.append(0, np.cumsum(kind == LITERAL)), np.repeat(np.arange(len(texts)), counts)
    found, ends = [], (first + counts)[text]

    def add(exact: int, at: np.ndarray, size: int, values: np.ndarray) -> None:
        hashes = np.full(len(at), 2 * size + exact, np.uint64)
        for i in range(size):
            hashes = (hashes ^ values[at + i]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
        keep = wanted(text[at], size, hashes.view("i8"))
        at, hashes = at[keep], hashes[keep]
        found.append(np.stack([text[at], at - first[text[at]], np.full(len(at), size), hashes.view("i8"), at, np.full(len(at), exact)]))

    for size in sizes:
        starts = np.flatnonzero(np.arange(len(words)) + size <= ends)
        add(1, starts, size, words["text"])
        least = -(-3 * size // 4)
        for longer in (size, size + size // 2, 2 * size) if size == longest else (size,):
            starts = starts[starts + longer <= ends[starts]]
            rich = literal[starts + longer] - literal[starts] >= least
            add(0, starts[rich], longer, canonical)
            starts = starts[~rich]
    return *np.concatenate(found, axis=1), kind, words["text"]


class Windows:
    """Columns id, position, size, template (or exact words) slots (hashes of the words behind placeholders) and names (which of these are names) for batches of (id, text)."""

    def __init__(self, sizes: list[int] | None, size: int, seen: np.ndarray | None = None):
        self.sizes, self.size, self.seen, self.vocabulary = sizes, size, seen, None

    def __call__(self, rows: dict[str, list]) -> dict[str, list]:
        self.vocabulary = self.vocabulary or Vocabulary(word_properties)
        if self.sizes is None:  # benchmark: an item shorter than a window is a window by itself
            lengths = {len((t or "").split()) for t in rows["text"]}
            sizes = sorted({min(n, self.size) for n in lengths if n})
        else:
            sizes = self.sizes
        lengths = np.array([len((t or "").split()) for t in rows["text"]], np.int64) if self.sizes is None else None

        def wanted(text: np.ndarray, size: int, template: np.ndarray) -> np.ndarray:
            if lengths is not None:
                return min(size, self.size) == np.minimum(self.size, lengths[text])
            bit = template & (FILTER_BITS - 1)
            return self.seen[bit >> 3] >> (bit & 7) & 1 > 0

        *pick, kind, word = template_windows(self.vocabulary, rows["text"], sizes, self.size, wanted) if sizes else np.zeros((8, 0), np.int64)
        slots, names = [], []
        for a, n, same in zip(pick[4], pick[2], pick[5]):
            behind = a + np.flatnonzero(kind[a : a + n] != LITERAL) if not same else np.zeros(0, np.int64)
            slots.append(word.view("i8")[behind].tolist())
            names.append((kind[behind] == NAME).tolist())
        return {"id": [rows["id"][i] for i in pick[0]], "position": pick[1].tolist(), "size": pick[2].tolist(), "template": pick[3].tolist(), "slots": slots, "names": names}


WINDOW_SCHEMA = "id long, position long, size long, template long, slots array<long>, names array<boolean>"


def telling_windows(items: DataFrame, window: int, coverage: float, run: int) -> DataFrame:
    """(item_id, template, size): windows of which a text holds at least one if it holds the share ``coverage`` of an item's positions or ``run`` in a row.

    They are chosen among those that the fewest items have. So a phrase that very many items share, such as the
    usual words of a question, brings no text together with all of them.
    """
    shared = items.groupBy("template", "size").agg(F.count_distinct("id").alias("items"))
    # A longer window stands for all positions within it.
    spots = items.select("id", "template", "size", F.explode(F.sequence("position", F.col("position") + F.greatest(F.col("size") - window, F.lit(0)))).alias("spot"))
    spots = saved(spots.join(shared, ["template", "size"]), "decontamination")
    common = spots.groupBy("id", "spot").agg(F.max("items").alias("items"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("items", "spot"))
    # Fewer than all positions may be missing, so one of the first ones is there.
    first = common.withColumns({"rank": rank, "all": F.count("*").over(Window.partitionBy("id"))}).where(F.col("rank") <= F.floor((1 - coverage) * F.col("all") + 1e-9) + 1)
    # Positions in a row have every remainder.
    remainders = common.groupBy("id", (F.col("spot") % run).alias("left")).agg(F.sum("items").alias("items")).groupBy("id").agg(F.min_by("left", "items").alias("left"))
    every = common.join(remainders, "id").where(F.col("spot") % run == F.col("left"))
    chosen = first.select("id", "spot").union(every.select("id", "spot")).distinct()
    return spots.join(chosen, ["id", "spot"]).select(F.col("id").alias("item_id"), "template", "size").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 8, coverage: float = 0.5, passage: int = 13) -> DataFrame:
    """(doc_id, item_id, coverage, reworded) for every benchmark item of which a document holds at least the share ``coverage`` or ``passage`` words in a row.

    ``docs`` (doc_id, text) and ``benchmark`` (item_id, text) may have other columns. Texts are put in
    canonical form, and windows of ``window`` words are joined on the hash of their templates or of their exact words. Windows of one
    document and item at the same distance from each other belong to one occurrence. In this a name of the item should
    always stand for the same name in the document, and two names for two; where they do not, the windows that hold them are left out unless they are exact.
    Numbers and units may be equal by chance in the item, so each may change on its own.
    coverage is the share of the item's windows found; reworded says that slot values differ from the item's.
    Null and empty texts hold nothing and are held by nothing. Rows with equal ids count as one text; null ids are left out.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("id"), "text")
    items = saved(map_batches(items, Windows(None, window), WINDOW_SCHEMA), "decontamination")
    sizes = [r[0] for r in items.where(F.col("size") <= window).select("size").distinct().collect()]  # at most ``window`` of them
    bits = items.select(F.col("template").bitwiseAND(FILTER_BITS - 1).cast("int").alias("bit"))
    seen = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in bits.groupBy(F.shiftright("bit", 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, bit & 7)")).alias("mask")).toLocalIterator():
        seen[row.byte] = row.mask
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), "text")
    found = saved(map_batches(texts, Windows(sizes, window, seen), WINDOW_SCHEMA), "decontamination")
    telling = telling_windows(items, window, coverage, max(passage, window) - window + 1)
    pairs = found.select("id", "template", "size").join(telling, ["template", "size"]).select("id", "item_id").distinct()
    known = items.select(F.col("id").alias("item_id"), F.col("position").alias("item_position"), "size", "template", F.col("slots").alias("item_slots"), F.col("names").alias("item_names"))
    matches = saved(found.join(pairs, "id").join(known, ["item_id", "template", "size"]).select(F.col("id").alias("doc_id"), "item_id", "item_position", "size", (F.col("position") - F.col("item_position")).alias("at"), F.arrays_zip("item_slots", "slots", "item_names").alias("slots")), "decontamination")
    occurrence = ["doc_id", "item_id", "at"]
    names = matches.select(*occurrence, "item_position", F.explode("slots").alias("s")).select(*occurrence, "item_position", "s.*").where("item_names")

    def mixed(one: str, other: str) -> DataFrame:
        """Positions of windows with a name (``one``) that stands for several of the other text."""
        several = names.groupBy(*occurrence, one).agg((F.min(other) < F.max(other)).alias("several")).where("several")
        return names.join(several, [*occurrence, one], "left_semi").select(*occurrence, "item_position")

    chance = mixed("item_slots", "slots").union(mixed("slots", "item_slots")).distinct()
    changed = F.exists("slots", lambda s: s["slots"] != s["item_slots"])
    same, other = (matches.where(w).select(*occurrence, "item_position", "size", changed.alias("reworded")) for w in (~changed, changed))
    fitting = same.union(other.join(chance, [*occurrence, "item_position"], "left_anti").select(same.columns))
    # A longer window holds all usual ones within it.
    fitting = fitting.withColumn("item_position", F.explode(F.sequence(F.col("item_position"), F.col("item_position") + F.greatest(F.col("size") - window, F.lit(0)))))
    lengths = items.groupBy(F.col("id").alias("item_id")).agg(F.countDistinct("position").alias("windows"))
    fitting = fitting.groupBy(*occurrence, "item_position").agg(F.bool_or("reworded").alias("reworded"))
    # Windows of one unbroken passage have the same distance to their rank.
    rank = F.row_number().over(Window.partitionBy(*occurrence).orderBy("item_position"))
    unbroken = Window.partitionBy(*occurrence, "before")
    runs = fitting.withColumn("before", F.col("item_position") - rank).withColumn("run", F.count("*").over(unbroken))
    held = runs.groupBy("doc_id", "item_id").agg(F.countDistinct("item_position").alias("held"), F.max("run").alias("run"), F.bool_or("reworded").alias("reworded"))
    share = F.col("held") / F.col("windows")
    enough = (share >= coverage) | (F.col("run") + window - 1 >= max(passage, window))
    return held.join(lengths, "item_id").where(enough).select("doc_id", "item_id", share.alias("coverage"), "reworded")


def without_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 8, coverage: float = 0.5, passage: int = 13) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; see :func:`contamination`."""
    return docs.join(contamination(docs, benchmark, window, coverage, passage).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
