"""Finds licence notices in texts by an exact set-similarity join with templates."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.hosts import lower_ascii
from canopy.sources.storage import saved

#: Phrases whose words, standing in a row, name a licence by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: What the terms of a Creative Commons licence are called: in short, in one word, and in two.
TERMS = {"nc": ("NC", "NonCommercial", "Non Commercial"), "nd": ("ND", "NoDerivatives", "No Derivatives"), "sa": ("SA", "ShareAlike", "Share Alike")}


def creative_commons(*terms: str) -> list[tuple[str, str, str]]:
    """The names of the attribution licence with these terms; any other term next to the name makes it another licence."""
    other = {w.lower() for term, names in TERMS.items() if term not in terms for name in names for w in name.split()} - {"no", "non", "share"}
    names = [" ".join(["CC BY", *(TERMS[t][0] for t in terms)])] if terms else []
    names += [" ".join(["Creative Commons Attribution", *(TERMS[t][form] for t in terms)]) for form in (1, 2)][: 2 if terms else 1]
    return [("-".join(["cc-by", *terms]), name, " ".join(sorted(other))) for name in names]


#: Usual wordings of notices: label, text, and words that may not stand there or right after it.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License", ""),
    ("apache", "Licensed under the Apache License, Version 2.0", ""),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ""),
    ("cc0", "No rights reserved. This work is dedicated to the public domain", ""),
    ("gpl", "GNU General Public License", "affero lesser"),
    ("lgpl", "GNU Lesser General Public License", ""),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ""),
    ("mit", "Licensed under the MIT License", ""),
    ("mit", "Released under the MIT License", ""),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", ""),
    *(row for terms in ((), ("nc",), ("nd",), ("sa",), ("nc", "nd"), ("nc", "sa")) for row in creative_commons(*terms)),
)

#: Everything in ASCII but letters and digits.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(text), GAPS), "")


def phrase_places(words: Column, phrase: str) -> Column:
    """Numbers of the words at which ``phrase`` begins, from 0."""
    parts = phrase.split()

    def begins(i: Column) -> Column:
        here = F.get(words, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            here = here & F.coalesce(F.get(words, i + k) == part, F.lit(False))
        return here

    return F.filter(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0))), begins)


def matching_blocks(docs: DataFrame, templates: tuple[tuple[str, str, str], ...], threshold: float) -> DataFrame:
    """(doc_id, label, containment) for every template of which a place in a text holds at least ``threshold`` of the distinct words.

    A place is a run of words a quarter longer than the template at most, and neither it nor the three words after it hold a word
    that the template rules out. A text is read in overlapping blocks of three times the longest template's words, whatever its line breaks, so that every run
    of twice these words lies in one block as a whole. Words are ordered by how often they occur in all
    texts, rarest first. A block that holds enough of a template must hold one of its first few words (its prefix),
    and blocks meet templates only in an equi-join on these. Length and position of the shared word then bound the overlap, and
    what is left is counted in full, place by place.
    """
    split = [(label, [w for w in re.split(GAPS, text.lower()) if w], others.split()) for label, text, others in templates]
    sets, step = [(label, frozenset(words), len(words) * 5 // 4, others) for label, words, others in split], max(len(words) for _, words, _ in split)
    known = sorted(frozenset().union(*(s for _, s, _, _ in sets)))
    heard = docs.select(F.explode(words_of(F.col("text"))).alias("word")).where(F.col("word").isin(known)).groupBy("word").count()
    counts = {r["word"]: r["count"] for r in heard.collect()}  # one row for each word of the templates at most
    order = sorted(known, key=lambda w: (counts.get(w, 0), w))
    prefixes, rows = set(), []
    for number, (label, words, span, others) in enumerate(sets):
        ranked, need = [w for w in order if w in words], math.ceil(threshold * len(words) - 1e-9)
        for at, word in enumerate(ranked[: len(ranked) - need + 1]):
            prefixes.add(word)
            rows.append((number, label, word, at, ranked, need, span, others))
    spark = docs.sparkSession
    prefix = spark.createDataFrame(rows, "template int, label string, word string, at int, ranked array<string>, need int, span int, others array<string>")

    heard_prefixes = sorted(w for w in prefixes if counts.get(w))
    if not heard_prefixes:
        return spark.createDataFrame([], "doc_id long, label string, containment double")
    cut = docs.where(F.col("text").rlike(f"(?i)(?:{'|'.join(heard_prefixes)})")).select("doc_id", words_of(F.col("text")).alias("words"))
    final = F.greatest(F.size("words") - 2 * step, F.lit(1))
    # A place belongs to the block that holds all around it: it starts in the first third, or in the last block.
    piece = lambda at: F.struct(F.slice("words", at, 3 * step).alias("piece"), F.when(at + step > final, 3 * step).otherwise(step).alias("own"))
    pieces = cut.select("doc_id", F.explode(F.transform(F.sequence(F.lit(1), final, F.lit(step)), piece)).alias("p")).select("doc_id", "p.*")
    blocks = pieces.where(F.arrays_overlap("piece", F.array(*map(F.lit, heard_prefixes)))).select("doc_id", "piece", "own", F.array_intersect(F.array(*map(F.lit, order)), "piece").alias("held"))
    shared = blocks.select("doc_id", "piece", "own", "held", F.posexplode("held").alias("place", "word")).join(prefix, "word")
    enough = (F.size("held") >= F.col("need")) & (1 + F.least(F.size("ranked") - F.col("at") - 1, F.size("held") - F.col("place") - 1) >= F.col("need"))

    def overlap(start: Column) -> Column:
        """How many of the template's words stand from ``start`` on; none where a word rules it out."""
        ruled_out = F.arrays_overlap(F.slice("piece", start, F.col("span") + 3), "others")
        return F.when(ruled_out, 0).otherwise(F.size(F.array_intersect(F.slice("piece", start, F.col("span")), "ranked")))

    # A place that holds the template best can start with one of its words.
    places = F.filter(F.sequence(F.lit(1), F.least("own", F.size("piece"))), lambda i: F.array_contains("ranked", F.get("piece", i - 1)))
    found = shared.where(enough & (F.size(F.array_intersect("held", "ranked")) >= F.col("need"))).withColumn("best", F.array_max(F.transform(places, overlap)))
    return found.where("best >= need").select("doc_id", "label", (F.col("best") / F.size("ranked")).alias("containment"))


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: tuple[tuple[str, str, str], ...] = TEMPLATES, threshold: float = 0.9) -> DataFrame:
    """Licence notices in every row of ``docs`` (doc_id, text, any other columns).

    Returns doc_id, n_words, n_phrases (places of all phrases), first_word and last_word (where the first and the last of these
    begin, null without any), phrase_labels and labels (sorted arrays; the second also has those of templates), score
    (1 with a phrase, else the largest share of a template that a place holds, 0 without any). Words are runs of ASCII letters, digits and all
    characters beyond ASCII. A null text counts as an empty one. Rows with equal ids share what templates find.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = matching_blocks(docs, templates, threshold).groupBy("doc_id").agg(F.collect_set("label").alias("more"), F.max("containment").alias("containment"))
    found = saved(found.withColumnRenamed("doc_id", "of"), "licenses")
    low = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    places = []
    for phrase in phrases:
        # The whole list of words is searched only where it holds the phrase's longest word.
        may = F.array_contains("words", max(phrase.split(), key=len))
        places.append(F.when(may, phrase_places(F.col("words"), phrase)).otherwise(F.array().cast("array<int>")))
    read = low.select("doc_id", F.size("words").cast("long").alias("n_words"), F.array(*places).alias("places"))
    labels = F.array(*(F.when(F.size(F.col("places")[i]) > 0, F.lit(label)) for i, label in enumerate(phrases.values())))
    every = F.flatten("places")
    read = read.select("doc_id", "n_words", F.size(every).cast("long").alias("n_phrases"), F.array_min(every).cast("long").alias("first_word"), F.array_max(every).cast("long").alias("last_word"), F.array_sort(F.array_distinct(F.array_compact(labels))).alias("phrase_labels"))
    more = F.coalesce("more", F.array().cast("array<string>"))
    score = F.when(F.col("n_phrases") > 0, F.lit(1.0)).otherwise(F.coalesce("containment", F.lit(0.0)))
    return read.join(found, F.col("doc_id").eqNullSafe(F.col("of")), "left").select(*read.columns, F.array_sort(F.array_union("phrase_labels", more)).alias("labels"), score.alias("score"))
